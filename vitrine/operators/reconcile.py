"""Matching supplier offers to the catalog and adding unknown SKUs.

SKUs compare in their cleaned form (upper-case ASCII letters and digits);
a SKU that cleans to '' never matches. Every step is an equi-join,
anti-join or aggregate keyed by SKU, id or family, so Spark shuffles only
narrow key columns and AQE can split a hot SKU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.functions import clean_reference, is_blank, normalize_stock, reference_key

UNKNOWN_SUBCATEGORY = -1
# Length of the family prefix that keys the substring join of many families.
FAMILY_KEY_CHARS = 6
# Up to so many families are sent to every task.
BROADCAST_FAMILIES = 100_000


def dedupe_offers(lines: DataFrame, carry=()) -> DataFrame:
    """One offer per cleaned SKU: the latest with a cost, else the latest.

    Offer order is (sent_at nulls first, message_id, table_no, side,
    row_no). One ``max`` over a struct whose leading fields encode that
    order picks the winner; it aggregates partially in every task, so even
    a SKU repeated in a third of all lines crosses the shuffle once per task.
    ``carry`` names further line columns to keep from the chosen line.
    """
    has_cost = ~is_blank(F.col("cost"))
    key = F.struct(
        has_cost.alias("has_cost"),
        F.col("sent_at").isNotNull().alias("has_sent"),
        F.col("sent_at"),
        F.col("message_id"), F.col("table_no"), F.col("side"), F.col("row_no"),
        F.col("family"), F.col("cost"), F.col("supplier_stock"),
        *[F.col(c) for c in carry],
    )
    return (
        lines.withColumn("_ref", reference_key(F.col("ref")))
        .where(F.col("_ref").isNotNull())
        .groupBy("_ref")
        .agg(F.max(key).alias("o"))
        .select(
            F.col("_ref").alias("ref"),
            "o.message_id", "o.sent_at", "o.table_no", "o.side", "o.row_no",
            "o.family", "o.cost", "o.supplier_stock",
            *[f"o.{c}" for c in carry],
        )
    )


def _offer_side(offers: DataFrame, prefix: str) -> DataFrame:
    return offers.select(
        F.col("ref").alias(f"{prefix}_ref"),
        F.col("cost").alias(f"{prefix}_cost"),
        normalize_stock(F.col("supplier_stock")).alias(f"{prefix}_stock"),
    )


def join_offers_primary(catalog: DataFrame, offers: DataFrame) -> DataFrame:
    """Left match of each product's cleaned shop A SKU to a deduplicated offer."""
    left = catalog.select("id", reference_key(F.col("ref_a")).alias("ref_a"))
    side = _offer_side(offers, "p")
    return (
        left.join(side, left["ref_a"] == side["p_ref"], "left")
        .select(
            "id", "ref_a",
            F.col("p_cost").alias("offer_cost"),
            F.col("p_stock").alias("offer_stock"),
            F.col("p_ref").isNotNull().alias("matched"),
        )
    )


def join_offers_fallback(catalog: DataFrame, offers: DataFrame) -> DataFrame:
    """Products without a primary cost retry on their cleaned shop B SKU.

    Only rows whose primary cost is null or blank look up the fallback;
    its non-null cost and non-null stock overwrite, on the row that matched.
    ``matched_by`` says which SKU supplied the final values.
    """
    keys = catalog.select(
        "id",
        reference_key(F.col("ref_a")).alias("ka"),
        reference_key(F.col("ref_b")).alias("kb"),
    )
    prim = _offer_side(offers, "p")
    fb = _offer_side(offers, "f")
    step = keys.join(prim, keys["ka"] == prim["p_ref"], "left")
    needs = is_blank(F.col("p_cost"))
    step = step.withColumn("_kb", F.when(needs, F.col("kb")))
    step = step.join(fb, step["_kb"] == fb["f_ref"], "left")
    fb_cost = F.col("f_cost").isNotNull()
    fb_stock = F.col("f_stock").isNotNull()
    return step.select(
        "id",
        F.when(fb_cost, F.col("f_cost")).otherwise(F.col("p_cost")).alias("offer_cost"),
        F.when(fb_stock, F.col("f_stock")).otherwise(F.col("p_stock")).alias("offer_stock"),
        F.when(fb_cost | fb_stock, F.lit("b"))
        .when(F.col("p_ref").isNotNull(), F.lit("a"))
        .when(F.col("f_ref").isNotNull(), F.lit("b"))
        .alias("matched_by"),
    )


def join_offers_all(catalog: DataFrame, lines: DataFrame, part: int = 100_000) -> DataFrame:
    """Every price line of each product's cleaned shop A SKU; a product without one gives one row of nulls.

    A SKU with more than ``part`` products or lines is split: each part of its products
    meets each part of its lines in a task of its own, so no SKU fills one.
    """
    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.where("key is not null").groupBy("key").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias(name))

    def drawn(id_cols: list[str], count: str):
        return F.pmod(F.xxhash64(*id_cols), F.col(count)).cast("int")

    line_key = ["message_id", "table_no", "side", "row_no"]
    products = catalog.select("id", reference_key(F.col("ref_a")).alias("key"))
    offers = lines.select(reference_key(F.col("ref")).alias("key"), *line_key, "sent_at", F.col("cost").alias("offer_cost"),
                          normalize_stock(F.col("supplier_stock")).alias("offer_stock"))
    split = parts(products, "product_parts").join(parts(offers, "line_parts"), "key")
    known = split.select("key")
    left = products.join(split, "key").withColumn("i", drawn(["id"], "product_parts")).withColumn(
        "j", F.explode(F.sequence(F.lit(0), F.col("line_parts") - 1))).select("key", "i", "j", "id")
    right = offers.join(split, "key").withColumn("j", drawn(line_key, "line_parts")).withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.col("product_parts") - 1))).drop("product_parts", "line_parts")
    columns = ["id", F.col("key").alias("ref_a"), "message_id", "sent_at", "table_no", "side", "row_no", "offer_cost", "offer_stock"]
    matched = left.join(right, ["key", "i", "j"]).select(*columns)
    # products without a SKU never enter a join, so they do not meet in one task
    alone = products.where("key is not null").join(known, "key", "left_anti").select("id", "key").union(
        products.where("key is null").select("id", "key"))
    return matched.unionByName(alone.select("id", F.col("key").alias("ref_a")), allowMissingColumns=True)


def keep_previous_values(catalog: DataFrame, merged: DataFrame) -> DataFrame:
    """A fresh non-null value wins; otherwise the stored one stays."""
    m = merged.select("id", "offer_cost", "offer_stock")
    return (
        catalog.join(m, "id", "left")
        .withColumn("cost", F.coalesce(F.col("offer_cost"), F.col("cost")))
        .withColumn("supplier_stock", F.coalesce(F.col("offer_stock"), F.col("supplier_stock")))
        .drop("offer_cost", "offer_stock")
    )


def count_changes(catalog: DataFrame, merged: DataFrame) -> DataFrame:
    """Per merged column, products whose new non-null value differs from the stored one."""
    j = catalog.select("id", "cost", "supplier_stock").join(merged, "id", "left")

    def changed(new, old):
        return F.count_if(F.col(new).isNotNull() & ~F.col(new).eqNullSafe(F.col(old)))

    agg = j.agg(changed("offer_cost", "cost").alias("cost"),
                changed("offer_stock", "supplier_stock").alias("supplier_stock"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("cost").alias("column_name"), F.col("cost").alias("changed")),
        F.struct(F.lit("supplier_stock").alias("column_name"), F.col("supplier_stock").alias("changed")),
    )).alias("c")).select("c.column_name", "c.changed")


def known_references(catalog: DataFrame) -> DataFrame:
    """Distinct cleaned shop SKUs (either shop) the catalog already holds."""
    return (
        catalog.select(F.explode(F.array(reference_key(F.col("ref_a")), reference_key(F.col("ref_b")))).alias("ref"))
        .where(F.col("ref").isNotNull())
        .distinct()
    )


def _without_known(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose ``ref`` the catalog does not hold.

    The known SKUs grow with the catalog and fill several times their size once
    broadcast, so both sides are shuffled, however small they seem.
    """
    return rows.join(known_references(catalog).hint("merge"), "ref", "left_anti")


def new_references(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct cleaned supplier SKUs that no catalog shop SKU matches."""
    refs = lines.select(reference_key(F.col("ref")).alias("ref")).where(F.col("ref").isNotNull()).distinct()
    return _without_known(refs, catalog)


def select_new_offers(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicated offers whose SKU the catalog does not know."""
    return _without_known(offers, catalog)


def _families(new_offers: DataFrame) -> DataFrame:
    return (
        new_offers.select("family")
        .where(F.col("family").isNotNull() & ~is_blank(F.col("family")))
        .distinct()
    )


def _with_families(names: DataFrame, families: DataFrame) -> DataFrame:
    """Rows of ``names`` joined to every family that their lower-cased ``name`` contains.

    The match is a literal substring test. Every family is keyed by its first
    ``FAMILY_KEY_CHARS`` characters (all of it when shorter) and joined to the
    substrings of that length in the names, so the join is an equi-join. Those substrings
    are far more than the names, so they are never the side that is broadcast. The names
    alone are small and would lie in one or two tasks, so they are dealt out before they are cut.
    """
    fam = families.select("family", F.lower("family").alias("_lf")).distinct().withColumn(
        "_g", F.substring("_lf", 1, FAMILY_KEY_CHARS)).where(F.length("_g") > 0)
    # at most FAMILY_KEY_CHARS different lengths
    counts = fam.groupBy(F.length("_g").alias("l")).count().collect()
    lengths = [r["l"] for r in counts]
    fam = F.broadcast(fam) if sum(r["count"] for r in counts) <= BROADCAST_FAMILIES else fam.hint("merge")
    name = F.lower("name")
    starts = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))

    def grams(length: int):
        return F.transform(starts, lambda start: F.substring(name, start, F.lit(length)))

    parts = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = names.where(F.col("name").isNotNull()).repartition(parts, *names.columns).withColumn(
        "_g", F.explode(F.array_distinct(F.concat(F.array().cast("array<string>"), *map(grams, lengths)))))
    return keyed.join(fam, "_g").where(F.lower("name").contains(F.col("_lf"))).drop("_g", "_lf")


def match_family_to_names(families: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs (family, product) where the lower-cased name contains the family."""
    return _with_families(catalog.select("id", "subcategory_id", "name"), families).select(
        "family", "id", "subcategory_id").distinct()


def infer_category(new_offers: DataFrame, catalog: DataFrame,
                   default: int = UNKNOWN_SUBCATEGORY) -> DataFrame:
    """Most frequent subcategory among name matches per family; ties to the smallest.

    Every distinct family of the new offers gets a row (null counts as
    one); no match, only null subcategories, or a blank family give ``default``.
    """
    all_fams = new_offers.select("family").distinct()
    # products that share name and subcategory are matched once, with their number
    names = (catalog.where(F.col("subcategory_id").isNotNull()).select("id", "name", "subcategory_id").distinct()
             .groupBy("name", "subcategory_id").agg(F.count(F.lit(1)).alias("_products")))
    votes = _with_families(names, _families(new_offers)).groupBy("family", "subcategory_id").agg(
        F.sum("_products").alias("_n"))
    best = votes.groupBy("family").agg(
        F.max(F.struct(F.col("_n"), (-F.col("subcategory_id")).alias("_neg"))).alias("_b")
    ).select("family", (-F.col("_b._neg")).alias("_sub"))
    return (
        all_fams.join(best, all_fams["family"].eqNullSafe(best["family"]), "left")
        .select(all_fams["family"], F.coalesce(F.col("_sub"), F.lit(default)).cast("bigint").alias("subcategory_id"))
    )


def conform_new_offers(new_offers: DataFrame, categories: DataFrame) -> DataFrame:
    """New offers shaped as catalog rows (``id`` must already be assigned).

    Name is the family, official and shop A SKU the cleaned SKU, cost as
    offered, stock normalised, subcategory inferred; other columns null.
    """
    j = new_offers.join(categories.withColumnRenamed("family", "_fam"),
                        new_offers["family"].eqNullSafe(F.col("_fam")), "left")
    values = {
        "id": F.col("id"),
        "official_ref": F.col("ref"),
        "name": F.col("family"),
        "cost": F.col("cost"),
        "supplier_stock": normalize_stock(F.col("supplier_stock")),
        "subcategory_id": F.coalesce(F.col("subcategory_id"), F.lit(UNKNOWN_SUBCATEGORY)),
        "ref_a": F.col("ref"),
    }
    cols = []
    for field in schemas.CATALOG.fields:
        expr = values.get(field.name, F.lit(None))
        cols.append(expr.cast(field.dataType).alias(field.name))
    return j.select(*cols)


def cleaned_shop_references(catalog: DataFrame) -> DataFrame:
    """Catalog rows with both shop SKUs in cleaned form ('' becomes null)."""
    return catalog.withColumn("ref_a", reference_key(F.col("ref_a"))).withColumn(
        "ref_b", reference_key(F.col("ref_b")))


__all__ = [
    "clean_reference",
    "cleaned_shop_references",
    "conform_new_offers",
    "count_changes",
    "dedupe_offers",
    "infer_category",
    "join_offers_fallback",
    "join_offers_primary",
    "keep_previous_values",
    "known_references",
    "match_family_to_names",
    "new_references",
    "select_new_offers",
]
