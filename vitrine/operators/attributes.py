"""Entity-attribute-value specifications: the attribute dictionary and its values.

An attribute is identified by (subcategory, key), where the key is the
slug of its name (or the lower-cased name when the slug is empty, so
non-Latin names keep distinct keys). Both shops share one dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import attribute_key, is_blank
from vitrine.operators import ids
from vitrine.operators.shops import STORE_STOCK_KEY


def build_attribute_lookup(attributes: DataFrame) -> DataFrame:
    """One row per (subcategory_id, key): the attribute with the greatest id wins."""
    return (
        attributes.where(F.col("subcategory_id").isNotNull() & F.col("name").isNotNull())
        .withColumn("key", attribute_key(F.col("name")))
        .groupBy("subcategory_id", "key")
        .agg(F.max_by(F.struct(F.col("id").alias("attribute_id"), "name"), F.col("id")).alias("a"))
        .select("subcategory_id", "key", "a.attribute_id", "a.name")
    )


def product_specs(products: DataFrame, details: DataFrame) -> DataFrame:
    """Specification pairs of products, numbered per product in page order.

    ``products`` has (product_id, shop, url, subcategory_id); ``details``
    are parsed pages. Shop B pages that show a stock block get one more
    pair after the others, even when the block is blank.
    """
    d = details.select(
        "shop", "url",
        F.when(F.col("store_stock").isNotNull() & (F.col("shop") == "b"),
               F.concat(F.col("specs"), F.array(F.struct(F.lit(STORE_STOCK_KEY).alias("key"),
                                                          F.col("store_stock").alias("value")))))
        .otherwise(F.col("specs")).alias("pairs"),
    )
    return (
        products.join(d, ["shop", "url"])
        .select("product_id", "subcategory_id", F.posexplode("pairs").alias("spec_no", "p"))
        .select("product_id", "subcategory_id", F.col("spec_no").cast("int"),
                F.col("p.key").alias("key_text"), F.col("p.value").alias("value"))
    )


def register_attributes(specs: DataFrame, lookup: DataFrame, start_id: int) -> DataFrame:
    """New attributes for spec keys absent from the dictionary.

    Each new (subcategory_id, key) keeps the spelling of its first
    occurrence in (product_id, spec_no) order, and ids follow that order
    from ``start_id``.
    """
    keyed = specs.withColumn("key", attribute_key(F.col("key_text")))
    unseen = keyed.join(lookup.select("subcategory_id", "key"), ["subcategory_id", "key"], "left_anti")
    first = unseen.groupBy("subcategory_id", "key").agg(
        F.min(F.struct("product_id", "spec_no", "key_text")).alias("f"))
    first = first.select("subcategory_id", "key", "f.product_id", "f.spec_no", F.col("f.key_text").alias("name"))
    numbered = ids.assign_ids(first, start_id, ["product_id"], ["spec_no"])
    return numbered.select("id", "name", "subcategory_id", "key")


def resolve_attribute_values(specs: DataFrame, lookup: DataFrame, registered: DataFrame) -> DataFrame:
    """One EAV row per specification pair, its key swapped for the attribute id."""
    keys = lookup.select("subcategory_id", "key", "attribute_id").unionByName(
        registered.select("subcategory_id", "key", F.col("id").alias("attribute_id")))
    keyed = specs.withColumn("key", attribute_key(F.col("key_text")))
    return keyed.join(keys, ["subcategory_id", "key"]).select("product_id", "spec_no", "attribute_id", "value")


def orphan_attribute_values(values: DataFrame, catalog: DataFrame, attributes: DataFrame) -> DataFrame:
    """Values whose product or attribute does not exist (repeats kept)."""
    prods = catalog.select(F.col("id").alias("_pid"), F.lit(True).alias("_p")).distinct()
    attrs = attributes.select(F.col("id").alias("_aid"), F.lit(True).alias("_a")).distinct()
    j = values.join(prods, values["product_id"] == prods["_pid"], "left") \
        .join(attrs, F.col("attribute_id") == F.col("_aid"), "left")
    return j.select(
        "product_id", "attribute_id", "value",
        F.col("_p").isNull().alias("missing_product"),
        F.col("_a").isNull().alias("missing_attribute"),
    ).where(F.col("missing_product") | F.col("missing_attribute"))


def dedupe_attribute_values(values: DataFrame) -> DataFrame:
    """Distinct (product_id, attribute_id, value) with the number of stored copies."""
    return values.groupBy("product_id", "attribute_id", "value").agg(F.count(F.lit(1)).alias("copies"))


def product_spec_sheet(values: DataFrame, attributes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product and attribute: names and the sorted distinct values joined by ' | '.

    Distinct values are formed first (a partial aggregate), so a product
    with many repeated values ships each value once per task.
    """
    v = values.where(~is_blank(F.col("value"))).select("product_id", "attribute_id", "value").distinct()
    sheet = v.groupBy("product_id", "attribute_id").agg(
        F.array_join(F.array_sort(F.collect_list("value")), " | ").alias("spec_values"))
    prods = catalog.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    attrs = attributes.select(F.col("id").alias("attribute_id"), F.col("name").alias("attribute_name"))
    return sheet.join(prods, "product_id").join(attrs, "attribute_id").select(
        "product_id", "product_name", "attribute_id", "attribute_name", "spec_values")


def attribute_coverage(values: DataFrame, attributes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of a subcategory's products that carry each of its attributes."""
    attrs = attributes.where(F.col("subcategory_id").isNotNull()).select(
        F.col("id").alias("attribute_id"), "subcategory_id", "name")
    sizes = catalog.where(F.col("subcategory_id").isNotNull()).groupBy("subcategory_id").agg(
        F.count(F.lit(1)).alias("subcategory_products"))
    prods = catalog.select(F.col("id").alias("product_id"), F.col("subcategory_id").alias("_psub"))
    carried = (
        values.where(~is_blank(F.col("value"))).select("product_id", "attribute_id").distinct()
        .join(prods, "product_id")
        .join(attrs.select("attribute_id", "subcategory_id"), "attribute_id")
        .where(F.col("_psub") == F.col("subcategory_id"))
        .groupBy("attribute_id").agg(F.count_distinct("product_id").alias("products"))
    )
    out = attrs.join(carried, "attribute_id", "left").join(sizes, "subcategory_id", "left")
    products = F.coalesce(F.col("products"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("subcategory_products"), F.lit(0)).cast("bigint")
    return out.select(
        "attribute_id", "subcategory_id", "name",
        products.alias("products"), total.alias("subcategory_products"),
        F.when(total > 0, products / total).alias("coverage"),
    )
