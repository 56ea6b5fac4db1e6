"""Supplier sync: upsert supplier costs and stock into the catalog by SKU.

The staged offer lines (``price_lines``, or offers extracted from mail)
are deduplicated per cleaned SKU, matched to the catalog on shop A's SKU
with shop B's as fallback, merged so that a fresh non-null value wins,
and unknown SKUs become new products with an inferred subcategory and the
next free ids. The master catalog keeps every product; the export drops
products without any price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import duck as D
from vitrine.functions import normalize_stock, reference_key
from vitrine.operators import ids
from vitrine.operators import reconcile as R
from vitrine.operators.pages import value_changes
from vitrine.operators.shape import append_rows, conform_catalog, drop_priceless_rows, export_order
from vitrine.plans.tables import load
from vitrine.session import checkpoint, fresh_dir
from vitrine.sources import tables as store

NEW_OFFER_BUCKETS = ["sent_at", "message_id"]
NEW_OFFER_ORDER = ["table_no", "side", "row_no"]


def sync_catalog(catalog: DataFrame, lines: DataFrame) -> dict:
    """Upsert offer lines into the catalog.

    Returns the ``master`` catalog (every product, ids never reused), the
    ``exported`` catalog (priceless products dropped) and the intermediate
    frames the run counts are made from.
    """
    store.require_columns(catalog, ["name"], "catalog")
    # One row per SKU, read by the matching, the new-product and the count steps.
    offers = checkpoint(R.dedupe_offers(lines))
    merged = R.join_offers_fallback(catalog, offers)
    existing = R.cleaned_shop_references(R.keep_previous_values(catalog, merged))
    new = checkpoint(R.select_new_offers(offers, catalog))
    categories = R.infer_category(new, catalog)
    start = ids.next_id(catalog)
    numbered = ids.assign_ids(new, start, NEW_OFFER_BUCKETS, NEW_OFFER_ORDER)
    new_rows = R.conform_new_offers(numbered, categories)
    master = append_rows(conform_catalog(existing), new_rows)
    return {
        "offers": offers,
        "merged": merged,
        "new_offers": new,
        "master": master,
        "exported": export_order(drop_priceless_rows(master)),
    }


def run_counts_of(lines: DataFrame, catalog: DataFrame, result: dict) -> DataFrame:
    """One row of run metrics: lines, offers, unmatched products, new SKUs, removed rows.

    The six counts are one-row aggregates combined in a single plan, so
    they run as one job and nothing passes through the driver.
    """
    parts = {
        "lines": lines.agg(F.count(F.lit(1)).alias("n")),
        "offers": result["offers"].agg(F.count(F.lit(1)).alias("n")),
        "unmatched": result["merged"].agg(F.count_if(F.col("matched_by").isNull()).alias("n")),
        "new_refs": R.new_references(lines, catalog).agg(F.count(F.lit(1)).alias("n")),
        "master": result["master"].agg(F.count(F.lit(1)).alias("n")),
        "exported": result["exported"].agg(F.count(F.lit(1)).alias("n")),
    }
    union = None
    for label, df in parts.items():
        part = df.select(F.lit(label).alias("k"), F.col("n").cast("bigint").alias("n"))
        union = part if union is None else union.unionByName(part)
    row = union.groupBy().pivot("k", list(parts)).agg(F.first("n"))
    return row.select(
        "lines", "offers", "unmatched", "new_refs",
        (F.col("master") - F.col("exported")).alias("removed"),
    )


def run_supplier_sync(spark: SparkSession, catalog: DataFrame, lines: DataFrame, out_root: str) -> dict:
    """The whole sync with its outputs saved under ``out_root``.

    The master catalog is saved before priceless rows are dropped, then the
    export, then the run counts.
    """
    result = sync_catalog(catalog, lines)
    master_path = store.replace_table(result["master"], out_root, "catalog_master")
    master = spark.read.parquet(master_path)
    export_path = store.replace_table(export_order(drop_priceless_rows(master)), out_root, "catalog_export")
    result["master"] = master
    result["exported"] = spark.read.parquet(export_path)
    counts = run_counts_of(lines, catalog, result)
    store.replace_table(counts, out_root, "supplier_sync_counts")
    result["counts"] = counts
    return result


# --------------------------------------------------------------- reports

def _inputs(spark: SparkSession, root: str):
    # the stored catalog must name its products; absent columns are only
    # filled in after this check
    store.require_columns(store.read_current(spark, root, "catalog"), ["name"], "catalog")
    return load(spark, root, "catalog"), load(spark, root, "price_lines")


def dedupe_offers(spark: SparkSession, root: str) -> DataFrame:
    """One supplier offer per cleaned SKU: the latest with a cost, else the latest."""
    return R.dedupe_offers(load(spark, root, "price_lines"))


_REF = D.reference_key("ref")
_HAS_COST = f"coalesce({D.strip_ws('cost')} <> '', false)"
OFFERS_CTE = (
    f"offers AS (SELECT ref, message_id, sent_at, table_no, side, row_no, family, cost, supplier_stock "
    f"FROM (SELECT {_REF} AS ref, message_id, sent_at, table_no, side, row_no, family, cost, supplier_stock, "
    f"row_number() OVER (PARTITION BY {_REF} ORDER BY {_HAS_COST} DESC, sent_at DESC NULLS LAST, "
    f"message_id DESC, table_no DESC, side DESC, row_no DESC) AS rn FROM price_lines WHERE {_REF} IS NOT NULL) "
    f"WHERE rn = 1)"
)
DEDUPE_OFFERS_SQL = f"WITH {OFFERS_CTE} SELECT * FROM offers"


def primary_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each product with the offer matching its cleaned shop A SKU."""
    catalog, lines = _inputs(spark, root)
    return R.join_offers_primary(catalog, R.dedupe_offers(lines))


JOIN_OFFERS_PRIMARY_SQL = (
    f"WITH {OFFERS_CTE} SELECT c.id, {D.reference_key('c.ref_a')} AS ref_a, o.cost AS offer_cost, "
    f"{D.normalize_stock('o.supplier_stock')} AS offer_stock, o.ref IS NOT NULL AS matched "
    f"FROM catalog c LEFT JOIN offers o ON o.ref = {D.reference_key('c.ref_a')}"
)


def fallback_matches(spark: SparkSession, root: str) -> DataFrame:
    """Primary matches, retried on shop B's SKU where no cost was found."""
    catalog, lines = _inputs(spark, root)
    return R.join_offers_fallback(catalog, R.dedupe_offers(lines))


MERGED_CTE = (
    f"{OFFERS_CTE}, j AS (SELECT c.id, p.ref AS p_ref, p.cost AS p_cost, "
    f"{D.normalize_stock('p.supplier_stock')} AS p_stock, f.ref AS f_ref, f.cost AS f_cost, "
    f"{D.normalize_stock('f.supplier_stock')} AS f_stock FROM catalog c "
    f"LEFT JOIN offers p ON p.ref = {D.reference_key('c.ref_a')} "
    f"LEFT JOIN offers f ON f.ref = {D.reference_key('c.ref_b')} "
    f"AND coalesce({D.strip_ws('p.cost')} = '', true)), "
    f"merged AS (SELECT id, CASE WHEN f_cost IS NOT NULL THEN f_cost ELSE p_cost END AS offer_cost, "
    f"CASE WHEN f_stock IS NOT NULL THEN f_stock ELSE p_stock END AS offer_stock, "
    f"CASE WHEN f_cost IS NOT NULL OR f_stock IS NOT NULL THEN 'b' WHEN p_ref IS NOT NULL THEN 'a' "
    f"WHEN f_ref IS NOT NULL THEN 'b' END AS matched_by FROM j)"
)
JOIN_OFFERS_FALLBACK_SQL = f"WITH {MERGED_CTE} SELECT * FROM merged"


def merged_values(spark: SparkSession, root: str) -> DataFrame:
    """Catalog cost and stock after the merge: a fresh non-null value wins."""
    catalog, lines = _inputs(spark, root)
    merged = R.join_offers_fallback(catalog, R.dedupe_offers(lines))
    return R.keep_previous_values(catalog, merged).select("id", "cost", "supplier_stock")


KEEP_PREVIOUS_VALUES_SQL = (
    f"WITH {MERGED_CTE} SELECT c.id, coalesce(m.offer_cost, c.cost) AS cost, "
    f"coalesce(m.offer_stock, c.supplier_stock) AS supplier_stock FROM catalog c JOIN merged m USING (id)"
)


def changed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per merged column, how many products get a different non-null value."""
    catalog, lines = _inputs(spark, root)
    return R.count_changes(catalog, R.join_offers_fallback(catalog, R.dedupe_offers(lines)))


COUNT_CHANGES_SQL = (
    f"WITH {MERGED_CTE}, x AS (SELECT c.cost, c.supplier_stock, m.offer_cost, m.offer_stock "
    f"FROM catalog c JOIN merged m USING (id)) "
    f"SELECT 'cost' AS column_name, count(*) FILTER (WHERE offer_cost IS NOT NULL AND offer_cost "
    f"IS DISTINCT FROM cost) AS changed FROM x UNION ALL SELECT 'supplier_stock', count(*) FILTER "
    f"(WHERE offer_stock IS NOT NULL AND offer_stock IS DISTINCT FROM supplier_stock) FROM x"
)


def known_references(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned shop SKUs the catalog already knows."""
    return R.known_references(load(spark, root, "catalog"))


KNOWN_CTE = (
    f"known AS (SELECT DISTINCT r AS ref FROM (SELECT {D.reference_key('ref_a')} AS r FROM catalog "
    f"UNION ALL SELECT {D.reference_key('ref_b')} FROM catalog) WHERE r IS NOT NULL)"
)
KNOWN_REFERENCES_SQL = f"WITH {KNOWN_CTE} SELECT ref FROM known"


def new_references(spark: SparkSession, root: str) -> DataFrame:
    """Supplier SKUs no catalog shop SKU matches."""
    catalog, lines = _inputs(spark, root)
    return R.new_references(lines, catalog)


NEW_REFERENCES_SQL = (
    f"WITH {KNOWN_CTE} SELECT DISTINCT {_REF} AS ref FROM price_lines "
    f"WHERE {_REF} IS NOT NULL AND {_REF} NOT IN (SELECT ref FROM known)"
)

NEW_OFFERS_CTE = f"{OFFERS_CTE}, {KNOWN_CTE}, new AS (SELECT * FROM offers WHERE ref NOT IN (SELECT ref FROM known))"


def new_offers(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated offers whose SKU the catalog does not know."""
    catalog, lines = _inputs(spark, root)
    return R.select_new_offers(R.dedupe_offers(lines), catalog)


SELECT_NEW_OFFERS_SQL = f"WITH {NEW_OFFERS_CTE} SELECT * FROM new"


def family_matches(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of new-offer family and catalog product whose name contains it."""
    catalog, lines = _inputs(spark, root)
    new = R.select_new_offers(R.dedupe_offers(lines), catalog)
    return R.match_family_to_names(R._families(new), catalog)


MATCH_CTE = (
    f"{NEW_OFFERS_CTE}, fams AS (SELECT DISTINCT family FROM new WHERE family IS NOT NULL "
    f"AND {D.strip_ws('family')} <> ''), pairs AS (SELECT f.family, c.id, c.subcategory_id FROM fams f "
    f"JOIN catalog c ON c.name IS NOT NULL AND contains(lower(c.name), lower(f.family)))"
)
MATCH_FAMILY_TO_NAMES_SQL = f"WITH {MATCH_CTE} SELECT * FROM pairs"


def inferred_categories(spark: SparkSession, root: str) -> DataFrame:
    """Subcategory guessed for each new-offer family."""
    catalog, lines = _inputs(spark, root)
    new = R.select_new_offers(R.dedupe_offers(lines), catalog)
    return R.infer_category(new, catalog)


INFER_CTE = (
    f"{MATCH_CTE}, votes AS (SELECT family, subcategory_id, count(*) AS n FROM pairs "
    f"WHERE subcategory_id IS NOT NULL GROUP BY ALL), best AS (SELECT family, subcategory_id FROM "
    f"(SELECT *, row_number() OVER (PARTITION BY family ORDER BY n DESC, subcategory_id) AS rn FROM votes) "
    f"WHERE rn = 1), cats AS (SELECT a.family, coalesce(b.subcategory_id, -1) AS subcategory_id FROM "
    f"(SELECT DISTINCT family FROM new) a LEFT JOIN best b ON a.family IS NOT DISTINCT FROM b.family)"
)
INFER_CATEGORY_SQL = f"WITH {INFER_CTE} SELECT * FROM cats"


def next_product_id(spark: SparkSession, root: str) -> DataFrame:
    """The next free product id."""
    return ids.next_id_frame(load(spark, root, "catalog"))


NEXT_ID_SQL = "SELECT coalesce(max(id), 0) + 1 AS next_id FROM catalog"


def new_offer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of new supplier products, consecutive after the largest id, in offer order."""
    catalog, lines = _inputs(spark, root)
    new = R.select_new_offers(R.dedupe_offers(lines), catalog)
    return ids.assign_ids(new, ids.next_id(catalog), NEW_OFFER_BUCKETS, NEW_OFFER_ORDER).select("ref", "id")


IDS_CTE = (
    f"{INFER_CTE}, numbered AS (SELECT new.*, (SELECT coalesce(max(id), 0) FROM catalog) + "
    f"row_number() OVER (ORDER BY sent_at NULLS FIRST, message_id, table_no, side, row_no) AS id FROM new)"
)
ASSIGN_IDS_SQL = f"WITH {IDS_CTE} SELECT ref, id FROM numbered"

_NEW_ROWS = (
    "SELECT n.id, n.ref AS official_ref, n.family AS name, n.cost, "
    f"{D.normalize_stock('n.supplier_stock')} AS supplier_stock, k.subcategory_id, "
    "CAST(NULL AS BIGINT) AS seed_id, n.ref AS ref_a, NULL AS list_price_a, NULL AS price_a, NULL AS stock_a, "
    "NULL AS url_a, NULL AS ref_b, NULL AS list_price_b, NULL AS price_b, NULL AS stock_b, NULL AS url_b "
    "FROM numbered n LEFT JOIN cats k ON n.family IS NOT DISTINCT FROM k.family"
)


def new_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    """New supplier offers shaped as catalog rows with ids and subcategories."""
    catalog, lines = _inputs(spark, root)
    # read by the numbering, the list of families and their matching
    new = checkpoint(R.select_new_offers(R.dedupe_offers(lines), catalog))
    numbered = ids.assign_ids(new, ids.next_id(catalog), NEW_OFFER_BUCKETS, NEW_OFFER_ORDER)
    return R.conform_new_offers(numbered, R.infer_category(new, catalog))


CONFORM_NEW_OFFERS_SQL = f"WITH {IDS_CTE} {_NEW_ROWS}"

_EXISTING_ROWS = (
    "SELECT c.id, c.official_ref, c.name, coalesce(m.offer_cost, c.cost) AS cost, "
    "coalesce(m.offer_stock, c.supplier_stock) AS supplier_stock, c.subcategory_id, c.seed_id, "
    f"{D.reference_key('c.ref_a')} AS ref_a, c.list_price_a, c.price_a, c.stock_a, c.url_a, "
    f"{D.reference_key('c.ref_b')} AS ref_b, c.list_price_b, c.price_b, c.stock_b, c.url_b "
    "FROM catalog c JOIN merged m USING (id)"
)
_PRICED = " OR ".join(
    f"coalesce({D.strip_ws(c)} <> '', false)" for c in ("cost", "price_a", "list_price_a", "price_b", "list_price_b")
)
MASTER_CTE = (
    f"{IDS_CTE}, {MERGED_CTE[len(OFFERS_CTE) + 2:]}, "
    f"master AS ({_EXISTING_ROWS} UNION ALL {_NEW_ROWS})"
)


def supplier_sync(spark: SparkSession, root: str) -> DataFrame:
    """The synced catalog export: upserted products plus new ones, priceless rows dropped.

    The master catalog, the export and the run counts are saved in a new folder under the work folder.
    """
    catalog, lines = _inputs(spark, root)
    return run_supplier_sync(spark, catalog, lines, fresh_dir(spark, "supplier-sync"))["exported"]


SUPPLIER_SYNC_SQL = f"WITH {MASTER_CTE} SELECT * FROM master WHERE {_PRICED}"


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run metrics of a supplier sync of the stored tables."""
    catalog, lines = _inputs(spark, root)
    return run_counts_of(lines, catalog, sync_catalog(catalog, lines))


RUN_COUNTS_SQL = (
    f"WITH {MASTER_CTE} SELECT (SELECT count(*) FROM price_lines) AS lines, "
    f"(SELECT count(*) FROM offers) AS offers, "
    f"(SELECT count(*) FROM merged WHERE matched_by IS NULL) AS unmatched, "
    f"(SELECT count(DISTINCT {_REF}) FROM price_lines WHERE {_REF} IS NOT NULL AND {_REF} NOT IN "
    f"(SELECT ref FROM known)) AS new_refs, "
    f"(SELECT count(*) FROM master) - (SELECT count(*) FROM master WHERE {_PRICED}) AS removed"
)


def normalized_stock(spark: SparkSession, root: str) -> DataFrame:
    """Supplier stock labels trimmed and upper-cased."""
    return load(spark, root, "price_lines").select(
        "message_id", "table_no", "side", "row_no",
        normalize_stock(F.col("supplier_stock")).alias("supplier_stock"))


NORMALIZE_STOCK_SQL = (
    f"SELECT message_id, table_no, side, row_no, {D.normalize_stock('supplier_stock')} AS supplier_stock "
    f"FROM price_lines"
)


def supplier_cost_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a SKU's supplier cost between successive price lines, in offer order."""
    lines = load(spark, root, "price_lines").withColumn("ref", reference_key(F.col("ref"))).where(
        F.col("ref").isNotNull())
    changes = value_changes(lines, ["ref"], "sent_at", "cost", ("message_id", "table_no", "side", "row_no"))
    return changes.select("ref", "message_id", "sent_at", "table_no", "side", "row_no",
                          F.col("previous_value").alias("previous_cost"), "cost")


SUPPLIER_COST_HISTORY_SQL = (
    f"WITH l AS (SELECT {_REF} AS ref, message_id, sent_at, table_no, side, row_no, cost, "
    f"lag(cost) OVER w AS previous_cost, row_number() OVER w AS rn FROM price_lines WHERE {_REF} IS NOT NULL "
    "WINDOW w AS (PARTITION BY " + _REF + " ORDER BY sent_at NULLS FIRST, message_id, table_no, side, row_no)) "
    "SELECT ref, message_id, sent_at, table_no, side, row_no, previous_cost, cost FROM l "
    "WHERE rn > 1 AND previous_cost IS DISTINCT FROM cost"
)


def join_offers_all(spark: SparkSession, root: str) -> DataFrame:
    """Every supplier price line attached to the products with its SKU."""
    return R.join_offers_all(load(spark, root, "catalog"), load(spark, root, "price_lines"))


JOIN_OFFERS_ALL_SQL = (
    f"SELECT c.id, c.ref_a, message_id, sent_at, table_no, side, row_no, l.cost AS offer_cost, "
    f"{D.normalize_stock('supplier_stock')} AS offer_stock FROM (SELECT id, {D.reference_key('ref_a')} AS ref_a FROM catalog) c "
    f"LEFT JOIN (SELECT *, {_REF} AS key FROM price_lines) l ON l.key = c.ref_a"
)
