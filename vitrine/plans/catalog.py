"""Catalog reports: column cleaning, margins and the margin job.

Each public function takes ``(spark, root)`` where ``root`` is a folder of
stored tables, and returns a DataFrame. The ``*_SQL`` constants state the
same answers in DuckDB SQL over the stored tables, for tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.functions import (
    clean_reference,
    coerce_numeric,
    decimal_price,
    integer_price,
    rescale_cost,
    strip_brackets,
    supplier_price,
)
from vitrine.functions import duck as D
from vitrine.operators import graph as G
from vitrine.operators import insights as I
from vitrine.operators import margins as M
from vitrine.operators import shape
from vitrine.operators import reconcile as R
from vitrine.plans.tables import catalog as load_catalog
from vitrine.plans.tables import load
from vitrine.session import fresh_dir
from vitrine.sources import tables as store

DEFAULT_RUN_DATE = dt.date(2026, 12, 31)


# ------------------------------------------------------------ column rules

def rescale_costs(spark: SparkSession, root: str) -> DataFrame:
    """Supplier cost text as whole units, hundredfold costs divided back."""
    return load_catalog(spark, root).select("id", rescale_cost(F.col("cost")).alias("cost_units"))


RESCALE_COSTS_SQL = f"SELECT id, {D.rescale_cost('cost')} AS cost_units FROM catalog"


def integer_prices(spark: SparkSession, root: str) -> DataFrame:
    """Shop A price text as whole units (every dot is a thousands mark)."""
    return load_catalog(spark, root).select("id", integer_price(F.col("price_a")).alias("price_a_units"))


INTEGER_PRICES_SQL = f"SELECT id, {D.integer_price('price_a')} AS price_a_units FROM catalog"


def decimal_prices(spark: SparkSession, root: str) -> DataFrame:
    """Shop B price text read as a decimal number, comma as decimal mark."""
    return load_catalog(spark, root).select("id", decimal_price(F.col("price_b")).alias("price_b_value"))


DECIMAL_PRICES_SQL = f"SELECT id, {D.decimal_price('price_b')} AS price_b_value FROM catalog"


def supplier_prices(spark: SparkSession, root: str) -> DataFrame:
    """Supplier cost text rewritten as ``'<units>,000'``."""
    return load_catalog(spark, root).select("id", supplier_price(F.col("cost")).alias("cost_text"))


SUPPLIER_PRICES_SQL = f"SELECT id, {D.supplier_price('cost')} AS cost_text FROM catalog"


def coerce_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Shop B price as a number only where the whole text is numeric."""
    return load_catalog(spark, root).select("id", coerce_numeric(F.col("price_b")).alias("price_b_number"))


COERCE_NUMERIC_SQL = f"SELECT id, {D.coerce_numeric('price_b')} AS price_b_number FROM catalog"


def clean_references(spark: SparkSession, root: str) -> DataFrame:
    """Shop and official SKUs as upper-case ASCII letters and digits."""
    return load_catalog(spark, root).select(
        "id",
        clean_reference(F.col("ref_a")).alias("ref_a"),
        clean_reference(F.col("ref_b")).alias("ref_b"),
        clean_reference(F.col("official_ref")).alias("official_ref"),
    )


CLEAN_REFERENCES_SQL = (
    f"SELECT id, {D.clean_reference('ref_a')} AS ref_a, {D.clean_reference('ref_b')} AS ref_b, "
    f"{D.clean_reference('official_ref')} AS official_ref FROM catalog"
)


def strip_shop_a_brackets(spark: SparkSession, root: str) -> DataFrame:
    """Shop A SKUs without the square brackets the shop prints."""
    return load_catalog(spark, root).select("id", strip_brackets(F.col("ref_a")).alias("ref_a"))


STRIP_BRACKETS_SQL = "SELECT id, replace(replace(ref_a, '[', ''), ']', '') AS ref_a FROM catalog"


def first_non_empty_price(spark: SparkSession, root: str) -> DataFrame:
    """First usable price text: price_a, list_price_a, price_b, list_price_b."""
    cols = ["price_a", "list_price_a", "price_b", "list_price_b"]
    return load_catalog(spark, root).select("id", shape.first_non_empty(cols).alias("best_price"))


FIRST_NON_EMPTY_SQL = (
    "SELECT id, coalesce(NULLIF(price_a, ''), NULLIF(list_price_a, ''), NULLIF(price_b, ''), "
    "NULLIF(list_price_b, '')) AS best_price FROM catalog"
)


def trimmed_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every text column of the catalog stripped of Unicode white space."""
    return shape.trim_strings(store.read_current(spark, root, "catalog"))


def _trim_sql() -> str:
    cols = []
    for f in schemas.CATALOG.fields:
        if f.dataType.typeName() == "string":
            cols.append(f"{D.strip_ws(f.name)} AS {f.name}")
        else:
            cols.append(f.name)
    return "SELECT " + ", ".join(cols) + " FROM catalog"


TRIM_STRINGS_SQL = _trim_sql()


def completed_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with every shop column present (absent ones null)."""
    return shape.ensure_columns(store.read_current(spark, root, "catalog"))


ENSURE_COLUMNS_SQL = "SELECT " + ", ".join(f.name for f in schemas.CATALOG.fields) + " FROM catalog"


def priced_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows that carry at least one non-blank price."""
    return shape.drop_priceless_rows(load_catalog(spark, root))


DROP_PRICELESS_ROWS_SQL = "SELECT * FROM catalog WHERE " + " OR ".join(
    f"coalesce({D.strip_ws(c)} <> '', false)" for c in shape.PRICE_COLUMNS
)


def stamped_catalog(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Each catalog id labelled with the run date written day-month-year."""
    return shape.stamp_run_date(load_catalog(spark, root).select("id"), run_date)


STAMP_RUN_DATE_SQL = (
    "SELECT id, DATE '2026-12-31' AS run_date, '31-12-2026' AS run_label FROM catalog"
)


# ----------------------------------------------------------------- margins

def shop_margins(spark: SparkSession, root: str) -> DataFrame:
    """Each shop's markup over supplier cost, tax removed, in percent."""
    return M.with_margins(load_catalog(spark, root)).select("id", "margin_a", "margin_b")


_COST = D.rescale_cost("cost")
_MA = D.shop_margin(_COST, D.integer_price("price_a"))
_MB = D.shop_margin(_COST, D.coerce_numeric("price_b"))
_MARGINS_CTE = (
    f"WITH m AS (SELECT *, {_MA} AS margin_a, {_MB} AS margin_b FROM catalog), "
    f"mm AS (SELECT *, {D.round2_even('(margin_a + margin_b) / 2.0')} AS margin_mean FROM m) "
)

SHOP_MARGINS_SQL = _MARGINS_CTE + "SELECT id, margin_a, margin_b FROM mm"


def mean_margins(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the two rounded shop margins, rounded again."""
    return M.with_margins(load_catalog(spark, root)).select("id", "margin_mean")


MEAN_MARGIN_SQL = _MARGINS_CTE + "SELECT id, margin_mean FROM mm"

_KEEP = "NOT (coalesce(margin_a > 35, false) OR coalesce(margin_b > 35, false))"


def kept_margins(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows whose margins are all at most 35 (nulls never drop)."""
    m = M.with_margins(load_catalog(spark, root))
    return shape.drop_high_margins(m, ("margin_a", "margin_b"), 35.0).select("id", "margin_a", "margin_b")


DROP_HIGH_MARGINS_SQL = _MARGINS_CTE + f"SELECT id, margin_a, margin_b FROM mm WHERE {_KEEP}"


def run_margin_report(spark: SparkSession, root: str, out_root: str,
                      run_date: dt.date = DEFAULT_RUN_DATE, threshold: float = 35.0) -> dict:
    """The whole margin job.

    Reads the catalog, writes the report (replacing an earlier one) and its
    dated copy under ``out_root``, and returns the written report, the
    archive day and the number of rows removed by the margin threshold.
    """
    catalog = load_catalog(spark, root)
    report = M.margin_report(catalog, threshold)
    path = store.replace_table(report, out_root, "margin_report")
    written = spark.read.parquet(path)
    store.archive_snapshot(shape.stamp_run_date(written, run_date).drop("run_date"),
                           out_root, "margin_report_archive", run_date)
    counts = catalog.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    kept = written.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return {"report": written, "removed": counts - kept,
            "archive": store.read_archive_day(spark, out_root, "margin_report_archive", run_date)
            .select(*M.REPORT_COLUMNS, "run_date", "run_label")}


def margin_report(spark: SparkSession, root: str) -> DataFrame:
    """Margin report of the stored catalog at threshold 35, as published."""
    return run_margin_report(spark, root, fresh_dir(spark, "margin-report"))["report"]


MARGIN_REPORT_SQL = _MARGINS_CTE + (
    "SELECT id, official_ref, name, " + _COST + " AS cost, supplier_stock, "
    "subcategory_id, seed_id, ref_a, list_price_a, " + D.integer_price("price_a") + " AS price_a, "
    "stock_a, url_a, ref_b, price_b, stock_b, url_b, margin_a, margin_b, margin_mean "
    f"FROM mm WHERE {_KEEP}"
)


MARGIN_REPORT_ARCHIVE_SQL = (
    "SELECT *, DATE '2026-12-31' AS run_date, '31-12-2026' AS run_label FROM (" + MARGIN_REPORT_SQL + ")"
)


def margin_report_archive(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The dated copy of the margin report for ``run_date``, read back."""
    out = fresh_dir(spark, "margin-archive")
    run_margin_report(spark, root, out, run_date)
    # A same-day rerun replaces only that day's partition.
    return run_margin_report(spark, root, out, run_date)["archive"]


def cheaper_shop(spark: SparkSession, root: str) -> DataFrame:
    """For products priced by both shops, the cheaper shop and the gap."""
    return M.cheaper_shop(load_catalog(spark, root))


CHEAPER_SHOP_SQL = (
    f"WITH p AS (SELECT id, CAST({D.integer_price('price_a')} AS DOUBLE) AS a, "
    f"{D.coerce_numeric('price_b')} AS b FROM catalog) "
    "SELECT id, a AS price_a_value, b AS price_b_value, "
    "CASE WHEN a < b THEN 'a' WHEN b < a THEN 'b' ELSE 'tie' END AS cheaper, abs(a - b) AS gap "
    "FROM p WHERE a IS NOT NULL AND b IS NOT NULL"
)


def margin_by_subcategory(spark: SparkSession, root: str) -> DataFrame:
    """Average shop margins per subcategory, before any threshold."""
    return M.margin_by_subcategory(load_catalog(spark, root))


MARGIN_BY_SUBCATEGORY_SQL = _MARGINS_CTE + (
    "SELECT subcategory_id, count(*) AS products, count(margin_a) AS with_margin_a, "
    "count(margin_b) AS with_margin_b, avg(margin_a) AS avg_margin_a, avg(margin_b) AS avg_margin_b, "
    "avg(margin_mean) AS avg_margin_mean FROM mm GROUP BY subcategory_id"
)


def top_margin_products(spark: SparkSession, root: str) -> DataFrame:
    """The five products with the highest mean margin per subcategory."""
    return M.top_margin_products(load_catalog(spark, root), 5)


TOP_MARGIN_PRODUCTS_SQL = _MARGINS_CTE + (
    ", r AS (SELECT subcategory_id, CAST(row_number() OVER (PARTITION BY subcategory_id "
    "ORDER BY margin_mean DESC, id) AS INTEGER) AS rank, id, name, margin_mean FROM mm "
    "WHERE margin_mean IS NOT NULL AND subcategory_id IS NOT NULL) SELECT * FROM r WHERE rank <= 5"
)


def approx_margin_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of shop A margins per subcategory."""
    return M.approx_margin_quantiles(load_catalog(spark, root))


# ------------------------------------------------------- SKU sharing, offers

def shared_references(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned SKUs held by more than one catalog product."""
    return G.shared_references(load_catalog(spark, root))


_SKU_PAIRS_CTE = (
    "pairs AS (SELECT DISTINCT id, ref FROM (" + " UNION ALL ".join(
        f"SELECT id, {D.reference_key(c)} AS ref FROM catalog" for c in G.SKU_COLUMNS) + ") WHERE ref IS NOT NULL)"
)
SHARED_REFERENCES_SQL = (
    f"WITH {_SKU_PAIRS_CTE} SELECT ref, count(*) AS products, list_sort(list(id)) AS ids "
    "FROM pairs GROUP BY ref HAVING count(*) >= 2"
)


def product_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows grouped into clusters of rows linked by shared SKUs."""
    return G.product_clusters(load_catalog(spark, root))


PRODUCT_CLUSTERS_SQL = (
    f"WITH RECURSIVE {_SKU_PAIRS_CTE}, edges AS (SELECT a.id AS src, b.id AS dst FROM pairs a "
    "JOIN pairs b USING (ref)), reach(src, dst) AS (SELECT id, id FROM catalog UNION "
    "SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src) "
    "SELECT src AS id, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size FROM reach GROUP BY src"
)


def approx_distinct_refs(spark: SparkSession, root: str) -> DataFrame:
    """Lines and distinct supplier SKUs per month of the staged price lines."""
    return I.monthly_refs(load(spark, root, "price_lines"))


APPROX_DISTINCT_REFS_SQL = (
    f"SELECT CAST(date_trunc('month', {D.utc_date('sent_at')}) AS DATE) AS month, count(*) AS lines, "
    f"count(DISTINCT {D.reference_key('ref')}) AS distinct_refs FROM price_lines GROUP BY ALL"
)


def labelled_names(catalog: DataFrame) -> DataFrame:
    """Catalog rows usable to learn subcategories.

    ``held_out`` marks the rows (ids divisible by 5) that never train, so that
    the accuracy of the model can be measured on them.
    """
    return catalog.where(F.col("name").isNotNull() & F.col("subcategory_id").isNotNull()).select(
        "id", "name", "subcategory_id", I.name_text(F.col("name")).alias("text"),
        I.first_word(F.col("name")).alias("first_word"), ((F.col("id") % 5) == 0).alias("held_out"))


def learned_subcategory(spark: SparkSession, root: str) -> DataFrame:
    """Subcategory predicted for each new supplier offer from its family and description.

    The model learns from the catalog rows with a name and a subcategory that are not held out.
    """
    catalog = load_catalog(spark, root)
    model = I.subcategory_model(labelled_names(catalog).where(~F.col("held_out")))
    new = R.select_new_offers(R.dedupe_offers(load(spark, root, "price_lines"), carry=("description",)), catalog)
    rows = new.select(
        "ref",
        I.name_text(F.concat_ws("", F.col("family"), F.col("description"))).alias("text"),
        I.first_word(F.col("family")).alias("first_word"),
    )
    return I.predict_subcategory(model, rows).select("ref", F.col("subcategory_pred").alias("subcategory_id"))


def exported_columns(spark: SparkSession, root: str) -> DataFrame:
    """The stored catalog with its columns in the order of the exported one."""
    return shape.export_order(store.read_current(spark, root, "catalog"))
