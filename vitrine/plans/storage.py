"""Table scans and sinks as jobs: load, save, replace, publish.

Each public function takes ``(spark, root)`` where ``root`` is a folder of
stored tables. Jobs that write use a fresh folder under the session's
shared work folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.functions import duck as D
from vitrine.operators import margins as M
from vitrine.plans.catalog import MARGIN_REPORT_SQL
from vitrine.session import fresh_dir
from vitrine.sources import tables as store


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with its declared column types; a missing table is an error."""
    return store.scan_table(spark, root, "catalog", schemas.CATALOG)


SCAN_TABLE_SQL = "SELECT * FROM catalog"


def scan_or_empty(spark: SparkSession, root: str) -> DataFrame:
    """The attribute values, or an empty table with their columns when absent."""
    return store.scan_or_empty(spark, root, "attribute_values", schemas.ATTRIBUTE_VALUES)


SCAN_OR_EMPTY_SQL = "SELECT product_id, attribute_id, value FROM attribute_values"


def scan_run_date(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Page captures of one UTC day (by default the newest capture's day)."""
    return store.scan_run_date(spark, root, "page_snapshots", run_date)


SCAN_RUN_DATE_SQL = (
    f"SELECT url, captured_at, status, html, {D.utc_date('captured_at')} AS run_date FROM page_snapshots "
    f"WHERE {D.utc_date('captured_at')} = (SELECT max({D.utc_date('captured_at')}) FROM page_snapshots)"
)


def write_table(spark: SparkSession, root: str) -> DataFrame:
    """The catalog saved as a named table in a fresh folder and read back."""
    out = fresh_dir(spark, "write-table")
    catalog = store.scan_table(spark, root, "catalog", schemas.CATALOG)
    store.write_table(catalog, out, "catalog")
    return spark.read.parquet(store.table_path(out, "catalog"))


def replace_table(spark: SparkSession, root: str) -> DataFrame:
    """A folder's catalog replaced by its own margin report, then read back.

    The catalog is first copied into a fresh folder so the stored tables
    stay untouched; the job then reads that catalog and replaces it with a
    new committed version. Sibling tables are not touched.
    """
    folder = fresh_dir(spark, "replace-table")
    store.write_table(store.scan_table(spark, root, "catalog", schemas.CATALOG), folder, "catalog")
    store.write_table(store.scan_table(spark, root, "attributes", schemas.ATTRIBUTES), folder, "attributes")
    before = store.scan_table(spark, folder, "catalog", schemas.CATALOG)
    store.replace_table(M.margin_report(before), folder, "catalog")
    return store.read_current(spark, folder, "catalog")


REPLACE_TABLE_SQL = MARGIN_REPORT_SQL


def publish_tables(spark: SparkSession, root: str) -> DataFrame:
    """Catalog, attributes and values published as one version; row counts read back."""
    out = fresh_dir(spark, "publish")
    names = ("catalog", "attributes", "attribute_values")
    tables = {n: store.scan_table(spark, root, n, schemas.TABLES[n]) for n in names}
    store.publish_tables(tables, out)
    counts = None
    for n in names:
        part = store.read_published(spark, out, n).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


PUBLISH_TABLES_SQL = (
    "SELECT 'catalog' AS table_name, count(*) AS rows FROM catalog UNION ALL "
    "SELECT 'attributes', count(*) FROM attributes UNION ALL "
    "SELECT 'attribute_values', count(*) FROM attribute_values"
)
