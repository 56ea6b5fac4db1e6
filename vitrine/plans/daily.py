"""The daily chain: competitor refresh, then supplier sync, then the margin report.

The master catalog (every product, ids never reused) is kept apart from
the exports: priceless and high-margin products leave only the exported
catalog and the report, and keep their attribute values in the master.
Each stage marks its completion in the run folder, so a rerun after a
stop resumes from the first stage that did not finish.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import margins as M
from vitrine.operators.shape import stamp_run_date
from vitrine.plans import shops, supplier
from vitrine.plans.tables import load
from vitrine.session import fresh_dir
from vitrine.sources import tables as store

DEFAULT_RUN_DATE = dt.date(2026, 12, 31)


def _done(spark: SparkSession, out_root: str, stage: str) -> bool:
    return store.path_exists(spark, f"{out_root}/_stages/{stage}")


def _mark(spark: SparkSession, out_root: str, stage: str) -> None:
    store.write_marker(spark, f"{out_root}/_stages/{stage}", stage)


def run_daily(spark: SparkSession, root: str, out_root: str, run_date: dt.date = DEFAULT_RUN_DATE,
              threshold: float = 35.0) -> dict:
    """Run (or resume) the three jobs of one day over the tables of ``root`` into ``out_root``.

    Each run date has its own stages, so the next day runs anew in the same
    folder. It starts from the master catalog of the day before, if there is one.
    """
    out = out_root.rstrip("/")
    day = f"{out}/days/{run_date.isoformat()}"
    competitor = f"{day}/competitor"
    if not _done(spark, day, "competitor"):
        shops.run_competitor_refresh(spark, root, competitor,
                                     catalog_root=store.published_root(spark, out, "master"))
        _mark(spark, day, "competitor")
    refreshed, attributes, values = store.read_published(
        spark, competitor, "catalog", "attributes", "attribute_values")

    synced = f"{day}/supplier"
    if not _done(spark, day, "supplier"):
        supplier.run_supplier_sync(spark, refreshed, load(spark, root, "price_lines"), synced)
        _mark(spark, day, "supplier")
    master = store.read_current(spark, synced, "catalog_master")
    exported = store.read_current(spark, synced, "catalog_export")

    if not _done(spark, day, "publish"):
        store.publish_tables({"catalog": master, "attributes": attributes, "attribute_values": values}, out, "master")
        _mark(spark, day, "publish")

    if not _done(spark, day, "margin"):
        report_path = store.replace_table(M.margin_report(exported, threshold), out, "margin_report")
        written = spark.read.parquet(report_path)
        store.archive_snapshot(stamp_run_date(written, run_date).drop("run_date"), out,
                               "margin_report_archive", run_date)
        _mark(spark, day, "margin")
    return {
        "report": store.read_current(spark, out, "margin_report"),
        "master": store.read_published(spark, out, "catalog", group="master"),
        "exported": exported,
    }


def daily_catalog_run(spark: SparkSession, root: str) -> DataFrame:
    """The margin report at the end of the daily chain over the stored tables."""
    return run_daily(spark, root, fresh_dir(spark, "daily"))["report"]
