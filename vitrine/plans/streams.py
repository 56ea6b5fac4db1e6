"""Incremental jobs over the stored tables, watched as file stream sources.

Each function takes ``(spark, root)``, watches the table's files under
``root`` as a stream, processes everything available and returns the
resulting table. Run against a landing folder that receives new files,
the same jobs process only what arrived since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.shape import conform_catalog, ensure_columns
from vitrine.plans.tables import load
from vitrine.session import fresh_dir
from vitrine.sources.tables import stream_path
from vitrine.streaming import jobs


def stream_latest_pages(spark: SparkSession, root: str) -> DataFrame:
    """The current capture of every URL, maintained from the capture stream."""
    source = stream_path(spark, root, "page_snapshots")
    return jobs.stream_latest_pages(spark, source, fresh_dir(spark, "stream-pages"))


def stream_competitor_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The catalog refreshed incrementally from the capture stream."""
    catalog = conform_catalog(ensure_columns(load(spark, root, "catalog")))
    source = stream_path(spark, root, "page_snapshots")
    return jobs.stream_competitor_refresh(spark, catalog, source, fresh_dir(spark, "stream-refresh"))


def stream_supplier_offers(spark: SparkSession, root: str) -> DataFrame:
    """Staged offers extracted incrementally from the mail stream."""
    source = stream_path(spark, root, "messages")
    return jobs.stream_supplier_offers(spark, source, fresh_dir(spark, "stream-offers"))
