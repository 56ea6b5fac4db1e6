"""Loading the stored tables of a table folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine import schemas
from vitrine.sources.tables import scan_or_empty, scan_table


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A required table with its declared column types."""
    return scan_table(spark, root, name, schemas.TABLES.get(name))


def load_optional(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An optional table; absent means empty."""
    return scan_or_empty(spark, root, name, schemas.TABLES[name])


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "catalog")
