"""Jobs that bring together rows of one product or one attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions import duck as D
from vitrine.operators import graph, unify
from vitrine.plans.shops import competitor_refresh, run_competitor_refresh
from vitrine.plans.tables import load
from vitrine.session import checkpoint, fresh_dir
from vitrine.sources import tables as store


def match_names_across_shops(spark: SparkSession, root: str) -> DataFrame:
    """Products of shop A only and of shop B only whose names say they are the same."""
    return unify.match_names(competitor_refresh(spark, root))


def run_unify_products(catalog: DataFrame, values: DataFrame, out_root: str) -> str:
    """Merge catalog rows linked by a SKU, and move their specification values to the row that stays.

    Publishes ``catalog``, ``attribute_values`` and ``merged_ids`` (which id each merged one became) as one version
    of the group ``unified``; the catalog that discovery reads stays as it is. Returns the version's folder.
    """
    clusters = checkpoint(graph.product_clusters(catalog))
    moved = unify.merged_ids(clusters)
    return store.publish_tables({"catalog": unify.unify_products(catalog, clusters), "merged_ids": moved,
                                 "attribute_values": unify.move_values(values, "product_id", moved)}, out_root, "unified")


def unify_products(spark: SparkSession, root: str) -> DataFrame:
    """The refreshed catalog with one row per product, both shops' offers in it."""
    out = fresh_dir(spark, "unify")
    refreshed = run_competitor_refresh(spark, root, out)
    return store.scan_table(spark, run_unify_products(refreshed["catalog"], refreshed["attribute_values"], out), "catalog")


def run_merge_attributes(spark: SparkSession, root: str, out_root: str) -> str:
    """Merge attributes stored under several spellings and publish them with their distinct values; returns the version's folder."""
    attributes = load(spark, root, "attributes")
    moved = unify.merged_attributes(attributes)
    values = unify.move_values(load(spark, root, "attribute_values"), "attribute_id", moved)
    return store.publish_tables({"attributes": attributes.join(moved, "id", "left_anti"), "attribute_values": values.distinct()}, out_root)


def merge_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct specification values, each under the attribute that remains of its spellings."""
    version = run_merge_attributes(spark, root, fresh_dir(spark, "attributes"))
    return store.scan_table(spark, version, "attribute_values")


_KEY = f"CASE WHEN {D.slug('name')} = '' THEN lower(name) ELSE {D.slug('name')} END"
MERGE_ATTRIBUTES_SQL = (
    f"WITH k AS (SELECT id, max(id) OVER (PARTITION BY subcategory_id, {_KEY}) AS remaining FROM attributes "
    "WHERE name IS NOT NULL AND subcategory_id IS NOT NULL) "
    "SELECT DISTINCT product_id, coalesce(remaining, attribute_id) AS attribute_id, value FROM attribute_values v LEFT JOIN k ON v.attribute_id = k.id"
)
