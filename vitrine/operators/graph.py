"""Catalog rows linked by shared SKUs: shared references and connected clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import reference_key
from vitrine.session import checkpoint

SKU_COLUMNS = ("ref_a", "ref_b", "official_ref")


def sku_pairs(catalog: DataFrame, cols=SKU_COLUMNS) -> DataFrame:
    """Distinct (id, ref) pairs over the non-empty cleaned SKUs of each row."""
    return (
        catalog.select("id", F.explode(F.array(*[reference_key(F.col(c)) for c in cols])).alias("ref"))
        .where(F.col("ref").isNotNull())
        .distinct()
    )


def shared_references(catalog: DataFrame) -> DataFrame:
    """Cleaned SKUs held by two or more catalog products, with the sorted ids."""
    pairs = sku_pairs(catalog)
    return (
        pairs.groupBy("ref")
        .agg(F.count(F.lit(1)).alias("products"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("products") >= 2)
    )


def product_clusters(catalog: DataFrame) -> DataFrame:
    """Connected components of rows that share a cleaned SKU, labelled by their smallest id.

    Only rows that share a SKU take part in the rounds; every other row is a
    cluster of its own. Labels start as each row's id. Each round moves the smallest label
    through every SKU (one aggregate per SKU, partial in every task, so a
    SKU shared by many rows costs one row per task), then jumps each label
    to its own label's label, which halves the remaining distance. Rounds
    stop when no label changes; labels are checkpointed each round to keep
    the plan short.
    """
    pairs = sku_pairs(catalog)
    shared = pairs.groupBy("ref").count().where("count > 1").select("ref")
    pairs = checkpoint(pairs.join(shared, "ref", "left_semi"))
    labels = pairs.select("id", F.col("id").alias("label")).distinct()
    while True:
        via_ref = (
            pairs.join(labels, "id").groupBy("ref").agg(F.min("label").alias("rl"))
            .join(pairs, "ref").groupBy("id").agg(F.min("rl").alias("cl"))
        )
        step = labels.join(via_ref, "id", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("cl"), F.col("label"))).alias("label"))
        jump = step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.id")).select(
            F.col("s.id").alias("id"), F.least(F.col("s.label"), F.col("t.label")).alias("label"))
        new = checkpoint(jump)
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return catalog.select("id").distinct().join(labels.join(sizes, "label"), "id", "left").select(
        "id", F.coalesce("label", "id").alias("cluster_id"), F.coalesce("cluster_size", F.lit(1)).cast("long").alias("cluster_size"))
