"""Rows that mean the same: products by name or SKU, and attributes by spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import reference_key, slug
from vitrine.functions.text import attribute_key
from vitrine.operators.attributes import build_attribute_lookup
from vitrine.schemas import SHOP_FIELDS, SHOPS


def match_names(catalog: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of products, one known from shop A only and one from shop B only, whose names share most words.

    Names of one subcategory match if at least ``percent`` per cent of the words in either are in both.
    Rows with equal words are compared once. Similar names must share one of their rarest words:
    a name of n words can lack only so many of the other's that, in order of rarity, the first
    ``n - ceil(n * percent / 100) + 1`` of both meet. Only those words are joined.
    """
    words = F.array_sort(F.array_distinct(F.filter(F.split(slug(F.col("name")), " "), lambda w: w != "")))
    side = F.when(F.col("url_a").isNotNull() & F.col("url_b").isNull(), "a").when(F.col("url_b").isNotNull() & F.col("url_a").isNull(), "b")
    rows = catalog.select("id", "subcategory_id", side.alias("side"), words.alias("words"), F.when(side == "a", reference_key(F.col("ref_a")))
                          .otherwise(reference_key(F.col("ref_b"))).alias("ref")).where("side is not null and subcategory_id is not null and size(words) > 0")
    names = rows.select("subcategory_id", "side", "words").distinct()
    each = names.select("subcategory_id", "side", "words", F.explode("words").alias("word"))
    counts = each.groupBy("subcategory_id", "word").count()
    rare = each.join(counts, ["subcategory_id", "word"]).groupBy("subcategory_id", "side", "words").agg(
        F.array_sort(F.collect_list(F.struct("count", "word"))).alias("by_rarity"))
    size = F.size("words")
    prefix = F.slice("by_rarity", F.lit(1), size - F.ceil(size * percent / 100).cast("int") + 1)
    keyed = rare.select("subcategory_id", "side", "words", F.explode(prefix).alias("w")).withColumn("word", F.col("w.word")).drop("w")
    a, b = (keyed.where(F.col("side") == s).select("subcategory_id", "word", F.col("words").alias(f"words_{s}")) for s in SHOPS)
    fits = (100 * F.least(F.size("words_a"), F.size("words_b")) >= percent * F.greatest(F.size("words_a"), F.size("words_b")))
    pairs = a.join(b, ["subcategory_id", "word"]).where(fits).select("subcategory_id", "words_a", "words_b").distinct()
    common = F.size(F.array_intersect("words_a", "words_b"))
    either = F.size("words_a") + F.size("words_b") - common
    pairs = pairs.where(100 * common >= percent * either).withColumn("similarity", common / either)
    for s in SHOPS:
        members = rows.where(F.col("side") == s).select("subcategory_id", F.col("words").alias(f"words_{s}"), F.col("id").alias(f"id_{s}"), F.col("ref").alias(f"r_{s}"))
        pairs = pairs.join(members, ["subcategory_id", f"words_{s}"])
    return pairs.select("id_a", "id_b", "similarity", F.coalesce(F.col("r_a") == F.col("r_b"), F.lit(False)).alias("same_ref"))


def unify_products(catalog: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per cluster of ``product_clusters``, under its smallest id.

    A shop's columns come together from one row: the smallest id with that shop's URL, else with its
    SKU, else of all. Cost and supplier stock come from the smallest id with a cost, else of all. Any other
    column takes its value from the smallest id that has one. A row alone in its cluster stays as it is.
    """
    own = catalog.columns
    rows = catalog.join(clusters.where("cluster_size > 1").select("id", "cluster_id"), "id")
    together = [[f"{field}_{shop}" for field in SHOP_FIELDS] for shop in SHOPS] + [["cost", "supplier_stock"]]
    order = [F.struct(F.when(F.col(f"url_{s}").isNotNull(), 0).when(F.col(f"ref_{s}").isNotNull(), 1).otherwise(2), "id") for s in SHOPS]
    order.append(F.struct(F.col("cost").isNull(), "id"))
    chosen: dict[str, Column] = {"id": F.col("cluster_id")}
    picks = []
    for n, (columns, by) in enumerate(zip(together, order)):
        picks.append(F.min_by(F.struct(*columns), by).alias(f"_group{n}"))
        chosen |= {c: F.col(f"_group{n}.{c}") for c in columns}
    for n, column in enumerate(c for c in own if c not in chosen):
        value = F.col(f"`{column}`")
        picks.append(F.min_by(value, F.when(value.isNotNull(), F.col("id"))).alias(f"_value{n}"))
        chosen[column] = F.col(f"_value{n}")
    merged = rows.groupBy("cluster_id").agg(*picks).select(*[chosen[c].alias(c) for c in own])
    return catalog.join(rows.select("id"), "id", "left_anti").select(*[F.col(f"`{c}`") for c in own]).unionByName(merged)


def merged_ids(clusters: DataFrame) -> DataFrame:
    """``id, merged_into`` for every product that another one stands for."""
    return clusters.where("id <> cluster_id").select("id", F.col("cluster_id").alias("merged_into"))


def move_values(values: DataFrame, column: str, moved: DataFrame) -> DataFrame:
    """``values`` with the ids in ``column`` replaced as ``moved (id, merged_into)`` says; no row is lost."""
    new = moved.select(F.col("id").alias("_old"), F.col("merged_into").alias("_new"))
    return values.join(new, F.col(column) == F.col("_old"), "left").withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")


def merged_attributes(attributes: DataFrame) -> DataFrame:
    """``id, merged_into`` for every attribute whose key another one of its subcategory holds in the lookup."""
    keyed = attributes.where("name is not null and subcategory_id is not null").withColumn("key", attribute_key(F.col("name")))
    return keyed.join(build_attribute_lookup(attributes).select("subcategory_id", "key", "attribute_id"), ["subcategory_id", "key"]).where(
        "id <> attribute_id").select("id", F.col("attribute_id").alias("merged_into"))
