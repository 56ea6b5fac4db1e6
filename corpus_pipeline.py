"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``, with ``root`` the folder of stored
tables, and returns what it keeps: the columns of ``docs``, but for the last
stage, which returns the packed pieces. Repeated rows, null texts and columns
beyond ``doc_id`` and ``text`` pass through unless a stage says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.batches import stored
from vitrine.llm.decontaminate import KEY, find_passages, with_key
from vitrine.llm.encoding import read_definition
from vitrine.llm.language import UNKNOWN, identify_languages, train_languages
from vitrine.llm.packing import pack_sequences
from vitrine.llm.queries import table
from vitrine.llm.setjoin import link_similar_texts
from vitrine.llm.toxicity import score_toxicity, train_toxicity


#: The least language score of a document that stays. An undecided choice scores 0.25 to 0.35, as do texts of
#: random letters or in a language that no label names; ordinary texts score above 0.7, very short or garbled ones about 0.5.
LEAST_SCORE = 0.4


def kept_rows(docs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``keep`` leaves of ``docs``, with every column as it was.

    ``keep`` sees all columns but ``doc_id`` and ``text`` under other names, so those that it adds never replace one.
    """
    names = {c: f"own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return keep(docs.withColumnsRenamed(names)).select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps documents whose language is recognised with a score of at least ``LEAST_SCORE``.

    The languages are those of the labels in ``lang``. If there is nothing to learn them
    from, every text with a letter stays. Null texts and those without a letter always go.
    """
    model = train_languages(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return kept_rows(docs, lambda rows: identify_languages(rows, model).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)))


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the classifier finds toxic."""
    model = train_toxicity(docs, table(spark, root, "labels"))
    return kept_rows(docs, lambda rows: score_toxicity(rows, model).where("predicted = 0"))


def one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps of each group of similar documents the one with the smallest id, once.

    Documents are similar if they share at least 80 per cent of their five-word shingles.
    Rows are told apart by id and text together, so different texts under one id, or
    without an id, are different documents. A null id counts as the largest.
    """
    keyed = with_key(docs.select("doc_id", "text"))
    groups = link_similar_texts(keyed.select(F.col("x").alias("doc_id"), "text"), words=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("x"), F.col("component_id").alias("group")).distinct()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *KEY)
    kept = keyed.select("doc_id", *KEY).distinct().join(groups, "x").groupBy("group").agg(F.min(order).alias("first"))
    kept = kept.select("first.x", "first.y")
    return kept_rows(docs, lambda rows: with_key(rows).join(kept, KEY, "left_semi").dropDuplicates(KEY))


def not_in_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a ten-word passage of a benchmark item."""
    matches, _ = find_passages(docs, table(spark, root, "benchmark"))
    leaked = matches.select(*KEY).distinct()
    return kept_rows(docs, lambda rows: with_key(rows).join(leaked, KEY, "left_anti"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs what is left into sequences of at most 2048 ids."""
    return pack_sequences(docs, read_definition(), end_id=1)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_similar),
    ("benchmarks", not_in_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written and read again."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
