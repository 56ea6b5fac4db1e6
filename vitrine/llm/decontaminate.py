"""Benchmark passages in training texts, by a positional inverted index.

Only the words that can start a search are indexed: the two rarest of each
passage. Their posting lists are shifted by each word's place in the passage and
intersected; what is left is compared word by word with the words that the rarest
one's posting keeps from around it, so no document is read again. Everything runs
as joins and aggregates of built-in functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.batches import stored

#: Everything in ASCII that is no letter or digit separates words (A-Z are lower-cased before).
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
END = "\x00"  # no word: stands behind the last one, so that every document has a posting
KEY = ["x", "y"]
MOST_TERMS = 500_000  # index terms looked up in one pass over the documents


def split_words(text: str) -> Column:
    """The words of a column; a separator at either end leaves an empty string there."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.split(F.coalesce(lower, F.lit("")), SEPARATORS)


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` and 96 bits of hashes that name a row by its ``doc_id`` and ``text``; equal rows share them."""
    return docs.withColumns({"x": F.xxhash64("doc_id", "text"), "y": F.hash("text", "doc_id")})


def passages(items: DataFrame, length: int) -> DataFrame:
    """``item_id, words`` for every run of ``length`` words of an item, or all of a shorter item's."""
    words = F.filter(split_words("text"), lambda w: w != "")
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0))),
                       lambda at: F.slice("words", at + 1, length))
    return (items.select("item_id", words.alias("words")).where(F.size("words") > 0)
            .select("item_id", F.explode(runs).alias("words")).distinct())


def find_passages(docs: DataFrame, items: DataFrame, length: int = 10, slop: int = 0) -> tuple[DataFrame, DataFrame]:
    """Look up the passages of ``item_id, text`` in ``doc_id, text``.

    Returns the matches (``x, y, item_id, start, length``) and one row per document
    (``x, y, doc_id, n_words``). With a ``slop`` a passage also matches if all its
    words occur within that many words of their places, counted from its rarest
    word. Null texts have no words;
    repeated documents match alike.
    """
    runs = stored(passages(items, length).withColumn("passage", F.xxhash64("words")), "passages")
    terms = runs.select("passage", F.posexplode("words").alias("place", "term")).distinct()
    vocabulary = stored(terms.select("term").distinct(), "vocabulary")
    words = docs.select(F.explode(split_words("text")).alias("term"))
    counts = stored(words.join(vocabulary, "term").groupBy("term").count(), "term-counts")
    # a passage with a word that no document has can only match in parts, which is no match
    rank = Window.partitionBy("passage").orderBy("count", "term", "place")
    rarest = (terms.join(counts, "term", "left").withColumns({
        "rank": F.row_number().over(rank), "known": F.count("count").over(Window.partitionBy("passage")),
        "size": F.count(F.lit(1)).over(Window.partitionBy("passage"))}).where("known = size and rank <= 2"))
    anchors = stored(rarest.groupBy("passage", "size").agg(
        F.min_by(F.struct("term", "place"), "rank").alias("first"), F.max_by(F.struct("term", "place"), "rank").alias("second")), "anchors")
    starting = anchors.select(F.col("first.term").alias("term"), F.lit(True).alias("starts"))
    others = anchors.select("second.term").select("term", F.lit(False)).union(anchors.sparkSession.range(1).select(F.lit(END), F.lit(False)))
    indexed = stored(starting.union(others).groupBy("term").agg(F.max("starts").alias("starts")), "index-terms")
    passes = indexed.count() // MOST_TERMS + 1

    ends = F.when(F.size("words") == 1, (F.col("words")[0] == "").cast("int")).otherwise(
        (F.col("words")[0] == "").cast("int") + (F.element_at("words", -1) == "").cast("int"))
    placed = (with_key(docs.select("doc_id", "text")).select(*KEY, "doc_id", split_words("text").alias("words"))
              .select(*KEY, "doc_id", "words", ends.alias("ends"), F.posexplode(F.array_append("words", F.lit(END))).alias("at", "term")))
    # a passage that holds the word at ``at`` lies, with its slop, between ``reach`` words before and after it
    reach = length - 1 + slop
    begin = F.greatest(F.col("at") - reach, F.lit(0))
    around = F.when(F.col("starts"), F.array_join(F.slice("words", begin + 1, F.col("at") + reach + 1 - begin), " "))
    found = None
    for number in range(passes):
        terms = F.broadcast(indexed.where(F.pmod(F.xxhash64("term"), F.lit(passes)) == number))
        part = placed.join(terms, "term").select(*KEY, "doc_id", "ends", "at", "term", around.alias("around"))
        found = part if found is None else found.union(part)
    postings = stored(found, "postings")
    documents = postings.where(F.col("term") == END).select(*KEY, "doc_id", (F.col("at") - F.col("ends")).cast("long").alias("n_words"))

    found = postings.where(F.col("term") != END).select(*KEY, "term", "at").distinct()
    first = found.join(anchors, F.col("term") == F.col("first.term")).select(
        *KEY, "passage", "size", F.col("at").alias("anchor"), (F.col("at") - F.col("first.place")).alias("start"),
        F.col("second.term").alias("term"), F.col("second.place").alias("place")).where(F.col("start") >= -slop)
    near = F.abs(F.col("at") - F.col("start") - F.col("place")) <= slop
    candidates = stored(first.join(found, [*KEY, "term"]).where(near).select(*KEY, "passage", "size", "anchor", "start").distinct(), "candidates")

    texts = postings.where("around is not null").groupBy(*KEY, F.col("at").alias("anchor")).agg(F.first("around").alias("around"))
    begin = F.greatest(F.col("start") - slop, F.lit(0))
    kept = F.greatest(F.col("anchor") - reach, F.lit(0))
    nearby = F.slice(F.split("around", " "), begin - kept + 1, F.col("start") + F.col("size") + slop - begin)
    same = nearby == F.col("words") if not slop else F.size(F.array_except("words", nearby)) == 0
    matches = (candidates.join(texts, [*KEY, "anchor"]).join(runs, "passage").where(same)
               .select(*KEY, "item_id", F.col("start"), F.col("size").alias("length")))
    return matches, documents


def mark_contamination(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """How much of every document lies in passages of benchmark items.

    One row per row of ``docs``: ``x, y`` (see ``with_key``), ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any passage), ``n_items`` (items with
    such passages), ``items_sha256`` (of their ids, sorted as strings and joined by
    commas) and ``contaminated``. Items without words match nothing, and an item
    without an id counts as a hit but is not listed.
    """
    matches, documents = find_passages(docs, items, length)
    matches = stored(matches, "matches")
    order = Window.partitionBy(*KEY).orderBy("start", "end")
    covered = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = matches.select(*KEY, "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    hits = (spans.withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(covered, F.lit(0)))))
            .groupBy(*KEY).agg(F.sum("new").cast("long").alias("n_hit")))
    listed = matches.groupBy(*KEY).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    found = documents.join(hits.join(listed, KEY), KEY, "left")
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return found.select(*KEY, "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                        F.size(ids).cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
                        F.col("n_hit").isNotNull().alias("contaminated"))
