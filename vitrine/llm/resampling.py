"""Documents drawn by how much they resemble a target collection.

Every text becomes counts of hashed word n-grams. The log ratio of a bucket's
share in the target to its share in the corpus is the bucket's gain; a document's
weight is its mean gain. Adding Gumbel noise to the weights and taking the highest
sums draws documents in proportion to their importance, without replacement.

Texts are handled a batch at a time: joined by a byte that no text has, split into
words by one regular expression, and counted with a few numpy passes.
"""

from __future__ import annotations

import math
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import row_slices, stored
from vitrine.operators.ids import assign_ids
from vitrine.session import ship_package

SENTINEL = b"\xff"  # never part of UTF-8
TOKEN = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")


def hashed_features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of up to ``longest`` words, the text it is in, and the number of words of each text."""
    joined = SENTINEL.join([(t or "").encode() for t in texts.to_pylist()]).lower()
    tokens = TOKEN.findall(joined)
    breaks = np.array([at for at, token in enumerate(tokens) if token == SENTINEL], np.int64)
    text_of = np.searchsorted(breaks, np.arange(len(tokens)), side="right")
    is_word = np.ones(len(tokens), bool)
    is_word[breaks] = False
    words = np.bincount(text_of[is_word], minlength=len(texts))
    sums = list(map(crc32, tokens))
    spaced = [b" " + token for token in tokens]
    found, owners = [], []
    for length in range(1, longest + 1):
        if length > 1:  # the checksum of a run continues that of the run without its last word
            sums = list(map(crc32, spaced[length - 1:], sums))
        starts = len(sums)
        whole = is_word[:starts] & (text_of[:starts] == text_of[length - 1:]) & is_word[length - 1:]
        found.append(np.array(sums, np.int64)[whole] % buckets)
        owners.append(text_of[:starts][whole])
    return np.concatenate(found), np.concatenate(owners), words


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts; tasks send one sum per bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for rows in row_slices(batch, "text"):
                total += np.bincount(hashed_features(rows.column("text"), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    sums = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():  # at most ``buckets`` rows
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of every bucket's smoothed share in the target to that in the corpus, rounded down."""
    buckets = len(corpus)
    t, s = int(target.sum()) + buckets, int(corpus.sum()) + buckets
    return np.array([math.floor(1000 * math.log((a + 1) * s / ((b + 1) * t))) for a, b in zip(target.tolist(), corpus.tolist())], np.int64)


def gumbel_noise(key: str, seed: int) -> Column:
    """1000 times a Gumbel draw that depends on ``key`` and ``seed`` alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share)))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
                     longest: int = 2, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` per cent of the ``doc_id, text`` rows with ``least_words`` words, by resemblance to ``target (text)``.

    Returns for every row ``doc_id``, ``n_words``, ``n_features`` (runs of up to
    ``longest`` words), ``weight`` (mean gain, rounded down; 0 without words),
    ``score`` (weight plus noise) and ``rank`` (1 for the highest score, then on
    without gaps; null if not drawn). Ties go to the smaller doc_id, null first.
    Null texts have no words. Repeated rows count and are ranked one by one; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(target, longest, buckets), bucket_counts(docs, longest, buckets))

    def weigh(batches):
        for batch in batches:
            for rows in row_slices(batch, "text"):
                found, owners, words = hashed_features(rows.column("text"), longest, buckets)
                size = np.bincount(owners, minlength=len(words))
                total = np.bincount(owners, gains[found], len(words)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "n_words": words, "n_features": size,
                                                  "weight": total // np.maximum(size, 1)})

    weighed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)), "scored")
    fit = scored.where(F.col("n_words") >= least_words)
    drawn = percent * fit.count() // 100
    ranked = assign_ids(fit.withColumn("lost", -F.col("score")), 1, ["lost"], ["doc_id", "weight", "n_features"], "rank").drop("lost")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))
