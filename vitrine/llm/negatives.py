"""Hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Scores are exact integers. Components are whole steps; their matrices are multiplied
modulo several small primes, where single precision makes no error, and the signed
product follows from its remainders. Vectors travel in blocks, and every block of
anchors meets every block of vectors: the anchors are a stated set of queries.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.batches import stored
from vitrine.session import ship_package

BLOCK, ANCHORS = 4096, 512  # rows in a block of vectors and of anchors
SLICE = 4096  # components multiplied at a time
LONGEST = 2.0 ** 28  # steps; the products of longer vectors would not fit 64 bits
BLOCK_TYPE = "size int, ids array<long>, labels array<long>, steps binary, bounds array<array<long>>"


def balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between ``-prime / 2`` and ``prime / 2``."""
    return (values + prime // 2) % prime - prime // 2


def primes_for(size: int, largest: int) -> list[int]:
    """Primes whose single-precision products of ``size`` components are exact and which tell apart scores up to ``largest``."""
    top, out, product = 2 * math.isqrt((1 << 24) // min(size, SLICE)) + 1, [], 1
    while product <= 2 * largest:
        if top > 2 and all(top % d for d in range(2, math.isqrt(top) + 1)):
            out.append(top)
            product *= top
        top -= 1
    return out


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of all rows of ``a`` with all rows of ``b``, as 64-bit integers."""
    longest = [math.sqrt((m.astype(np.float64) ** 2).sum(1).max(initial=0)) for m in (a, b)]
    primes = primes_for(max(1, a.shape[1]), int(longest[0] * longest[1] * 1.001) + 1)
    digits = []
    for n, prime in enumerate(primes):
        rest = np.zeros((len(a), len(b)), np.int32)
        for at in range(0, a.shape[1], SLICE):
            left, right = (balanced(m[:, at:at + SLICE], prime).astype(np.float32) for m in (a, b))
            rest = balanced(rest + (left @ right.T).astype(np.int32), prime)
        # what the digits found so far leave of the score, in units of the product of their primes
        for digit, earlier in zip(digits, primes):
            rest = balanced((rest - digit) * pow(earlier, -1, prime), prime)
        digits.append(rest)
    out = np.zeros((len(a), len(b)), np.int64)
    for digit, prime in zip(digits[::-1], primes[::-1]):
        out = out * prime + digit
    return out


def in_blocks(rows: DataFrame, most: int, scale: int) -> DataFrame:
    """``vec_id, label, embedding, bounds`` rows packed into blocks of at most ``most`` vectors of one length, ids ascending."""
    def pack(batches):
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("embedding")])
            for size in np.unique(lengths).tolist():
                part = batch.take(pa.array(np.flatnonzero(lengths == size))).sort_by("vec_id")
                steps = np.floor(scale * part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size))
                fit = np.sqrt((steps ** 2).sum(1)) <= LONGEST
                part, steps = part.filter(pa.array(fit)), steps[fit].astype(np.int64)
                for at in range(0, len(steps), most):
                    block, some = steps[at:at + most], part.slice(at, most)
                    width = next(w for w in (1, 2, 4, 8) if np.abs(block).max() < 1 << (8 * w - 1))
                    yield pa.RecordBatch.from_pydict({
                        "size": pa.array([size], pa.int32()), "ids": [some.column("vec_id").to_pylist()],
                        "labels": [some.column("label").to_pylist()], "steps": [block.astype(f"<i{width}").tobytes()],
                        "bounds": pa.array([some.column("bounds").to_pylist()], pa.list_(pa.list_(pa.int64())))})

    return stored(rows.select("vec_id", "label", "embedding", "bounds").mapInArrow(pack, BLOCK_TYPE), "vector-blocks")


def meet(vectors: DataFrame, anchors: DataFrame, choose, schema: str) -> DataFrame:
    """``choose(anchor, bounds, ids, scores, same)`` for every anchor and block of vectors; ``same`` marks its own label."""
    def score(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                v, a = ({c: batch.column(f"{side}_{c}")[row] for c in ("size", "ids", "labels", "steps", "bounds")} for side in "va")
                if v["size"] != a["size"]:
                    continue
                ids, labels, steps = zip(*[(np.array(s["ids"].as_py()), np.array(s["labels"].as_py()), s["steps"].as_buffer()) for s in (v, a)])
                steps = [np.frombuffer(s, f"<i{len(s) // (len(i) * v['size'].as_py())}").reshape(len(i), -1).astype(np.int64) for s, i in zip(steps, ids)]
                scores = exact_products(steps[1], steps[0])
                out = []
                for n, bounds in enumerate(a["bounds"].as_py()):
                    out += choose(int(ids[1][n]), bounds, ids[0], scores[n], labels[0] == labels[1][n])
                names = [f.split()[0] for f in schema.split(", ")]
                yield pa.RecordBatch.from_pydict({c: pa.array(x, pa.int64()) for c, x in zip(names, zip(*out) if out else [()] * len(names))})

    sides = [df.select([F.col(c).alias(f"{side}_{c}") for c in df.columns]) for df, side in ((vectors, "v"), (anchors, "a"))]
    return sides[0].crossJoin(sides[1]).mapInArrow(score, schema)


def highest(scores: np.ndarray, at: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` positions of ``at`` with the highest scores, the first ones among equals."""
    if len(at) > most:
        at = at[scores[at] >= np.partition(scores[at], -most)[-most]]
    return at[np.argsort(-scores[at], kind="stable")][:most]


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least: int = 80, most: int = 100, scale: int = 256) -> DataFrame:
    """Hard negatives of the ``vec_id, label, embedding`` rows that ``is_anchor`` marks, from all rows.

    Components are rounded down to steps of ``1 / scale``; a row's score is its inner product with the anchor in steps.
    An anchor's positives are its ``positives`` highest-scoring rows of the same label. For each of them, the ``negatives`` highest
    rows of other labels count whose score is ``least`` to ``most`` per cent of the positive's. Ties go to the smaller
    vec_id. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null id, label, vector or component, a component that is not finite, an empty vector or one longer than
    2^28 steps take no part, and vectors of different lengths are never compared. Rows with the anchor's own id are
    neither its positives nor its negatives; other repeated rows count one by one. Of several rows with an anchor's id
    the smallest is the anchor.
    """
    ship_package(vectors.sparkSession)
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"),
                           is_anchor.alias("is_anchor")).where("vec_id is not null and label is not null and size(embedding) > 0").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    no_bounds = F.array().cast("array<long>").alias("bounds")
    blocks = in_blocks(whole.select("vec_id", "label", "embedding", no_bounds), BLOCK, scale)
    anchors = stored(whole.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
                     .select("vec_id", "v.*", no_bounds), "anchors")

    def nearest(anchor, bounds, ids, scores, same):
        return [(anchor, int(ids[at]), int(scores[at])) for at in highest(scores, np.flatnonzero(same & (ids != anchor)), positives)]

    def best(*group: str) -> Column:
        return F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id"))

    near = meet(blocks, in_blocks(anchors, ANCHORS, scale), nearest, "anchor_id long, vec_id long, score long")
    near = stored(near.withColumn("place", best("anchor_id")).where(F.col("place") <= positives), "positives")
    bounds = near.groupBy("anchor_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "score"))), lambda p: p.score).alias("bounds"))
    bounded = anchors.drop("bounds").join(bounds, F.col("vec_id") == F.col("anchor_id"))

    def window(anchor, bounds, ids, scores, same):
        at = np.flatnonzero(~same & (ids != anchor) & (100 * scores >= least * min(bounds)) & (100 * scores <= most * max(bounds)))
        at = at[np.argsort(-scores[at], kind="stable")]
        falling, out = -100 * scores[at], []
        for place, score in enumerate(bounds, 1):
            first, end = np.searchsorted(falling, -most * score), np.searchsorted(falling, -least * score, side="right")
            out += [(anchor, place, int(ids[i]), int(scores[i])) for i in at[first:min(end, first + negatives)]]
        return out

    found = meet(blocks, in_blocks(bounded, ANCHORS, scale), window, "anchor_id long, place long, vec_id long, score long")
    found = found.withColumn("rank", best("anchor_id", "place")).where(F.col("rank") <= negatives)
    chosen = near.select("anchor_id", F.col("place").cast("long").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(chosen, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
