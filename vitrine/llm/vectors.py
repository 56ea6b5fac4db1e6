"""Near-duplicate vectors by counting collisions on one-dimensional projections.

Vectors that point in nearly the same direction lie close together on every
projection line. Each vector is projected on many random lines. In the middle of
a line's order a window holds a large share of all vectors, so most lines serve
by their far end only: the few vectors that stand there meet. The pairs that meet
are then counted on further lines: two vectors collide on a line if one lies in
the window centred on the other. Pairs with enough collisions are compared exactly.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import stored
from vitrine.llm.components import component_labels
from vitrine.session import ship_package

LINES = 32  # lines on which collisions are counted
BLOCK = 1000
ROWS = 128  # vectors compared with a block at once, which keeps the working arrays small
NORMAL = NormalDist()


@lru_cache(maxsize=8)
def random_lines(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).normal(size=(size, count))


class Projections:
    """How many lines there are, where their far ends begin, and how many collisions a pair needs.

    A unit vector of any length falls on a line of normal values as a standard
    normal value, and two of them with correlation equal to their cosine. So the
    chance that a pair meets at the end of a line is known, whatever the data.
    About ``2 sqrt(vectors)`` vectors stand at each end; the number of lines and the
    pairs that each vector meets both grow with that root.
    """

    def __init__(self, vectors: int, cosine: float, recall: float, seed: int = 0):
        self.cosine, self.seed = cosine, seed
        near = math.sqrt(max(2 - 2 * cosine, 1e-12))
        self.end = NORMAL.inv_cdf(1 - min(0.25, 2 / math.sqrt(max(vectors, 1))))
        at = np.linspace(self.end, self.end + 8, 4001)
        other = [1 - NORMAL.cdf((self.end - cosine * x) / math.sqrt(max(1 - cosine ** 2, 1e-12))) for x in at]
        both = float(np.sum([NORMAL.pdf(x) * o for x, o in zip(at, other)]) * (at[1] - at[0]))
        self.count = math.ceil(math.log(1 - recall) / math.log(1 - both))
        self.window = 1.5 * near
        hit = 2 * NORMAL.cdf(1.5) - 1
        # four deviations below the mean number of collisions of a pair that is just similar enough
        self.least = math.floor(LINES * hit - 4 * math.sqrt(LINES * hit * (1 - hit)))

    def ends(self, embedding: pa.Array) -> pa.Array:
        """The lines at whose far end each vector stands, in ascending order; vectors may differ in length."""
        out = np.empty(len(embedding), object)
        sizes = pc.list_value_length(embedding).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            lines = random_lines(int(size), LINES + self.count, self.seed)[:, LINES:]
            far = unit_rows(embedding.take(pa.array(rows))) @ lines > self.end
            for row, line in zip(rows, far):
                out[row] = np.flatnonzero(line)
        return pa.array(list(out), pa.list_(pa.int32()))

    def collisions(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """On how many lines each vector of ``x`` collides with each of ``y``; both hold one row of places per line."""
        apart = np.empty((x.shape[1], y.shape[1]), np.float32)
        near, counts = np.empty(apart.shape, bool), np.zeros(apart.shape, np.int8)
        for own, other in zip(x, y):
            np.subtract(own[:, None], other, out=apart)
            np.abs(apart, out=apart)
            np.less_equal(apart, self.window, out=near)
            counts += near.view(np.int8)  # a sum of equal types needs no conversion
        return counts

    def links(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which vectors of ``a`` are near duplicates of which of ``b``.

        If both are one array, every pair is compared and marked once, in the row of its first vector.
        """
        lines = random_lines(a.shape[1], LINES + self.count, self.seed)[:, :LINES]
        x, y = ((side @ lines).T.astype(np.float32, order="C") for side in (a, b))  # the places on one line stand together
        out = np.zeros((len(a), len(b)), bool)
        for top in range(0, len(a), ROWS):
            left = top if a is b else 0
            i, j = np.nonzero(self.collisions(x[:, top:top + ROWS], y[:, left:]) >= self.least)
            i, j = i + top, j + left
            out[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= self.cosine
        return np.triu(out, 1) if a is b else out


def unit_rows(column: pa.Array) -> np.ndarray:
    size = len(column.flatten()) // max(1, len(column))
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def met_before(a: pa.Array, b: pa.Array, line: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which pairs of row ``x`` of ``a`` and row ``y`` of ``b`` meet at the end of an earlier line than ``line`` too."""
    sides = []
    for ends in (a, b):
        rows, places = np.repeat(np.arange(len(ends)), pc.list_value_length(ends).to_numpy()), ends.flatten().to_numpy()
        earlier = places < line
        marks = np.zeros((len(ends), line), bool)
        marks[rows[earlier], places[earlier]] = True
        sides.append(np.packbits(marks, axis=1))
    met = np.zeros(len(x), bool)
    for at in range(0, len(x), 10_000):
        part = slice(at, at + 10_000)
        met[part] = (sides[0][x[part]] & sides[1][y[part]]).any(axis=1)
    return met


def link_near_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.999) -> DataFrame:
    """Link ``vec_id, embedding`` rows whose cosine is at least ``cosine``, in double precision.

    Returns ``vec_id, n_links`` (other rows linked directly), ``component_id``
    (the smallest vec_id reachable by links, itself included) and ``kept``.
    ``recall`` is the share of pairs at exactly that cosine that are brought
    together; closer pairs meet more surely, and nothing below it is ever linked.
    Vectors of different lengths never link. Vectors that are null, empty, zero or
    not finite link with nothing. Equal vectors are compared once and counted as
    often as they occur. Every repeated row counts as a vector of its own; other
    columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = vectors.schema["embedding"].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    key = F.struct(F.xxhash64("embedding").alias("x"), F.hash("embedding").alias("y"))
    fit = F.coalesce((F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind))
    sound = rows.where(fit).withColumn("key", key)
    lines = Projections(sound.count(), cosine, recall)

    @F.arrow_udf("array<int>")
    def ends(embedding: pa.Array) -> pa.Array:
        return lines.ends(embedding)

    # equal vectors become one node, named by their smallest id; null ids take part under their hash
    nodes = stored(sound.groupBy("key").agg(
        F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"),
        F.coalesce(F.min("vec_id"), F.min("key.x")).alias("node")).withColumn("ends", ends("embedding")), "vectors")
    # an end with many vectors is compared block by block, each pair of blocks in a group of its own
    size = F.size("embedding").alias("size")
    crowded = (nodes.select(size, F.explode("ends").alias("line")).groupBy("size", "line").agg(F.count(F.lit(1)).alias("members"))
               .where("members > 1").select("size", "line", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node", F.lit(7)), F.col("blocks")).cast("int")
    groups = (nodes.select("node", "copies", "embedding", "ends", size, F.explode("ends").alias("line"))
              .join(crowded, ["size", "line"]).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("size", "line", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      "own", "node", "copies", "embedding", "ends"))

    def compare(group: pa.Table) -> pa.Table:
        line, i, j = (group.column(c)[0].as_py() for c in ("line", "i", "j"))
        sides = [group.filter(pc.equal(group.column("own"), k)).combine_chunks() for k in ((i,) if i == j else (i, j))]
        found = {}
        if all(len(s) for s in sides):
            units = [unit_rows(s.column("embedding").combine_chunks()) for s in sides]
            a, b = 0, len(sides) - 1
            x, y = np.nonzero(lines.links(units[a], units[b]))
            if len(x):  # a pair is counted where it meets first
                first = ~met_before(*(sides[k].column("ends").combine_chunks() for k in (a, b)), line, x, y)
                x, y = x[first], y[first]
            nodes = [s.column("node").to_numpy() for s in sides]
            copies = [s.column("copies").to_numpy() for s in sides]
            for side, own, other, theirs in ((a, x, y, b), (b, y, x, a)):
                total = np.bincount(own, weights=copies[theirs][other], minlength=len(nodes[side]))
                for at in np.flatnonzero(total):
                    node = int(nodes[side][at])
                    found[node] = found.get(node, 0) + int(total[at])
            roots = local_roots(nodes[a][x], nodes[b][y])
            found = {node: (n, roots[node]) for node, n in found.items()}
        return pa.table({"node": pa.array(found, pa.int64()), "links": pa.array([v[0] for v in found.values()], pa.int64()),
                         "near": pa.array([v[1] for v in found.values()], pa.int64())})

    links = stored(groups.groupBy("size", "line", "i", "j").applyInArrow(compare, "node long, links long, near long"), "links")
    components = component_labels(links.select(F.col("node").alias("a"), F.col("near").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (nodes.select("key", "node", "copies").join(counts, "node", "left").join(components, "node", "left")
             .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = sound.select("vec_id", "key").join(found, "key").select(
        "vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))
    return linked.unionByName(rows.where(~fit).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                      F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")))


def local_roots(a: np.ndarray, b: np.ndarray) -> dict[int, int]:
    """The smallest node that each node is connected to by the given pairs."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = root(x), root(y)
        parent[max(x, y)] = min(x, y)
    return {node: root(node) for node in list(parent)}
