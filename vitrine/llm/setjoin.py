"""Near-duplicate texts by an exact similarity join on their word n-grams.

Two sets with a high Jaccard similarity differ in few elements. The universe of
hashed n-grams is cut into more segments than similar sets can differ in, so two
such sets agree completely on some segments, and a join on segment signatures
finds every similar pair. How many segments, and which of them tolerate one
missing element, depends on the size of the sets and is chosen by cost.

Copies and chains are never expanded into all their pairs: equal sets are one
node, every node is first compared with a few it shares most segments with, and after
that only with nodes that it is not yet connected to.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.batches import Words, mix, row_slices, setting, stored
from vitrine.llm.components import component_labels
from vitrine.session import ship_package

ROUNDS, PARTNERS = 2, 6  # comparisons of each node before all that is left is compared in full
CLOSEST = 3  # further partners in each round, by their sketches
PART = 200  # texts that one copy of a much compared text meets
BLOCK = 2000  # texts of a long list that are compared with each other in one place
SKETCH_WORDS, SHORT_WORDS = 4, 32
SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]
#: The least size of a scan that Spark narrows by a Bloom filter of the keys it is joined to.
FILTERED_SCAN = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of the n-word shingles of every text.

    A text of fewer words has one shingle, its whole sequence of words; a text
    without words has none.
    """
    words = Words(texts)
    hashes = words.hashes()
    runs = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        runs = runs * np.uint64(0x100000001B3) + hashes[k:k + len(runs)]
    runs = mix(runs)
    out = []
    for a, b in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if b - a >= n:
            out.append(np.unique(runs[a:b - n + 1]))
        else:
            value = np.zeros(min(1, b - a), np.uint64)
            for h in hashes[a:b]:
                value = mix(value * np.uint64(31) + h + np.uint64(b - a))
            out.append(value)
    return out


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int(mix(np.array([np.sum(mix(shingles ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)]) + np.uint64(len(shingles))).view(np.int64)[0])


def sketch_of(shingles: np.ndarray) -> np.ndarray:
    """One bit for every place of a hash table four to eight times as large as the set: whether an odd number of elements falls there.

    In a table of that size few elements meet, so that sketches tell sets just below the limit from similar ones.
    """
    size = max(64 * SKETCH_WORDS, 1 << (4 * len(shingles) - 1).bit_length()) if len(shingles) else 64 * SKETCH_WORDS
    places = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((places & 1).astype(np.uint8), bitorder="little").view(np.int64)


def folded(sketches: np.ndarray, words: int) -> np.ndarray:
    """Sketches of equal length, one per row, folded to at most ``words`` words."""
    if sketches.shape[1] <= words:
        return sketches
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, words), axis=1)


def short_sketch(sketch: np.ndarray) -> np.ndarray:
    """A sketch folded to ``SHORT_WORDS`` words, or to a quarter of its length if that is more.

    That leaves at least one bit for every element, without which all long texts would seem similar.
    """
    return folded(sketch[None], max(SHORT_WORDS, len(sketch) // 4))[0]


def bits_apart(a: bytes, b: bytes) -> int:
    """In how many bits two sketches differ once the longer is folded to the length of the shorter.

    An element that only one set has flips one bit, so the sets differ in at least as many elements.
    """
    x, y = (int.from_bytes(v, "little") for v in (a, b))
    size, least = 8 * max(len(a), len(b)), 8 * min(len(a), len(b))
    while size > least:
        size //= 2
        x, y = ((v >> size) ^ (v & ((1 << size) - 1)) if len(w) * 8 > size else v for v, w in ((x, a), (y, b)))
    return (x ^ y).bit_count()


class Segments:
    """How sets of each size are cut, for pairs of at least ``percent`` per cent similarity.

    Sizes fall into bands that grow by that factor. A pair belongs to the band of
    its larger set, so every set takes part in its own band and the next.
    """

    def __init__(self, percent: int):
        self.percent = percent

    @lru_cache(maxsize=None)
    def band(self, size: int) -> int:
        """The largest size of the band that ``size`` lies in."""
        top = 1
        while top < size:
            top = max(top + 1, top * 100 // self.percent)
        return top

    @lru_cache(maxsize=None)
    def cut(self, top: int) -> tuple[int, int, int]:
        """For the band up to ``top``: segments, how many tolerate a missing element, and how many may go unused.

        Similar sets differ in at most ``most`` elements. An ordinary segment is
        spoilt by one of them and a tolerant one by two, so with ``most + 1 +
        spare`` in all, ordinary segments counting once and tolerant ones twice,
        agreement remains even if up to ``spare`` ordinary ones are left out.
        Empty segments are left out that way, as they agree in unrelated sets.
        The cost is the number of signatures, plus the risk of having to use
        empty segments all the same.
        """
        most = 2 * top * (100 - self.percent) // (100 + self.percent)
        if not most:
            return 0, 0, 0  # only equal sets are similar
        least, best = top * self.percent * self.percent // 10_000, None
        for tolerant in range(min(3, (most + 1) // 2) + 1):
            for spare in range(0, 12):
                segments = most + 1 + spare - tolerant
                empty = segments * (1 - 1 / segments) ** least if segments > 1 else 0.0
                risk = 1 - sum(math.exp(-empty) * empty ** i / math.factorial(i) for i in range(spare + 1))
                cost = segments + tolerant * top / segments + 1000 * max(0.0, risk)
                if best is None or cost < best[0]:
                    best = cost, segments, tolerant, spare
        return best[1:]

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """The signatures of a set in its own band and the next."""
        size, out = len(shingles), []
        largest = size * 100 // self.percent
        top = self.band(size)
        spread = mix(shingles)
        while True:
            segments, tolerant, spare = self.cut(top)
            if segments:
                at = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
                ends = np.searchsorted(at, np.arange(segments + 1, dtype=np.uint64))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread)])
                whole = sums[ends[1:]] - sums[ends[:-1]]
                name = np.arange(segments, dtype=np.uint64) + np.uint64(top << 24)
                use = ends[1:] > ends[:-1]
                if (~use[tolerant:]).sum() > spare:
                    use[:] = True
                use[:tolerant] = True
                out.append(mix(whole + mix(name))[use])
                for k in range(tolerant):
                    out.append(mix(whole[k] - spread[ends[k]:ends[k + 1]] + mix(name[k:k + 1])))
            if top >= largest:
                return np.unique(np.concatenate(out)) if out else np.zeros(0, np.uint64)
            top = self.band(top + 1)


def close_in_lists(rows: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The row pairs of each list that sizes and short sketches allow to be similar.

    Rows of a list stand together. Every row is compared with the one after it, then
    with the second after it and so on, all lists at once, longest first. Sketches are
    folded to the shortest of their list; the pairs that pass are compared once more,
    folded only to the shorter of the two. Rows of one group, or of one side where two
    parts of a long list meet, are not compared.
    """
    signature, i, j, own, group, size = (rows.column(c).to_numpy() for c in ("signature", "i", "j", "own", "group", "size"))
    begins = np.ones(len(size), bool)
    begins[1:] = np.any([c[1:] != c[:-1] for c in (signature, i, j)], axis=0)
    number, starts = np.cumsum(begins) - 1, np.flatnonzero(begins)
    length = np.diff(np.append(starts, len(size)))[number]
    sketches = rows.column("short").combine_chunks()
    own_width = pc.binary_length(sketches).to_numpy() // 8
    width = np.minimum.reduceat(own_width, starts)[number]
    side = np.where(i == j, -1 - np.arange(len(size)), own)

    def bits_of(at: np.ndarray, w: int) -> np.ndarray:
        bits = np.zeros((len(at), w), np.uint64)  # numpy counts the bits of signed values without their sign
        for v in np.unique(own_width[at]):
            same = np.flatnonzero(own_width[at] == v)
            whole = np.frombuffer(b"".join(sketches.take(pa.array(at[same])).to_pylist()), np.uint64)
            bits[same] = folded(whole.reshape(-1, v), w)
        return bits

    found = [(np.zeros(0, np.int64),) * 2]
    for w in np.unique(width):
        at = np.flatnonzero(width == w)
        at = at[np.argsort(-length[at], kind="stable")]
        bits = np.ascontiguousarray(bits_of(at, w).T)
        lists, groups, sides, sizes, lengths = (c[at] for c in (number, group, side, size, length))
        for step in range(1, int(lengths[0])):
            end = int(np.searchsorted(-lengths, -step))  # rows of lists longer than the step
            x, y = slice(0, end - step), slice(step, end)
            apart = np.bitwise_count(bits[:, x] ^ bits[:, y]).sum(0, dtype=np.int32)
            near = np.flatnonzero((lists[x] == lists[y]) & ((100 + percent) * apart <= (100 - percent) * (sizes[x] + sizes[y])))
            a, b = near, near + step
            fit = ((groups[a] != groups[b]) & (sides[a] != sides[b])
                   & (100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])))
            found.append((at[a[fit]], at[b[fit]]))
    x, y = (np.concatenate(ends) for ends in zip(*found))
    width, close = np.minimum(own_width[x], own_width[y]), np.zeros(len(x), bool)
    for w in np.unique(width):
        pairs = np.flatnonzero(width == w)
        rows, places = np.unique(np.concatenate([x[pairs], y[pairs]]), return_inverse=True)
        bits, (a, b) = bits_of(rows, w), places.reshape(2, -1)
        for at in range(0, len(pairs), 50_000):
            part = slice(at, at + 50_000)
            apart = np.bitwise_count(bits[a[part]] ^ bits[b[part]]).sum(1, dtype=np.int32)
            sizes = size[x[pairs[part]]] + size[y[pairs[part]]]
            close[pairs[part]] = (100 + percent) * apart <= (100 - percent) * sizes
    return x[close], y[close]


def by_slices(make):
    """A function over Arrow batches that answers slice by slice."""
    def run(batches):
        for batch in batches:
            for rows in row_slices(batch, "text"):
                yield pa.RecordBatch.from_pydict(make(rows))
    return run


def link_similar_texts(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Group ``doc_id, text`` rows whose sets of ``words``-word shingles are similar.

    Two rows are linked if their common shingles make up at least ``percent`` per
    cent of all they have. Returns ``doc_id``, ``n_shingles`` (the size of the
    set) and ``component_id`` (the smallest doc_id reachable by links, itself
    included), one row per row. Null texts and texts without words have an empty
    set and link with nothing. A null doc_id stays null and never names a group
    unless the whole group has none. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    segments = Segments(percent)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def describe(rows):
        sets = shingle_sets(rows.column("text"), words)
        sketches = [sketch_of(s) for s in sets]
        bounds = np.array([folded(s[None], SKETCH_WORDS)[0] for s in sketches]).reshape(-1, SKETCH_WORDS)
        return {"doc_id": rows.column("doc_id"), "x": rows.column("x"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                "sketch": pa.array([s.tobytes() for s in sketches], pa.binary()),
                "short": pa.array([short_sketch(s).tobytes() for s in sketches], pa.binary()), **{c: bounds[:, i] for i, c in enumerate(SKETCH)}}

    keyed = docs.withColumn("x", F.xxhash64("text"))
    sets = stored(keyed.mapInArrow(by_slices(describe), "doc_id long, x long, n_shingles long, node long, sketch binary, short binary, "
                                   + ", ".join(f"{c} long" for c in SKETCH)), "shingle-sets")
    nodes = stored(sets.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "x")).alias("example"), F.first("n_shingles").alias("size"),
        *[F.first(c).alias(c) for c in ["sketch", "short", *SKETCH]]), "nodes")

    def sign(batches):
        seen: set[int] = set()
        for batch in batches:
            for rows in row_slices(batch, "text"):
                signatures, owners, sizes = [], [], []
                for s in shingle_sets(rows.column("text"), words):
                    node = node_of(s) if len(s) else None
                    if node is None or node in seen:  # copies add nothing
                        continue
                    if len(seen) > 500_000:
                        seen.clear()
                    seen.add(node)
                    found = segments.signatures(s)
                    signatures.append(found)
                    owners.append(node)
                    sizes.append(len(found))
                if signatures:
                    yield pa.RecordBatch.from_pydict({"signature": np.concatenate(signatures).view(np.int64),
                                                      "node": np.repeat(np.array(owners, np.int64), sizes)})

    same = Window.partitionBy("signature")
    shared = stored(docs.select("text").mapInArrow(sign, "signature long, node long")
                    .withColumns({"first": F.min("node").over(same), "last": F.max("node").over(same)})
                    .where("first < last").select("signature", "node").distinct(), "shared-signatures")
    # texts with a passage in common share many signatures with the same nodes; one of each such list will do
    lists = shared.groupBy("signature").agg(F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
    lists = lists.groupBy("x", "y").agg(F.min("signature").alias("signature"), F.count(F.lit(1)).alias("weight"))
    shared = stored(shared.join(lists.select("signature", "weight"), "signature"), "distinct-lists")
    bounds = ["size", *SKETCH]

    def with_bounds(rows: DataFrame, node: str) -> DataFrame:
        return rows.join(nodes.select(F.col("node").alias(node), *[F.col(c).alias(f"{node}_{c}") for c in bounds]), node)

    apart = sum(F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}"))) for c in SKETCH)

    def not_ruled_out() -> Column:
        """Whether sizes and sketches allow nodes ``a`` and ``b`` to be similar.

        An element that only one set has flips one bit of the sketch, so sets differ
        in at least as many elements as their sketches do in bits.
        """
        return ((100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size"))
                & ((100 + percent) * apart <= (100 - percent) * (F.col("a_size") + F.col("b_size"))))

    def close(batches):
        """The pairs that their whole sketches allow to be similar."""
        for batch in batches:
            a, b, sizes = batch.column("a_sketch").to_pylist(), batch.column("b_sketch").to_pylist(), batch.column("sizes").to_pylist()
            keep = [(100 + percent) * bits_apart(x, y) <= (100 - percent) * size for x, y, size in zip(a, b, sizes)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def meet(batches):
        """The pairs of nodes that are close in a list; the last list of a batch waits for the rest of it."""
        held = None
        for batch in filter(len, batches):
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            last = np.all([rows.column(c).to_numpy() == rows.column(c)[-1].as_py() for c in ("signature", "i", "j")], axis=0)
            ready, held = rows.slice(0, int(np.argmax(last))), rows.slice(int(np.argmax(last)))
            if ready.num_rows:
                yield named_pairs(ready)
        if held is not None:
            yield named_pairs(held)

    def named_pairs(rows: pa.Table) -> pa.RecordBatch:
        x, y = close_in_lists(rows, percent)
        ends = np.sort(rows.column("node").to_numpy()[np.stack([x, y])], axis=0)
        ends = np.unique(ends, axis=1)
        return pa.RecordBatch.from_pydict({"a": ends[0], "b": ends[1]})

    def compare(batches):
        """Pairs of similar nodes, from texts sorted so that each group begins with the one that all others meet."""
        met = np.zeros(0, np.uint64)
        for batch in batches:
            for rows in row_slices(batch, "text"):
                found = []
                for hub, node, member, s in zip(*[rows.column(c).to_pylist() for c in ("hub", "node", "member")], shingle_sets(rows.column("text"), words)):
                    if not member:
                        met = s
                        continue
                    common = len(np.intersect1d(met, s, assume_unique=True))
                    if 100 * common >= percent * (len(met) + len(s) - common):
                        found.append((hub, node))
                yield pa.RecordBatch.from_pydict({c: pa.array([f[i] for f in found], pa.int64()) for i, c in enumerate("ab")})

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` that are similar.

        Of each pair, the text of the node with fewer pairs travels to the other, whose own
        text is sent once for every ``PART`` of them. Few texts are wanted, so a Bloom filter, whose size
        does not grow with the data, keeps the others out of the shuffle.
        """
        for side in "ab":
            pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("sketch").alias(f"{side}_sketch"), F.col("size").alias(f"{side}_n")), side)
        pairs = stored(pairs.select("a", "b", "a_sketch", "b_sketch", (F.col("a_n") + F.col("b_n")).alias("sizes")).mapInArrow(close, "a long, b long"), "pairs")
        degrees = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
        for side in "ab":
            pairs = pairs.join(degrees.select(F.col("node").alias(side), F.struct(F.col("count").alias("n"), F.col("node").alias("node")).alias(f"{side}_end")), side)
        parted = pairs.select(F.greatest("a_end", "b_end").alias("hub"), F.least("a_end", "b_end").alias("member")).select(
            F.col("hub.node").alias("hub"), F.col("member.node").alias("node"),
            F.pmod(F.xxhash64("member.node"), F.ceil(F.col("hub.n") / PART)).alias("part"))
        wanted = parted.withColumn("member", F.lit(True)).union(
            parted.select("hub", F.col("hub").alias("node"), "part", F.lit(False)).distinct()).join(nodes.select("node", "example"), "node")
        wanted = stored(wanted.select("hub", "part", "member", "node", F.col("example.doc_id").alias("id"), F.col("example.x").alias("y")), "wanted")
        wanted = wanted.where("part >= 0")  # always true; Spark makes the filter only from rows that a condition has picked
        met = keyed.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("x") == F.col("y"))).select("hub", "part", "member", "node", "text")
        met = met.repartition("hub", "part").sortWithinPartitions("hub", "part", "member")
        with setting(docs.sparkSession, FILTERED_SCAN, "0"):
            return stored(met.mapInArrow(compare, "a long, b long"), "links")

    def unsettled(groups: DataFrame | None) -> DataFrame:
        """The rows of signatures whose nodes are not all connected yet, with each node's group."""
        if groups is None:
            return shared.withColumn("group", F.col("node"))
        rows = shared.join(groups, "node", "left").select("signature", "node", "weight", F.coalesce("component", "node").alias("group"))
        return stored(rows.withColumns({"least": F.min("group").over(same), "most": F.max("group").over(same)})
                      .where("least < most").drop("least", "most"), "unsettled")

    links, groups = None, None
    for turn in range(ROUNDS):
        # every node meets two members of each of its signatures' lists, drawn at random, and is compared with
        # those it meets most often and those whose sketches are closest
        drawn, member = F.xxhash64("signature", "node", F.lit(turn)), F.struct("node", "group")
        met = (unsettled(groups).withColumn("met", F.array(F.min_by(member, drawn).over(same), F.max_by(member, drawn).over(same)))
               .select("node", "group", "weight", F.explode("met").alias("met")).where("group <> met.group")
               .groupBy(F.col("node").alias("a"), F.col("met.node").alias("b")).agg(F.sum("weight").alias("count")))
        met = with_bounds(with_bounds(met, "a"), "b").where(not_ruled_out()).select("a", "b", "count", apart.alias("apart"))
        own = Window.partitionBy("a")
        found = verified(met.withColumns({"often": F.row_number().over(own.orderBy(F.desc("count"), "b")),
                                          "near": F.row_number().over(own.orderBy("apart", "b"))})
                         .where((F.col("often") <= PARTNERS) | (F.col("near") <= CLOSEST))
                         .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        links = found if links is None else links.union(found)
        groups = component_labels(links)
    # whatever still shares a signature without being connected is compared in full, list by list
    left = unsettled(groups)
    parts = left.groupBy("signature").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    left = (left.join(parts, "signature").withColumn("own", F.pmod(F.xxhash64("node", F.lit(7)), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .join(nodes.select("node", "size", "short"), "node")
            .select("signature", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "group", "size", "short"))
    rest = left.repartition("signature", "i", "j").sortWithinPartitions("signature", "i", "j").mapInArrow(meet, "a long, b long").distinct()
    groups = component_labels(links.union(verified(rest)))

    named = nodes.join(groups, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("group"))
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = named.join(smallest, "group").select("node", "component_id")
    return sets.select("doc_id", "n_shingles", "node").join(found, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
