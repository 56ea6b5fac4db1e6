"""Fixed-length training sequences of similar documents.

Each document becomes a point in a few dimensions: its words are hashed, every
hash bit votes plus or minus one in its dimension, and the mean votes are the
coordinates. Sorting by the position on a Hilbert curve through that space puts
similar documents next to each other; each task packs one stretch of the curve.
"""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import LONG_SLICE_BYTES, Words, row_slices, stored, sums_by_text
from vitrine.llm.encoding import worker_encoder
from vitrine.session import ship_package

DIMENSIONS, BITS = 4, 12
PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
         "part long, local_sequence long, offset long")


def hilbert_positions(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer points (one row each, ``bits`` bits a dimension)."""
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations and reflections, from the largest cube to the smallest
        for i in range(len(x)):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(high, x[0] ^ (q - 1), x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    q = top
    while q > 1:
        flips ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flips
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            out = out << 1 | (row >> bit & 1)
    return out


def curve_positions(texts: pa.Array) -> np.ndarray:
    """The Hilbert position of every text; texts without words lie at the centre of the space."""
    words = Words(texts)
    bits = (words.hashes()[:, None] >> np.arange(DIMENSIONS, dtype=np.uint64)) & np.uint64(1)
    votes = sums_by_text(bits.astype(np.float32), words.bounds)
    mean = np.where(words.counts[:, None] > 0, votes / np.maximum(words.counts, 1)[:, None], 0.5)
    return hilbert_positions(np.clip(mean * (1 << BITS), 0, (1 << BITS) - 1), BITS)


def tail_lengths(rest: int) -> list[int]:
    """The powers of two that make up the ids left at the end of a stretch, largest first."""
    return [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_sequences(docs: DataFrame, definition: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pack the ids of every document into sequences of at most ``length`` ids.

    Returns one row per piece of a document: ``doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset``. Documents are cut wherever a
    sequence is full, so all sequences are full but for those at the end of a
    task's stretch, whose lengths are powers of two and need no padding either.
    Each document ends with ``end_id``; null text counts as empty and gives
    that id alone. Null doc_ids stay null, repeated rows are packed as often as
    they occur, and other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def place(batches):
        for batch in batches:
            for rows in row_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(curve_positions(rows.column("text")))],
                                                 names=["doc_id", "text", "curve"])

    def pack(batches):
        from pyspark import TaskContext

        encoder, part = worker_encoder(definition), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        sequence, waiting, held = 0, [], 0  # pieces of the sequence that is being filled, and their ids

        def rows(pieces, number):
            at = 0
            for doc_id, start, ids, total in pieces:
                yield doc_id, start, len(ids) // 4, zlib.crc32(ids), total, part, number, at
                at += len(ids) // 4

        def batch_of(out):
            columns = list(zip(*out)) or [[]] * 8
            names = [c.split()[0] for c in PIECE.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

        for batch in batches:
            for some in row_slices(batch, "text", LONG_SLICE_BYTES):
                out = []
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), encoder.encode(some.column("text").to_pylist())):
                    ids += end
                    total, at = len(ids) // 4, 0
                    while at < total:
                        take = min(length - held, total - at)
                        waiting.append((doc_id, at, ids[4 * at:4 * (at + take)], total))
                        at, held = at + take, held + take
                        if held == length:
                            out += rows(waiting, sequence)
                            sequence, waiting, held = sequence + 1, [], 0
                yield batch_of(out)
        out = []
        for size in tail_lengths(held):
            taken, room = [], size
            while room:
                doc_id, at, ids, total = waiting.pop(0)
                if len(ids) // 4 > room:
                    waiting.insert(0, (doc_id, at + room, ids[4 * room:], total))
                    ids = ids[:4 * room]
                taken.append((doc_id, at, ids, total))
                room -= len(ids) // 4
            out += rows(taken, sequence)
            sequence += 1
        yield batch_of(out)

    order = ["curve", "doc_id", F.xxhash64("text")]
    placed = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
              .mapInArrow(place, "doc_id long, text string, curve long"))
    pieces = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, PIECE), "packed")
    counts = pieces.groupBy("part").agg((F.max("local_sequence") + 1).alias("sequences")).orderBy("part").collect()
    bases = accumulate((c.sequences for c in counts), initial=0)
    bases = docs.sparkSession.createDataFrame([(c.part, b) for c, b in zip(counts, bases)], "part long, base long")
    return pieces.join(F.broadcast(bases), "part").select(  # one row per task
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("base") + F.col("local_sequence")).alias("sequence_id"), "offset")
