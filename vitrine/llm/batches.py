"""Whole-batch text helpers for code that runs inside Spark tasks.

Arrow hands a task the texts of a batch as one byte buffer. The functions
here find and hash the words of that buffer with a few numpy passes instead
of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from vitrine.session import fresh_dir

#: Text that numpy works on at once. Its intermediate arrays take up to a few hundred bytes per byte of text, and a
#: Python worker keeps much of that memory from task to task.
SLICE_BYTES = 256 << 10
#: For work that gains from more text at once and needs little memory for it.
LONG_SLICE_BYTES = 2 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

#: Bytes that Python and most tokenizers treat as white space: 9 to 13 and 32.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a Spark SQL setting another value for what is planned inside."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back, which cuts its lineage.

    Nothing reads the shuffle files of the write again, so Spark is told to remove
    them at its end; a job of many steps then needs only the disk of its largest one.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    with setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with at most ``max_bytes`` of text each, or a single longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offset of each text plus the end; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_utf8()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, m, np.uint64) for m in (MULTIPLIER, INVERSE))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=1)
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    """Those for a slice, kept from task to task; longer texts get their own, which are not kept."""
    return _powers(SLICE_BYTES)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """The words of a batch of texts: where each begins and ends, its text, and 64-bit hashes.

    Words are the longest runs of bytes outside ``separators``, after A-Z were
    lower-cased. They never span two texts.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = WHITE_SPACE):
        raw, self.offsets = utf8_buffer(texts)
        data = LOWER[raw]
        inside = ~separators[raw]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = np.flatnonzero(np.diff(self.offsets))
        first[self.offsets[filled]] = inside[self.offsets[filled]]
        last[self.offsets[filled + 1] - 1] = inside[self.offsets[filled + 1] - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: The first word of each text, and the number of all words at the end.
        self.bounds = np.searchsorted(self.starts, self.offsets)
        up, self._down = _slice_powers() if len(data) <= SLICE_BYTES else _powers(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self._sums[1:])

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A hash of every word, or of its first ``length`` bytes."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._down[self.starts])


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` between successive ``bounds``; an empty range gives zero."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[filled], axis=0, dtype=np.float64)
    return out
