"""Token ids as flat binary files that a training loader can memory-map.

A folder holds one shard per task, in ascending document order:

* ``<shard>.tokens``: the ids of all documents, back to back, as unsigned
  16-bit integers if the vocabulary fits and 32-bit ones otherwise;
* ``<shard>.offsets``: unsigned 64-bit offsets into it, one per document and
  one for the end;
* ``<shard>.documents``: the signed 64-bit document ids (``NULL_ID`` for null);
* ``shards``: a Parquet table with each shard's name, counts, and the number
  of ids in all shards before it. Only shards listed there count, so files
  left by a failed attempt are never read.
"""

from __future__ import annotations

import uuid
import zlib
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.batches import LONG_SLICE_BYTES, row_slices
from vitrine.llm.encoding import worker_encoder
from vitrine.session import ship_package

NULL_ID = -(1 << 63)
SHARD = "part long, name string, width int, documents long, tokens long"
READ_ROWS = 4096


def file_system(folder: str):
    """The Arrow file system and path of a folder, memory-mapped where it is a local one."""
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int) -> None:
    """Encode ``doc_id, text`` and write the files described above.

    ``folder`` must be new and reachable from every executor. ``end_id`` closes
    each document. A null text is an empty document; a null doc_id sorts first;
    rows with equal doc_id follow each other by the hash of their text. Other
    columns are ignored. An empty table gives a folder without shards.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def write(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encoder = worker_encoder(definition)
        width = 2 if len(encoder.ends_word) <= 1 << 16 and end_id < 1 << 16 else 4
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        system, path = file_system(folder)
        documents = tokens = 0
        files = None
        for batch in batches:
            for rows in row_slices(batch, "text", LONG_SLICE_BYTES):
                if files is None:
                    system.create_dir(path, recursive=True)
                    files = {k: system.open_output_stream(f"{path}/{name}.{k}") for k in ("tokens", "offsets", "documents")}
                    files["offsets"].write(np.zeros(1, "<u8").tobytes())
                encoded = [np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)).astype(f"<u{width}")
                           for ids in encoder.encode(rows.column("text").to_pylist())]
                ends = tokens + np.cumsum([len(ids) for ids in encoded])
                files["tokens"].write(np.concatenate(encoded).tobytes())
                files["offsets"].write(ends.astype("<u8").tobytes())
                files["documents"].write(rows.column("doc_id").fill_null(NULL_ID).to_numpy().astype("<i8").tobytes())
                documents, tokens = documents + len(encoded), int(ends[-1])
        if files:
            for file in files.values():
                file.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "width": pa.array([width], pa.int32()),
                                              "documents": [documents], "tokens": [tokens]})

    order = [F.col("doc_id"), F.xxhash64("text")]
    shards = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(write, SHARD).collect())  # one row per task
    shards.sort()
    bases = accumulate((s.tokens for s in shards), initial=0)
    table = spark.createDataFrame([(*s, base) for s, base in zip(shards, bases)], SHARD + ", base long")
    table.coalesce(1).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """One row per document of a folder of token files.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (unsigned CRC-32 of the ids as little-endian unsigned 32-bit
    integers) and, if asked for, the ids themselves.
    """
    def read(batches):
        import pyarrow as pa

        system, path = file_system(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            parts = {}
            for kind, dtype in (("tokens", f"<u{shard['width']}"), ("offsets", "<u8"), ("documents", "<i8")):
                with system.open_input_file(f"{path}/{shard['name']}.{kind}") as file:
                    parts[kind] = np.frombuffer(file.read_buffer(), dtype)
            for at in range(0, shard["documents"], READ_ROWS):
                offsets = parts["offsets"][at:at + READ_ROWS + 1].astype(np.int64)
                documents = parts["documents"][at:at + READ_ROWS]
                ids = [parts["tokens"][a:b].astype("<u4") for a, b in zip(offsets, offsets[1:])]
                out = {"doc_id": pa.array(documents, mask=documents == NULL_ID), "start": shard["base"] + offsets[:-1],
                       "n_tokens": np.diff(offsets), "ids_crc32": pa.array([zlib.crc32(i) for i in ids], pa.int64())}
                if with_ids:
                    out["ids"] = pa.array([i.astype(np.int64) for i in ids], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(out)

    ship_package(spark)
    shards = spark.read.parquet(f"{folder}/shards")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    # one task per shard or so: the table of shards itself is a single small file
    return shards.repartition(max(1, min(shards.count(), 10_000)), "part").mapInArrow(read, schema)
