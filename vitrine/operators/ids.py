"""Dense, repeatable ids without a single-task global sort.

``monotonically_increasing_id`` leaves gaps and a global ``row_number``
runs in one task. Instead rows are grouped into buckets by a prefix of the
order key (a message, a listing page, a product) and each bucket is
counted. The count table is range-partitioned in bucket order; each task
sums its own buckets, the per-task totals (one value per partition) give
each partition its starting offset, and a ``row_number`` inside each
bucket finishes the numbering. Buckets are bounded by the size of one
document, so no task holds a large share of the rows, and the ids depend
only on the order key, not on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import checkpoint, ship_package


def next_id(df: DataFrame, id_col: str = "id") -> int:
    """Largest id plus one; 1 for an empty table (one aggregated value)."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return 1 if row is None or row["m"] is None else int(row["m"]) + 1


def next_id_frame(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One-row DataFrame holding ``next_id``."""
    return df.agg((F.coalesce(F.max(id_col), F.lit(0)) + F.lit(1)).cast("bigint").alias("next_id"))


def _order_exprs(cols) -> list[Column]:
    out = []
    for c in cols:
        if isinstance(c, Column):
            out.append(c)
        else:
            out.append(F.col(c).asc_nulls_first())
    return out


def assign_ids(df: DataFrame, start: int, bucket_cols: list[str], order_cols: list,
               id_col: str = "id") -> DataFrame:
    """Number rows ``start, start + 1, ...`` in order, with no gap.

    ``bucket_cols`` must be a prefix of the order (buckets are numbered in
    their own order, nulls first) and ``order_cols`` the rest of the key.
    Together they must be unique.
    """
    counts = df.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_n"))
    offsets = bucket_offsets(counts, bucket_cols)
    inner = Window.partitionBy(*bucket_cols).orderBy(*_order_exprs(order_cols))
    numbered = df.withColumn("_rn", F.row_number().over(inner))
    joined = numbered.join(offsets, on=[numbered[c].eqNullSafe(offsets[c]) for c in bucket_cols], how="inner")
    for c in bucket_cols:
        joined = joined.drop(offsets[c])
    return joined.withColumn(
        id_col, (F.lit(int(start)) + F.col("_offset") + F.col("_rn") - F.lit(1)).cast("bigint")
    ).drop("_rn", "_offset")


def _local_prefix(batches):
    """Exclusive running sum of ``_n`` inside one range partition, in its order."""
    import numpy as np
    import pyarrow as pa
    from pyspark import TaskContext

    pid = TaskContext.get().partitionId()
    running = 0
    for batch in batches:
        n = batch.column(batch.schema.get_field_index("_n")).to_numpy(zero_copy_only=False).astype("int64")
        local = np.cumsum(n) - n + running
        running += int(n.sum())
        yield batch.append_column("_local", pa.array(local, pa.int64())).append_column(
            "_pid", pa.array(np.full(len(n), pid, dtype="int32"), pa.int32()))


def bucket_offsets(counts: DataFrame, bucket_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Number of rows before each bucket in bucket order (nulls first).

    ``counts`` has the bucket columns and ``_n``. The table is range
    partitioned and sorted by bucket; each task computes running sums of
    its own buckets, and only the per-partition totals (bounded by the
    partition count) are combined on the driver.
    """
    spark = counts.sparkSession
    ship_package(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order_exprs(bucket_cols)
    ranged = counts.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    schema = T.StructType(ranged.schema.fields + [T.StructField("_local", T.LongType()),
                                                  T.StructField("_pid", T.IntegerType())])
    local = checkpoint(ranged.mapInArrow(_local_prefix, schema))
    totals = sorted((r["_pid"], r["t"]) for r in local.groupBy("_pid").agg(F.sum("_n").alias("t")).collect())
    starts, acc = {}, 0
    for pid, total in totals:
        starts[pid] = acc
        acc += int(total)
    start_of = F.create_map(*[x for pid, off in starts.items() for x in (F.lit(pid), F.lit(off))]) \
        if starts else F.create_map().cast("map<int,bigint>")
    return local.select(*bucket_cols, (F.col("_local") + F.coalesce(start_of[F.col("_pid")], F.lit(0)))
                        .cast("bigint").alias("_offset"))
