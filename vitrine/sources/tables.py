"""Table scans and sinks over a folder of Parquet tables.

A table folder holds one Parquet dataset per table name (``<root>/<name>.parquet``).
Jobs that replace their own input write versioned tables instead: each
publish writes ``<root>/<name>/v=<n>/`` (or a group of tables under one
version folder) and then a ``_COMMITTED`` marker; readers take the newest
marked version. This assumes one writer per folder, as a scheduled job has.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from vitrine import schemas

COMMIT_MARKER = "_COMMITTED"


class MissingTableError(FileNotFoundError):
    """A required table is absent from its folder."""


class EmptyInputError(RuntimeError):
    """A job's required input is empty or lacks a required column."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast declared columns to their types; extra columns pass through."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    declared = {f.name for f in schema.fields}
    cols += [F.col(f"`{c}`") for c in df.columns if c not in declared]
    return df.select(*cols)


def _is_missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def scan_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Load one named table, casting its declared columns; absent is an error."""
    schema = schema if schema is not None else schemas.TABLES.get(name)
    path = _current_path(spark, root, name) or table_path(root, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        if _is_missing(err):
            raise MissingTableError(f"table '{name}' not found under {root}") from err
        raise
    return conform(df, schema) if schema is not None else df


def scan_or_empty(spark: SparkSession, root: str, name: str,
                  schema: T.StructType | None = None) -> DataFrame:
    """Load an optional table; an absent one is empty with the declared columns.

    Only a missing path counts as absent; any other read failure propagates.
    """
    schema = schema if schema is not None else schemas.TABLES[name]
    try:
        return scan_table(spark, root, name, schema)
    except MissingTableError:
        return spark.createDataFrame([], schema)


def utc_date(ts) -> "F.Column":
    """UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def scan_run_date(spark: SparkSession, root: str, name: str = "page_snapshots",
                  run_date: dt.date | str | None = None, ts_col: str = "captured_at") -> DataFrame:
    """Rows of one UTC day plus a ``run_date`` column; no row that day is an error.

    Without ``run_date`` the day of the newest ``ts_col`` value is used.
    The filter is on the timestamp range, so Parquet row groups outside the
    day are skipped by their statistics.
    """
    df = scan_table(spark, root, name)
    if run_date is None:
        newest = df.agg(F.max(ts_col).alias("m")).select(utc_date("m").alias("d")).first()
        if newest is None or newest["d"] is None:
            raise EmptyInputError(f"table '{name}' has no {ts_col} to choose a run date from")
        run_date = newest["d"]
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    start = dt.datetime(run_date.year, run_date.month, run_date.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    day = df.where((F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end)))
    day = day.withColumn("run_date", F.lit(run_date).cast("date"))
    if day.isEmpty():
        raise EmptyInputError(f"table '{name}' has no rows on {run_date.isoformat()}")
    return day


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Save a result as ``<root>/<name>.parquet``, replacing earlier content."""
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


# ---------------------------------------------------------------- versions

def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _hadoop_fs(spark, path)
    return fs.exists(p)


def _touch(spark: SparkSession, path: str, text: str = "") -> None:
    fs, p, _ = _hadoop_fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    return _exists(spark, path)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    _touch(spark, path, text)


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    fs, p, jvm = _hadoop_fs(spark, folder)
    if not fs.exists(p):
        return []
    versions = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)):
                versions.append(int(name[2:]))
    return sorted(versions)


def _next_version(spark: SparkSession, root: str, names: list[str], group: str = "published") -> int:
    """A version number above every committed one of the tables ``names``, whether replaced alone or published together."""
    folders = [f"{root.rstrip('/')}/{name}" for name in [*names, group]]
    return 1 + max((v for folder in folders for v in _list_versions(spark, folder)), default=0)


def _current_path(spark: SparkSession, root: str, name: str, group: str = "published") -> str | None:
    """Path of the newest committed version of a table, if any.

    A table is replaced on its own (``<root>/<name>/v=<n>``) or published
    with others (``<root>/<group>/v=<n>/<name>.parquet``). Both count their
    versions together, and the highest is current, also after the folder was
    copied. A folder that cannot be listed is an error.
    """
    base = root.rstrip("/")
    candidates = []
    for v in _list_versions(spark, f"{base}/{name}"):
        candidates.append((v, f"{base}/{name}/v={v}/data"))
    for v in _list_versions(spark, f"{base}/{group}"):
        path = f"{base}/{group}/v={v}/{name}.parquet"
        if _exists(spark, path):
            candidates.append((v, path))
    return max(candidates)[1] if candidates else None


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as stored: its newest committed version, else ``<root>/<name>.parquet``.

    No column is cast; use ``scan_table`` for declared types.
    """
    path = _current_path(spark, root, name) or table_path(root, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if _is_missing(err):
            raise MissingTableError(f"table '{name}' not found under {root}") from err
        raise


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """A path a file stream can watch for table ``name``.

    A table stored as a folder of files is watched as that folder; a
    table stored as one file is watched through a glob that matches it.
    """
    path = table_path(root, name)
    fs, p, _ = _hadoop_fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def replace_table(df: DataFrame, root: str, name: str) -> str:
    """Create or replace one table, even the job's own input.

    The result is written in full under a new version folder and then
    marked committed; readers see the old version until the marker exists,
    and never a partial one. Sibling tables are not touched.
    """
    spark = df.sparkSession
    folder = f"{root.rstrip('/')}/{name}"
    target = f"{folder}/v={_next_version(spark, root, [name])}"
    df.write.mode("overwrite").parquet(f"{target}/data")
    _touch(spark, f"{target}/{COMMIT_MARKER}", uuid.uuid4().hex)
    return f"{target}/data"


def publish_tables(tables: dict[str, DataFrame], root: str, group: str = "published") -> str:
    """Save several tables as one version: readers see all old or all new.

    Every table is written under ``<root>/<group>/v=<n>/<name>`` and the
    version's marker is written last. A failed publish leaves no marker,
    so the previous version stays current.
    """
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    folder = f"{root.rstrip('/')}/{group}"
    target = f"{folder}/v={_next_version(spark, root, list(tables), group)}"
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    _touch(spark, f"{target}/{COMMIT_MARKER}", ",".join(sorted(tables)))
    return target


def published_root(spark: SparkSession, root: str, group: str = "published") -> str | None:
    """The folder of the newest committed group version, if any; it is a table folder of its own.

    Resolve it once to read several tables of the same version.
    """
    folder = f"{root.rstrip('/')}/{group}"
    versions = _list_versions(spark, folder)
    return f"{folder}/v={versions[-1]}" if versions else None


def read_published(spark: SparkSession, root: str, *names: str, group: str = "published"):
    """One table, or a list of several, of the newest committed group version."""
    version = published_root(spark, root, group)
    if version is None:
        raise MissingTableError(f"no committed version of '{group}' under {root}")
    tables = [spark.read.parquet(table_path(version, name)) for name in names]
    return tables[0] if len(tables) == 1 else tables


def archive_snapshot(df: DataFrame, root: str, name: str, run_date: dt.date | str) -> str:
    """Keep a dated copy partitioned by ``run_date``; a rerun replaces that day only."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    path = table_path(root, name)
    (
        df.withColumn("run_date", F.lit(run_date).cast("date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(path)
    )
    return path


def read_archive_day(spark: SparkSession, root: str, name: str, run_date: dt.date | str) -> DataFrame:
    """One day of an archive; the partition filter prunes the other days."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return spark.read.parquet(table_path(root, name)).where(F.col("run_date") == F.lit(run_date))


def require_columns(df: DataFrame, cols: list[str], what: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise EmptyInputError(f"{what} lacks required column(s): {', '.join(missing)}")


def require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise EmptyInputError(f"{what} is empty")
