"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vitrine", extra: dict | None = None) -> SparkSession:
    """A session with AQE on, UTC time and no web UI.

    On a cluster pass the cluster's master and a shuffle partition count
    sized so one partition is roughly 128-256 MB of shuffled data.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # pages and messages are large rows: keep Arrow batches to a few MB
        # so the Python readers stream instead of waiting for huge batches
        .config(BATCH_LIMIT, str(BATCH_BYTES))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    ``spark.checkpoint.dir`` names it, and has to on a cluster. A local
    session without it uses the warehouse folder.
    The SparkContext checkpoint folder is set to match, so that
    ``DataFrame.checkpoint()`` writes there.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        conf_dir = warehouse.rstrip("/") + "/_vitrine_work"
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(conf_dir.rstrip("/") + "/rdd")
    return conf_dir.rstrip("/")


def checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for expensive results (parsed pages, new ids) that several later
    steps read; a lost executor then re-reads the files instead of
    re-running the parse.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def limit_batches(spark: SparkSession) -> None:
    """Let Spark send Python workers at most ``BATCH_BYTES`` at once; a lower limit stays.

    Spark's own limit is 64 MB. Each running task holds a batch several times, in the
    executor's native memory and in its worker, and neither gives all of that back.
    """
    limit = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(BATCH_LIMIT))
    if limit > BATCH_BYTES:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors started elsewhere, and keep the batches sent to it small.

    The package is zipped in memory, written once per session to the shared
    work folder, and added with ``addPyFile``. Workers of a local session need
    it too when the driver found the package by a path set in code.
    """
    limit_batches(spark)
    sc = spark.sparkContext
    flag = "spark.vitrine.shipped"
    if spark.conf.get(flag, "false") == "true":
        return
    import io
    import zipfile

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(PACKAGE_DIR):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(PACKAGE_DIR)))
    target = f"{fresh_dir(spark, 'package')}/vitrine.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    spark.conf.set(flag, "true")
