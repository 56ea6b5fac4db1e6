"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import math
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(scale: str) -> str:
    """A table folder of the test data (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from vitrine.session import build_session

    work = tmp_path_factory.mktemp("spark-work")
    session = build_session(
        "local[4]", 4,
        extra={"spark.checkpoint.dir": str(work / "checkpoints"),
               "spark.sql.warehouse.dir": str(work / "warehouse"),
               "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted, comparable tuples."""
    out = [tuple(_norm(x) for x in r) for r in df.collect()]
    return sorted(out, key=repr)


def duck_rows(sql: str, root: str) -> list[tuple]:
    """Rows of a DuckDB query over the tables of ``root`` registered as views."""
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    rows = con.sql(sql).fetchall()
    out = []
    for r in rows:
        vals = []
        for x in r:
            if hasattr(x, "tzinfo") and getattr(x, "tzinfo", None) is not None:
                x = x.replace(tzinfo=None)
            vals.append(_norm(x))
        out.append(tuple(vals))
    return sorted(out, key=repr)
