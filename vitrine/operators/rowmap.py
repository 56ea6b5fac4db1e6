"""Run a small per-row Python reader over Arrow batches inside Spark tasks.

Document readers (HTML pages, e-mails) have no Spark expression, so they
run through ``mapInArrow``: rows travel to the Python worker in Arrow
batches and come back in batches. Columns not named in ``columns`` are
pruned before the Python node, so only the needed bytes cross it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vitrine.session import ship_package


SLICE_ROWS = 256
OUTPUT_ROWS = 4096


def map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]], columns: list[str],
             schema: T.StructType) -> DataFrame:
    """Apply ``fn`` to each row (a dict of ``columns``); it returns 0..n output rows.

    Output rows are dicts matching ``schema``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            # documents can be large: convert and answer in small slices
            for start in range(0, batch.num_rows, SLICE_ROWS):
                out = []
                for row in batch.slice(start, SLICE_ROWS).to_pylist():
                    for found in fn(row):
                        out.append(found)
                        if len(out) == OUTPUT_ROWS:  # one document may hold very many rows
                            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
                            out = []
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return df.select(*columns).mapInArrow(run, schema)
