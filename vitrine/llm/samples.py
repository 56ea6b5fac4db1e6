"""Bounded training samples of labelled texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, label: str, size: int, *keys: str) -> DataFrame:
    """About ``size`` rows of every value of ``label``, and never more than twice as many in all.

    A row is chosen by the hash of ``keys``, so the choice does not depend on
    how the table is stored. Counting labels reads only the label column.
    """
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows.limit(0)
    share = F.coalesce(*[F.when(F.col(label) == c[label], F.lit(size / c["count"])) for c in counts])
    drawn = F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(drawn < share).limit(2 * size * len(counts))
