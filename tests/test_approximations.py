"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math

import duckdb

from conftest import data_dir
from vitrine.plans import catalog as C


def test_margin_quantiles_are_values_near_the_exact_rank(spark):
    root = data_dir("sf0.1")
    got = {r["subcategory_id"]: r for r in C.approx_margin_quantiles(spark, root).collect()}
    margins = {}
    for r in C.shop_margins(spark, root).join(
            C.load_catalog(spark, root).select("id", "subcategory_id"), "id").collect():
        if r["subcategory_id"] is not None and r["margin_a"] is not None:
            margins.setdefault(r["subcategory_id"], []).append(r["margin_a"])
    assert set(got) == set(margins)
    for sub, values in margins.items():
        values.sort()
        n = len(values)
        assert got[sub]["n"] == n
        for q, col in ((0.5, "p50_margin_a"), (0.9, "p90_margin_a")):
            exact = max(1, math.ceil(q * n))
            slack = max(1, math.ceil(0.01 * n))
            v = got[sub][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack


def test_distinct_refs_within_five_percent(spark):
    root = data_dir("sf0.1")
    got = {r["month"]: (r["lines"], r["distinct_refs"]) for r in C.approx_distinct_refs(spark, root).collect()}
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW price_lines AS SELECT * FROM read_parquet('{root}/price_lines.parquet')")
    want = {r[0]: (r[1], r[2]) for r in con.sql(C.APPROX_DISTINCT_REFS_SQL).fetchall()}
    assert set(got) == set(want)
    for month, (lines, exact) in want.items():
        g_lines, g_distinct = got[month]
        assert g_lines == lines
        if exact < 1000:
            assert g_distinct == exact
        else:
            assert abs(g_distinct - exact) <= 0.05 * exact
