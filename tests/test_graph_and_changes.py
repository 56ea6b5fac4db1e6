"""SKU clusters and price changes against brute-force versions on generated rows."""

from __future__ import annotations

import datetime as dt
import random

from conftest import rows_of
from vitrine.operators import graph as G
from vitrine.operators.pages import value_changes
from vitrine.operators.shape import conform_catalog


def brute_clusters(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    owner = {}
    for rid, *refs in rows:
        for ref in refs:
            key = "".join(ch for ch in (ref or "") if ch.isascii() and ch.isalnum()).upper()
            if not key:
                continue
            if key in owner:
                a, b = find(owner[key]), find(rid)
                parent[max(a, b)] = min(a, b)
            else:
                owner[key] = rid
    groups = {}
    for rid in parent:
        groups.setdefault(find(rid), []).append(rid)
    out = []
    for members in groups.values():
        for m in members:
            out.append((m, min(members), len(members)))
    return sorted(out, key=repr)


def test_clusters_match_union_find(spark):
    rng = random.Random(7)
    pool = ["ab-1", "AB1", "x.2", "[x2]", "---", None, "Q9", "q-9", "z", "é", "long-chain-1"]
    rows = []
    for i in range(1, 120):
        rows.append((i, rng.choice(pool), rng.choice(pool) if rng.random() < 0.5 else f"u{i}",
                     f"c{i // 3}" if i % 4 == 0 else None))
    # a long chain: row k shares a SKU with row k+1
    for k in range(200, 240):
        rows.append((k, f"chain{k}", f"chain{k + 1}", None))
    df = conform_catalog(spark.createDataFrame(rows, "id bigint, ref_a string, ref_b string, official_ref string"))
    got = rows_of(G.product_clusters(df.repartition(3)))
    assert got == brute_clusters(rows)


def test_value_changes_match_a_sequential_scan(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for url in ("u1", "u2", "hot"):
        n = 300 if url == "hot" else 20
        times = sorted(rng.sample(range(0, 86400 * 40), n))
        for t in times:
            rows.append((url, base + dt.timedelta(seconds=t), rng.choice(["1", "2", None])))
    df = spark.createDataFrame(rows, "url string, ts timestamp, price string").repartition(4)
    got = rows_of(value_changes(df, ["url"], "ts", "price").select("url", "ts", "previous_value", "price"))
    want = []
    by_url = {}
    for url, ts, price in sorted(rows, key=lambda r: (r[0], r[1])):
        if url in by_url and by_url[url] != price:
            want.append((url, ts, by_url[url], price))
        by_url[url] = price
    assert got == sorted(want, key=repr)


def test_value_changes_with_missing_times_and_tie_breakers(spark):
    t = dt.datetime(2026, 4, 1, 12)
    rows = [
        ("k", None, 2, "b"),
        ("k", None, 1, "a"),
        ("k", t, 0, "a"),
        ("k", t, 1, "a"),
        ("k", t + dt.timedelta(days=3), 0, None),
        ("k", t + dt.timedelta(days=3), 1, None),
        ("j", None, 0, "x"),
    ]
    df = spark.createDataFrame(rows, "key string, ts timestamp, n int, v string")
    got = rows_of(value_changes(df, ["key"], "ts", "v", ("n",)).select("key", "ts", "n", "previous_value", "v"))
    # order for k: (null,1,a) (null,2,b) (t,0,a) (t,1,a) (t+3,0,null) (t+3,1,null)
    assert got == sorted([
        ("k", None, 2, "a", "b"),
        ("k", t, 0, "b", "a"),
        ("k", t + dt.timedelta(days=3), 0, "a", None),
    ], key=repr)
