"""Keys that hold a third of all rows give the same answers as a plain computation."""

from __future__ import annotations

import datetime as dt
import random

from conftest import rows_of
from vitrine.operators import pages as P
from vitrine.operators import reconcile as R

LINE = ("message_id string, sent_at timestamp, table_no int, side int, row_no int, ref string, "
        "family string, description string, cost string, supplier_stock string")


def test_hot_sku_dedupe(spark):
    rng = random.Random(11)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(3000):
        ref = "HOT-1" if i % 3 == 0 else f"R{rng.randint(0, 400)}"
        cost = None if rng.random() < 0.3 else f"{rng.randint(1, 999)},000"
        rows.append((f"m{i % 50}", base + dt.timedelta(hours=rng.randint(0, 5000)), i % 3, i % 2, i,
                     ref, "F", None, cost, None))
    df = spark.createDataFrame(rows, LINE).repartition(6)
    got = {r["ref"]: r["row_no"] for r in R.dedupe_offers(df).collect()}
    best = {}
    for r in rows:
        key = "".join(c for c in r[5] if c.isascii() and c.isalnum()).upper()
        rank = (r[8] is not None and r[8].strip() != "", r[1] is not None, r[1], r[0], r[2], r[3], r[4])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r[4])
    assert got == {k: v[1] for k, v in best.items()}


def test_hot_url_current_capture(spark):
    rng = random.Random(5)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(2000):
        url = "https://shop-a.example.com/hot.html" if i % 3 == 0 else f"https://shop-b.example.com/{i % 97}"
        ts = base + dt.timedelta(minutes=rng.randint(0, 100000))
        rows.append((url, ts, rng.choice([200, 404, None]), f"<p>{ts.isoformat()}</p>"))
    rows += rows[:100]  # exact copies arrive again
    df = spark.createDataFrame(rows, "url string, captured_at timestamp, status int, html string").repartition(5)
    got = rows_of(P.current_captures(df))
    want = {}
    times = {}
    for url, ts, status, html in rows:
        times.setdefault(url, set()).add(ts)
        if url not in want or ts > want[url][0]:
            want[url] = (ts, status, html)
    expected = sorted(((u, *v, len(times[u])) for u, v in want.items()), key=repr)
    assert got == expected
