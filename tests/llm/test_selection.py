"""Hard negatives, resampling and address rules against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck_rows, rows_of
from vitrine.llm import queries
from vitrine.llm.negatives import exact_products, mine_hard_negatives
from vitrine.llm.resampling import draw_like_target
from vitrine.llm.urlrules import judge_urls


@pytest.mark.parametrize("query, sql", [(queries.hard_negatives, queries.HARD_NEGATIVES_SQL), (queries.judged_urls, queries.JUDGED_URLS_SQL)])
def test_queries_equal_their_sql(spark, query, sql):
    root = data_dir("sf0.01")
    found = rows_of(query(spark, root))
    assert found and found == duck_rows(sql, root)


@pytest.mark.parametrize("size, largest", [(1, 9), (64, 300), (5000, 3), (70, 1 << 24)])
def test_products_are_exact(size, largest):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-largest, largest, (n, size), endpoint=True) for n in (5, 7))
    assert (exact_products(a, b) == a @ b.T).all()


def plain_negatives(rows, anchors):
    out = []
    for anchor, label, vector in rows:
        if anchor in anchors:
            scored = sorted((-sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(vector, v)), i, other == label)
                            for i, other, v in rows if i != anchor and len(v) == len(vector))
            for score, positive, _ in [s for s in scored if s[2]][:5]:
                fit = [s for s in scored if not s[2] and -80 * score <= -100 * s[0] <= -100 * score][:5]
                out += [(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(fit, 1)]
    return sorted(out)


def test_hard_negatives_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    vectors = np.abs(rng.normal(size=(60, 8))).astype(np.float32).astype(float).tolist()
    vectors[30:40] = vectors[:10]  # ties
    rows = [(i, i % 3, v) for i, v in enumerate(vectors)] + [(100 + i, i % 2, [1.0 + i, -2.0]) for i in range(6)]
    odd = [(200, None, [1.0] * 8), (201, 1, None), (202, 1, [1.0] * 7 + [None]), (203, 1, [float("inf")] * 8), (None, 1, [1.0] * 8), (204, 1, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, anchor_id string")
    found = mine_hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, {0, 10, 20, 30, 40, 50, 100})
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def plain_draw(docs, target):
    def grams(text):
        words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [crc32(g.encode()) % 10_000 for g in words + [" ".join(p) for p in zip(words, words[1:])]]

    s, t = (Counter(b for text in texts for b in grams(text)[1]) for texts in ([d[1] for d in docs], target))
    total_s, total_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    rows = []
    for doc_id, text in docs:
        n, found = grams(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in found) // max(1, len(found))
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    fit = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0]))
    for rank, row in enumerate(fit[:25 * len(fit) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=repr)


def test_draw_against_plain_version(spark):
    rng = np.random.default_rng(2)
    words = ["Tree", "été", "a1", "house", "\u4e2d\u6587", "x-ray", "Z", "sea\x00wind", "river", "ÿ"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 60)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "..."), (None, "tree " * 30), (203, "long word " * 50_000), (3, docs[3][1])]
    target = ["tree house " * 5, None, "a1 river"]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(4)
    found = draw_like_target(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == plain_draw(docs, target)
    assert sum(r.rank is not None for r in found.collect()) > 20
    assert draw_like_target(table.limit(0), table.limit(0)).count() == 0


def test_longest_fitting_rule_decides(spark):
    rules = [("allow", "com", "/"), ("block", "Example.com", "/en"), ("allow", "a.example.com", "/en/x"), ("block", "org", None),
             ("allow", "org", ""), ("block", None, "/"), ("block", "", "/")]
    cases = {"http://example.com/english": ("example.com", "/english", "example.com/en", "block"),
             "https://b.A.example.COM/en/xyz?q=/z": ("b.a.example.com", "/en/xyz", "a.example.com/en/x", "allow"),
             "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"), "http://example.com": ("example.com", "", None, "allow"),
             "x://org": ("org", "", "org", "block"), "http://org.net/#a": ("org.net", "/", None, "allow"), "no address": ("", "", None, "allow"),
             "": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://example.com/" + "a/" * 5000: ("example.com", "/" + "a/" * 5000, "com/", "allow")}
    pages = spark.createDataFrame([(u, 1, "old") for u in cases] * 2, "url string, page int, verdict string")
    found = judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"))
    assert found.columns == ["url", "page", "host", "path", "rule", "verdict"] and found.count() == 2 * len(cases)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found.collect()} == cases
    none = judge_urls(pages, spark.createDataFrame([], "verdict string, host string, path string"), "block")
    assert {r.verdict for r in none.collect()} == {"block"} and judge_urls(pages.limit(0), none.select("verdict", "host", "path")).count() == 0
