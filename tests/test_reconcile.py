"""Supplier matching decisions over small hand-built catalogs and offers."""

from __future__ import annotations

import datetime as dt

from conftest import rows_of
from pyspark.sql import functions as F
from vitrine.operators import ids
from vitrine.operators import reconcile as R
from vitrine.operators.shape import conform_catalog

LINE = ("message_id string, sent_at timestamp, table_no int, side int, row_no int, ref string, "
        "family string, description string, cost string, supplier_stock string")
T1 = dt.datetime(2026, 1, 1)
T2 = dt.datetime(2026, 2, 1)


def catalog(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, name string, subcategory_id bigint, ref_a string, ref_b string, "
                                     "cost string, supplier_stock string")
    return conform_catalog(df)


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE)


def test_latest_offer_with_a_cost_wins(spark):
    df = lines(spark, [
        ("m1", T1, 0, 0, 0, "ab-1", "F", None, "10,000", "EN STOCK"),
        ("m2", T2, 0, 0, 0, "AB1", "F", None, " ", "RUPTURE"),
        ("m0", None, 0, 0, 0, "[ab1]", "F", None, "9,000", None),
        ("m3", T2, 0, 0, 1, "---", "F", None, "1,000", None),
    ])
    got = rows_of(R.dedupe_offers(df).select("ref", "message_id", "cost"))
    assert got == [("AB1", "m1", "10,000")]


def test_fallback_lands_on_the_row_that_matched(spark):
    cat = catalog(spark, [
        (1, "p1", 5, "A-1", "B-1", "7,000", None),
        (2, "p2", 5, "A-2", "B-2", None, None),
        (3, "p3", 5, None, "B-3", None, None),
    ])
    offers = R.dedupe_offers(lines(spark, [
        ("m", T1, 0, 0, 0, "A1", "F", None, None, "en stock"),
        ("m", T1, 0, 0, 1, "B1", "F", None, "11,000", None),
        ("m", T1, 0, 0, 2, "B3", "F", None, "33,000", "rupture"),
    ]))
    got = rows_of(R.join_offers_fallback(cat, offers))
    assert got == [(1, "11,000", "EN STOCK", "b"), (2, None, None, None), (3, "33,000", "RUPTURE", "b")]
    merged = rows_of(R.keep_previous_values(cat, R.join_offers_fallback(cat, offers)).select("id", "cost"))
    assert merged == [(1, "11,000"), (2, None), (3, "33,000")]


def test_category_is_the_most_frequent_with_ties_to_smallest(spark):
    cat = catalog(spark, [
        (1, "PC Portable X", 7, None, None, None, None),
        (2, "pc portable y", 3, None, None, None, None),
        (3, "Onduleur (PC)", 9, None, None, None, None),
        (4, "Écran", None, None, None, None, None),
    ])
    new = lines(spark, [
        ("m", T1, 0, 0, 0, "N1", "PC Portable", None, "1", None),
        ("m", T1, 0, 0, 1, "N2", "(pc", None, "1", None),
        ("m", T1, 0, 0, 2, "N3", "écran", None, "1", None),
        ("m", T1, 0, 0, 3, "N4", " ", None, "1", None),
        ("m", T1, 0, 0, 4, "N5", None, None, "1", None),
    ])
    got = dict(rows_of(R.infer_category(new, cat)))
    assert got == {"PC Portable": 3, "(pc": 9, "écran": -1, " ": -1, None: -1}


def test_ids_are_dense_ordered_and_independent_of_partitioning(spark):
    rows = [(f"m{i % 7}", T1 if i % 3 else None, i % 2, 0, i, f"R{i}") for i in range(60)]
    df = spark.createDataFrame(rows, "message_id string, sent_at timestamp, table_no int, side int, "
                                     "row_no int, ref string")
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] or T1, r[0], r[2], r[3], r[4]))
    want = {r[5]: 101 + i for i, r in enumerate(expected)}
    for parts in (1, 5):
        got = ids.assign_ids(df.repartition(parts), 101, ["sent_at", "message_id"], ["table_no", "side", "row_no"])
        assert dict(rows_of(got.select("ref", "id"))) == want


def test_families_match_names_that_contain_them(spark):
    cat = catalog(spark, [
        (1, "PC Portable Arkada", 1, None, None, None, None),
        (2, "Onduleur 1500VA (pc)", 2, None, None, None, None),
        (3, None, 3, None, None, None, None),
        (4, "ab", 4, None, None, None, None),
        (5, "Écran PC 24 pouces", 5, None, None, None, None),
    ])
    fams = spark.createDataFrame([("pc",), ("(PC)",), ("a",), ("écran",), ("zz",), ("ordinateur portable",)],
                                 "family string")
    rows = [(f["family"], c["id"], c["subcategory_id"]) for f in fams.collect() for c in cat.collect()
            if c["name"] and f["family"].lower() in c["name"].lower()]
    many = fams.union(spark.range(300).selectExpr("concat('unknown ', id)"))
    assert rows_of(R.match_family_to_names(fams, cat)) == rows_of(R.match_family_to_names(many, cat))
    small = [tuple(r) for r in R.match_family_to_names(fams, cat).collect()]
    assert sorted(small) == sorted(rows)
    assert R.match_family_to_names(fams.limit(0), cat).isEmpty()
    assert ("pc", 5, 5) in small and ("(PC)", 2, 2) in small and ("a", 4, 4) in small


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_substrings_of_names_are_never_broadcast(spark, capsys, monkeypatch):
    names = spark.range(1).selectExpr("id", "1L AS subcategory_id", "'Family7 Laptop' AS name")
    families = spark.range(500).selectExpr("concat('Family', id) AS family")
    for join in ("BuildRight", "SortMergeJoin"):
        found = R.match_family_to_names(families, names)
        plan = plan_of(found, capsys)
        assert join in plan and "BuildLeft" not in plan
        assert [tuple(r) for r in found.collect()] == [("Family7", 0, 1)]
        monkeypatch.setattr(R, "BROADCAST_FAMILIES", 100)


def test_categories_are_inferred_without_broadcasting_substrings(spark, capsys):
    names = spark.range(1).selectExpr("id", "1L AS subcategory_id", "'Family7 Laptop' AS name")
    offers = spark.range(500).selectExpr("concat('Family', id) AS family")
    found = R.infer_category(offers, names)
    assert "BuildLeft" not in plan_of(found, capsys)
    assert [r.family for r in found.where("subcategory_id = 1").collect()] == ["Family7"]


def test_known_references_are_never_broadcast(spark, capsys):
    cat = catalog(spark, [(1, "p1", 5, "A-1", "B-1", None, None), (2, "p2", 5, None, None, None, None)])
    offers = lines(spark, [("m", T1, 0, 0, i, ref, "F", None, None, None) for i, ref in enumerate(["a1", "b1", "c1", None])])
    for found in (R.select_new_offers(R.dedupe_offers(offers), cat), R.new_references(offers, cat)):
        assert "Broadcast" not in plan_of(found, capsys)
        assert [r.ref for r in found.collect()] == ["C1"]


def test_names_are_cut_in_many_tasks(spark):
    names = spark.range(0, 2000, 1, 1).selectExpr("id", "1L AS subcategory_id", "concat('Family', id % 10, ' Laptop ', id) AS name")
    found = R.match_family_to_names(spark.createDataFrame([("Laptop",)], "family string"), names)
    assert found.count() == 2000
    cut = R._with_families(names, spark.createDataFrame([("Laptop",)], "family string"))
    assert cut.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
