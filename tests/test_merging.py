"""Matching names, unified products, merged attributes and all offers on small rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from vitrine import schemas
from vitrine.functions import slug
from vitrine.operators import graph, reconcile, unify
from vitrine.operators.shape import conform_catalog, ensure_columns, export_order
from vitrine.plans import merging, supplier
from vitrine.plans.tables import load
from vitrine.sources import tables as store


def catalog_of(spark, *products: dict):
    return spark.createDataFrame([tuple(p.get(c) for c in schemas.CATALOG_COLUMNS) for p in products], schemas.CATALOG)


def test_names_match_as_all_pairs_compared(spark):
    rows = load(spark, data_dir("sf0.01"), "catalog").withColumn("id", F.monotonically_increasing_id())
    half = F.col("id") % 2 == 0
    rows = rows.withColumns({"url_a": F.when(half, "a"), "url_b": F.when(~half, "b")})
    copies = rows.where("id % 5 = 0").withColumns({"id": F.col("id") + 10 ** 12, "name": F.concat(F.lit("Été "), "name"), "url_a": F.col("url_b"), "url_b": F.col("url_a")})
    catalog = rows.union(copies)
    sides: tuple = ({}, {})
    for r in catalog.select("id", "subcategory_id", slug(F.col("name")).alias("s"), "url_a").collect():
        words = frozenset((r.s or "").split())
        if words and r.subcategory_id is not None:
            sides[r.url_a is None].setdefault(r.subcategory_id, []).append((r.id, words))
    want = {(i, j) for sub, ours in sides[0].items() for i, a in ours for j, b in sides[1].get(sub, []) if 5 * len(a & b) >= 4 * len(a | b)}
    found = [(r.id_a, r.id_b) for r in unify.match_names(catalog).collect()]
    assert len(found) == len(set(found)) and set(found) == want and want


def test_equal_references_are_told(spark):
    rows = [{"id": 1, "name": "Écran Norvik 24 pouces noir", "subcategory_id": 1, "url_a": "x", "ref_a": "[ab-1]"},
            {"id": 2, "name": "noir ecran NORVIK 24", "subcategory_id": 1, "url_b": "x", "ref_b": "AB1"},
            {"id": 3, "name": "noir ecran 24", "subcategory_id": 1, "url_b": "x", "ref_b": "AB1"},
            {"id": 4, "name": "Écran Norvik 24 noir pouces noir", "subcategory_id": 1, "url_b": "x"},
            {"id": 5, "name": " ", "subcategory_id": 1, "url_b": "x"}, {"id": 6, "name": "Écran Norvik 24 pouces noir", "url_b": "x"}]
    assert rows_of(unify.match_names(catalog_of(spark, *rows))) == [(1, 2, 0.8, True), (1, 4, 1.0, False)]


def test_products_of_one_cluster_become_one_row(spark, tmp_path):
    rows = [{"id": 5, "name": None, "ref_a": "x1", "price_a": "1", "cost": None, "supplier_stock": "S5"},
            {"id": 7, "name": "seven", "ref_a": "X-1", "url_a": "http://a", "price_a": "2", "ref_b": "y", "price_b": "3", "cost": "10", "supplier_stock": None},
            {"id": 9, "name": "nine", "ref_b": "Y", "url_b": "http://b", "price_b": "4", "cost": "11", "supplier_stock": "S9"},
            {"id": 10, "name": "alone", "ref_a": "zz"}]
    catalog = catalog_of(spark, *rows).withColumn("prix.ht", F.when(F.col("id") > 5, F.col("id")))
    values = spark.createDataFrame([(9, 1, "v"), (9, 1, "v"), (5, 2, None), (10, 3, "w"), (99, 3, "w")], schemas.ATTRIBUTE_VALUES)
    version = merging.run_unify_products(catalog, values, str(tmp_path))
    merged, kept, moved = (spark.read.parquet(f"{version}/{name}.parquet") for name in ("catalog", "attribute_values", "merged_ids"))
    by_id = {r.id: r.asDict() for r in merged.collect()}
    assert set(by_id) == {5, 10} and merged.columns == catalog.columns
    want = {"name": "seven", "ref_a": "X-1", "url_a": "http://a", "price_a": "2", "ref_b": "Y", "url_b": "http://b", "price_b": "4",
            "cost": "10", "supplier_stock": None, "prix.ht": 7, "subcategory_id": None}
    assert {k: by_id[5][k] for k in want} == want and by_id[10]["ref_a"] == "zz"
    assert rows_of(kept) == sorted([(5, 1, "v"), (5, 1, "v"), (5, 2, None), (10, 3, "w"), (99, 3, "w")], key=repr)
    assert rows_of(moved) == [(7, 5), (9, 5)]
    assert rows_of(unify.unify_products(merged, graph.product_clusters(merged))) == rows_of(merged)


def test_merging_attributes_twice_changes_nothing(spark, tmp_path):
    attributes = [(10, "Mémoire", 1), (12, "memoire ", 1), (13, "Mémoire", 2), (14, None, 1), (15, "Mémoire", None)]
    values = [(7, 10, "8 Go"), (7, 12, "8 Go"), (7, 12, None), (7, 10, None), (7, 13, "x"), (8, 14, "x"), (8, 99, "x")]
    store.write_table(spark.createDataFrame(attributes, schemas.ATTRIBUTES), str(tmp_path), "attributes")
    store.write_table(spark.createDataFrame(values, schemas.ATTRIBUTE_VALUES), str(tmp_path), "attribute_values")
    want = sorted([(7, 12, "8 Go"), (7, 12, None), (7, 13, "x"), (8, 14, "x"), (8, 99, "x")], key=repr)
    for _ in range(2):
        merging.run_merge_attributes(spark, str(tmp_path), str(tmp_path))
        assert rows_of(load(spark, str(tmp_path), "attribute_values")) == want
        assert {r.id for r in load(spark, str(tmp_path), "attributes").collect()} == {12, 13, 14, 15}


def test_all_offers_of_a_hot_reference(spark):
    products = [{"id": i, "ref_a": "HOT" if i % 3 == 0 else f"r{i}" if i % 3 == 1 else None} for i in range(60)]
    lines = [(f"m{i}", None, 1, 0, i, "h-o-t" if i % 3 == 0 else f"R{i}", None, None, str(i), " in ") for i in range(90)]
    catalog, table = catalog_of(spark, *products), spark.createDataFrame(lines, schemas.PRICE_LINES)
    found = reconcile.join_offers_all(catalog, table, part=7)
    assert rows_of(found) == rows_of(reconcile.join_offers_all(catalog, table))
    got = sorted((r.id, r.row_no) for r in found.where("row_no is not null").collect())
    assert got == sorted([(i, j) for i in range(0, 60, 3) for j in range(0, 90, 3)] + [(i, i) for i in range(1, 60, 3)])
    assert found.where("row_no is null").count() == 20 and {r.offer_stock for r in found.collect()} == {"IN", None}


def test_extra_columns_and_the_exported_order(spark, tmp_path):
    columns = ["name", "price_a", "id", "cost", "official_ref", "supplier_stock", "prix.ht"]
    stored = spark.createDataFrame([("n", "1", 1, "2", "r", "s", 5)], "name string, price_a string, id long, cost string, official_ref string, supplier_stock string, `prix.ht` int")
    assert export_order(stored).columns == ["name", "cost", "supplier_stock", "price_a", "id", "official_ref", "prix.ht"]
    assert export_order(export_order(stored)).columns == export_order(stored).columns and columns == stored.columns
    with pytest.raises(store.EmptyInputError):
        export_order(stored.drop("name"))
    store.write_table(stored.withColumn("note", F.lit("keep")), str(tmp_path), "catalog")
    catalog = load(spark, str(tmp_path), "catalog")
    assert {"prix.ht", "note"} <= set(conform_catalog(ensure_columns(catalog)).columns)
    lines = spark.createDataFrame([("m", None, 1, 0, 1, "new", "f", None, "3", "in")], schemas.PRICE_LINES)
    result = supplier.run_supplier_sync(spark, catalog, lines, str(tmp_path / "out"))
    for name in ("master", "exported"):
        assert {(r["id"], r["note"], r["prix.ht"]) for r in result[name].collect()} == {(1, "keep", 5), (2, None, None)}
    assert result["exported"].columns[:5] == ["id", "official_ref", "name", "cost", "supplier_stock"]
