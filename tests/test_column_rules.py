"""Column rules on hand-picked values, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine import functions as V
from vitrine.operators.shape import drop_high_margins


def apply(spark, fn, values, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_rescale_costs(spark):
    values = ["339,000", "10000,9", "10001", "33900,000", "12 500,000", "-15,7", "339 DT", "NaN",
              "Infinity", "339D", "1.244,000", "", None, "1 244,000", "٣٣٩"]
    assert apply(spark, V.rescale_cost, values) == [
        339, 10000, 100, 339, 125, -15, None, None, None, None, None, None, None, 1244, 339]


def test_integer_prices(spark):
    values = ["339,000 ", "1 244,000", "1.244,000", "1'244٫500 TND", "339.9", "-15", "٣٣٩", ",500", "DT", None,
              "99999999999999999999"]
    assert apply(spark, V.integer_price, values) == [339, 1244, 1244, 1244, 3399, 15, 339, None, None, None, None]


def test_decimal_and_supplier_prices(spark):
    values = ["1 244,500 DT", "339.9", "-15", "1.244,000", "", "sur demande", None]
    assert apply(spark, V.decimal_price, values) == [1244.5, 339.9, 15.0, None, None, None, None]
    assert apply(spark, V.supplier_price, values) == ["1244,000", "339,000", "15,000", None, None, None, None]


def test_coerce_numeric(spark):
    values = ["1244.5", "1244", " 1e3 ", "1 244,000 TND", "1244,500 DT", "NaN", "Infinity", "", None]
    assert apply(spark, V.coerce_numeric, values) == [1244.5, 1244.0, 1000.0, None, None, None, None, None, None]


def test_keys_and_slugs(spark):
    names = ["Réf. Produit", "Prix_Unitaire HT", "MÉMOIRE", "Œuvre Straße", None, "Размер"]
    assert apply(spark, V.header_key, names) == ["refproduit", "prixunitaireht", "memoire", "oeuvrestrasse", "", ""]
    names = ["Taille de l'Écran", "Mémoire (Go)", "***", "Garantie ", None]
    assert apply(spark, V.slug, names) == ["taille de l ecran", "memoire go", "", "garantie", ""]
    assert apply(spark, V.attribute_key, ["Размер", "***"]) == ["размер", "***"]


def test_references_brackets_and_stock(spark):
    refs = ["[82h8-03a.fe]", "réf 12", "---", None]
    assert apply(spark, V.clean_reference, refs) == ["82H803AFE", "RF12", "", None]
    assert apply(spark, V.reference_key, refs) == ["82H803AFE", "RF12", None, None]
    assert apply(spark, V.strip_brackets, ["[AB12-345.X]", "a[b]c", None]) == ["AB12-345.X", "abc", None]
    assert apply(spark, V.normalize_stock, [" en stock ", "\tsur commande ", None]) == [
        "EN STOCK", "SUR COMMANDE", None]


def test_ensure_columns_adds_missing_shop_columns_in_place(spark):
    from vitrine.operators.shape import ensure_columns

    df = spark.createDataFrame([(1, "n", "p", "extra")], "id bigint, name string, price_a string, note string")
    out = ensure_columns(df)
    assert out.columns == ["id", "name", "price_a", "stock_a", "note", "ref_a", "list_price_a", "url_a",
                           "ref_b", "list_price_b", "price_b", "stock_b", "url_b"]
    assert out.first()["price_a"] == "p" and out.first()["stock_a"] is None


def test_stored_columns_keep_their_order_and_get_trimmed_names(spark, tmp_path):
    from vitrine.plans import catalog

    spark.createDataFrame([("\tp ", 1, " a b ")], "price_b string, id bigint, ` name ` string").write.parquet(
        str(tmp_path / "catalog.parquet"))
    trimmed = catalog.trimmed_catalog(spark, str(tmp_path))
    assert trimmed.columns == ["price_b", "id", "name"]
    assert tuple(trimmed.first()) == ("p", 1, "a b")
    completed = catalog.completed_catalog(spark, str(tmp_path))
    assert completed.columns[:4] == ["price_b", "stock_b", "id", " name "]
