"""Table sinks (replace, publish, archive) and discovery rules over small built tables."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from vitrine import schemas
from vitrine.operators import discover as X
from vitrine.plans import shops
from vitrine.sources import tables as store


def test_publish_is_all_or_nothing(spark, tmp_path):
    root = data_dir("sf0.001")
    out = str(tmp_path / "pub")
    tables = {n: store.scan_table(spark, root, n) for n in ("catalog", "attributes")}
    store.publish_tables(tables, out)
    bad = {"catalog": tables["catalog"], "attributes": tables["attributes"].withColumn(
        "id", F.assert_true(F.lit(False)))}
    try:
        store.publish_tables(bad, out)
    except Exception:
        pass
    # the failed publish left no marker, so readers still see the first version
    assert store.read_published(spark, out, "catalog").count() == tables["catalog"].count()
    assert store.read_published(spark, out, "attributes").count() == tables["attributes"].count()


def test_newest_version_stays_current_in_a_copied_folder(spark, tmp_path):
    root = tmp_path / "tables"
    steps = [lambda n: store.replace_table(spark.range(n), str(root), "catalog"),
             lambda n: store.publish_tables({"catalog": spark.range(n), "attributes": spark.range(n)}, str(root)),
             lambda n: store.replace_table(spark.range(n), str(root), "catalog")]
    for n, write in enumerate([steps[0], *steps], 1):
        write(n)
        assert store.read_current(spark, str(root), "catalog").count() == n
        copy = tmp_path / f"copy-{n}"
        shutil.copytree(root, copy)
        markers = sorted(copy.rglob(store.COMMIT_MARKER), key=lambda m: int(m.parent.name[2:]))
        for age, marker in enumerate(markers):  # the copy holds its files in the opposite order of time
            os.utime(marker, (10_000 - age, 10_000 - age))
        assert store.read_current(spark, str(copy), "catalog").count() == n
    assert store.read_current(spark, str(root), "attributes").count() == 3


def test_archive_rerun_replaces_only_its_day(spark, tmp_path):
    out = str(tmp_path / "arch")
    day1, day2 = dt.date(2026, 12, 30), dt.date(2026, 12, 31)
    one = spark.createDataFrame([(1,), (2,)], "id bigint")
    store.archive_snapshot(one, out, "a", day1)
    store.archive_snapshot(one, out, "a", day2)
    store.archive_snapshot(one.where("id = 1"), out, "a", day2)
    assert store.read_archive_day(spark, out, "a", day1).count() == 2
    assert store.read_archive_day(spark, out, "a", day2).count() == 1


def test_scan_or_empty_only_for_a_missing_table(spark, tmp_path):
    empty = store.scan_or_empty(spark, str(tmp_path), "attribute_values", schemas.ATTRIBUTE_VALUES)
    assert empty.count() == 0 and empty.columns == ["product_id", "attribute_id", "value"]
    bad = tmp_path / "attribute_values.parquet"
    bad.write_text("not parquet")
    try:
        store.scan_or_empty(spark, str(tmp_path), "attribute_values", schemas.ATTRIBUTE_VALUES).count()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_pagination_stops_before_first_unusable_page(spark):
    parsed = spark.createDataFrame(
        [(1, "a", n, f"u?p={n}", True, [("x", "u", ["1"], "r")] if n not in (3, 6) else []) for n in range(1, 9)]
        + [(2, "b", n, f"v?page={n}", n != 1, [("y", "v", ["2"], "s")] if n != 1 else []) for n in range(1, 4)],
        X.LISTING_PAGE)
    kept = rows_of(X.cut_pagination(parsed).select("seed_id", "page_no"))
    assert kept == [(1, 1), (1, 2)]


def test_first_seen_url_keeps_the_smallest_position(spark):
    cards = spark.createDataFrame([
        (2, 1, 0, "a", "late", "https://x/1", "1", "r"),
        (1, 3, 4, "a", "first", "https://x/1", "2", "r"),
        (1, 3, 5, "b", "other shop", "https://x/1", "3", "r"),
    ], "seed_id bigint, page_no int, item_no int, shop string, name string, url string, price string, ref string")
    got = rows_of(X.first_seen_url(cards).select("shop", "name"))
    assert got == [("a", "first"), ("b", "other shop")]


def test_competitor_refresh_rerun_adds_no_product(spark, tmp_path):
    root = data_dir("sf0.01")
    first = shops.run_competitor_refresh(spark, root, str(tmp_path / "run1"))
    second_root = str(tmp_path / "second")
    store.write_table(first["catalog"], second_root, "catalog")
    for name in ("attributes", "attribute_values"):
        store.write_table(first[name], second_root, name)
    for name in ("seeds", "page_snapshots"):
        store.write_table(store.scan_table(spark, root, name), second_root, name)
    second = shops.run_competitor_refresh(spark, second_root, str(tmp_path / "run2"))
    assert second["catalog"].count() == first["catalog"].count()
    ids = first["catalog"].select("id")
    assert ids.count() == ids.distinct().count()
    # every new value row points to a product and an attribute
    values = first["attribute_values"]
    assert values.join(first["catalog"], values["product_id"] == first["catalog"]["id"], "left_anti") \
        .join(store.scan_table(spark, root, "attribute_values"), ["product_id", "attribute_id"], "left_anti") \
        .count() == 0


def test_competitor_job_replaces_its_own_input(spark, tmp_path):
    root = data_dir("sf0.001")
    folder = str(tmp_path / "tables")
    for name in ("catalog", "attributes", "attribute_values", "seeds", "page_snapshots"):
        store.write_table(store.scan_table(spark, root, name), folder, name)
    result = shops.run_competitor_refresh(spark, folder, folder)
    # the folder's tables now read as the published version
    assert rows_of(store.scan_table(spark, folder, "catalog")) == rows_of(result["catalog"])
    assert store.scan_table(spark, folder, "attributes").count() == result["attributes"].count()
    # a rerun over its own output adds no product
    again = shops.run_competitor_refresh(spark, folder, folder)
    assert again["catalog"].count() == result["catalog"].count()


def test_scan_run_date_default_day_and_missing_day(spark):
    root = data_dir("sf0.001")
    day = store.scan_run_date(spark, root, "page_snapshots")
    newest = store.scan_table(spark, root, "page_snapshots").agg(F.max("captured_at")).first()[0]
    assert day.select("run_date").distinct().first()[0] == newest.date()
    try:
        store.scan_run_date(spark, root, "page_snapshots", dt.date(1999, 1, 1))
        raised = False
    except store.EmptyInputError:
        raised = True
    assert raised
