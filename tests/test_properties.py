"""Properties: parsers never go negative, keys are idempotent, reruns add nothing."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from vitrine import functions as V
from vitrine.plans import supplier
from vitrine.plans.tables import load

TEXT = st.text(alphabet=st.sampled_from(list("0123456789 ,.'-+DTNaé٫٣ []_")), max_size=14)


def column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_integer_prices_never_negative_and_keys_idempotent(spark, values):
    df = column(spark, values)
    row = df.agg(
        F.min(V.integer_price(F.col("v"))).alias("low"),
        F.count_if(V.clean_reference(V.clean_reference(F.col("v"))) != V.clean_reference(F.col("v"))).alias("ref"),
        F.count_if(V.header_key(F.col("v")).rlike("[^a-z0-9]")).alias("key"),
        F.count_if(V.slug(V.slug(F.col("v"))) != V.slug(F.col("v"))).alias("slug"),
    ).first()
    assert row["low"] is None or row["low"] >= 0
    assert (row["ref"], row["key"], row["slug"]) == (0, 0, 0)


def test_supplier_sync_rerun_adds_no_row(spark, tmp_path):
    root = data_dir("sf0.01")
    lines = load(spark, root, "price_lines")
    first = supplier.run_supplier_sync(spark, load(spark, root, "catalog"), lines, str(tmp_path / "one"))
    master = first["master"]
    second = supplier.sync_catalog(master, lines)["master"]
    assert second.count() == master.count()
    ids = second.select("id")
    assert ids.count() == ids.distinct().count()
