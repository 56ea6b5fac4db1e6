"""The learned subcategory beats the first-word rule on held-out catalog rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from vitrine.operators import insights as I
from vitrine.plans import catalog as C
from vitrine.plans.tables import load


def accuracy(df):
    row = df.agg(F.avg((F.col("subcategory_pred") == F.col("subcategory_id")).cast("double")).alias("a")).first()
    return row["a"]


def test_held_out_accuracy_at_least_first_word_rule(spark):
    for scale in ("sf0.01", "odd"):
        labelled = C.labelled_names(load(spark, data_dir(scale), "catalog"))
        train = labelled.where(~F.col("held_out"))
        test = labelled.where(F.col("held_out"))
        model = I.subcategory_model(train)
        learned = accuracy(I.predict_subcategory(model, test.select("text", "first_word", "subcategory_id")))
        rule = accuracy(I.first_word_baseline(train, test))
        assert learned >= rule, (scale, learned, rule)


def test_every_new_offer_gets_a_prediction(spark):
    root = data_dir("sf0.001")
    got = C.learned_subcategory(spark, root)
    from vitrine.plans import supplier
    assert got.where(F.col("subcategory_id").isNull()).count() == 0
    assert got.count() == supplier.new_offers(spark, root).count()
