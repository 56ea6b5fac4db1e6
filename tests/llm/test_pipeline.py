"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpus_pipeline import known_language, not_in_benchmarks, not_toxic, one_of_similar, packed

DOCS = "doc_id long, text string, source string"


def numbered(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


def test_a_copy_with_a_fifth_added_is_a_near_duplicate(spark):
    # 100 of 122 shingles in common are 0.82, 100 of 130 are 0.77
    docs = spark.createDataFrame([(1, numbered(0, 104), "a"), (2, numbered(0, 126), "a"),
                                  (3, numbered(1000, 104), "a"), (4, numbered(1000, 134), "a")], DOCS)
    assert sorted(r.doc_id for r in one_of_similar(spark, docs, "").collect()) == [1, 3, 4]


def test_different_texts_without_an_id_or_under_one_id_all_stay(spark):
    rows = [(None, numbered(0, 50), "a"), (None, numbered(100, 50), "a"), (None, numbered(100, 50), "a"),
            (7, numbered(200, 50), "a"), (7, numbered(300, 50), "a"), (7, numbered(400, 50), "a"),
            (3, numbered(400, 51), "a"), (None, numbered(400, 52), "a"), (8, None, "a"), (9, None, "a")]
    found = one_of_similar(spark, spark.createDataFrame(rows, DOCS), "").collect()
    want = [rows[i] for i in (0, 1, 3, 4, 6, 8, 9)]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_documents_of_no_known_language_go(spark):
    draw = random.Random(1)
    words = {"en": "the cat and the dog are in the house with a friend of the family and they eat",
             "de": "der hund und die katze sind nicht in dem haus mit einem freund und sie essen gern",
             "fr": "le chat et le chien sont dans la maison avec un ami de la famille et ils mangent"}
    rows = [(i, " ".join(draw.choices(text.split(), k=12)), lang) for lang, text in words.items() for i in range(40)]
    new = [(100, words["en"], None), (101, words["fr"], None), (102, "Кошка и собака живут в доме с друзьями", None),
           (103, "12 !", None), (104, None, "en")]
    docs = spark.createDataFrame(rows + new, "doc_id long, text string, lang string")
    found = known_language(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(r.doc_id for r in found.collect() if r.doc_id >= 100) == [100, 101]
    assert found.where("doc_id < 100").count() == len(rows)


def test_without_labels_every_text_with_a_letter_stays(spark):
    docs = spark.createDataFrame([(1, "the cat", None), (2, "Кошка", None), (3, "12 !", None), (4, None, None), (5, "word " * 5000, "en")],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [1, 2, 5]


def test_benchmark_passages_toxic_texts_and_copies_go_but_columns_stay(spark, tmp_path):
    draw = random.Random(3)
    plain, toxic = numbered(0, 60).split(), ["stupid", "awful", "vile", "hate"]  # made-up texts and labels
    texts = [" ".join(draw.choices(plain, k=30) + draw.choices(toxic, k=12 * (i % 3 == 0))) for i in range(150)]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, numbered(500, 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, t, 0.5, "x", i, -i, "und") for i, t in enumerate(texts)]
    rows += [(200, "w1 " + numbered(499, 12), 0.5, "x", 1, 2, None), (201, "w1 " + numbered(500, 9), 0.5, "x", 1, 2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, x string, y long, predicted long, `prix.ht` string")
    by_id = {r[0]: r for r in rows}

    kept = not_toxic(spark, docs, str(tmp_path))
    found = {r.doc_id: tuple(r) for r in kept.collect()}
    assert kept.columns == docs.columns and found.items() <= by_id.items()
    assert not any(i % 3 == 0 for i in found if i < 150) and len(found) >= 95
    kept = not_in_benchmarks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id: tuple(r) for r in kept.collect()} == {i: r for i, r in by_id.items() if i != 200}
    copied = docs.union(docs.where("doc_id < 5").withColumn("doc_id", F.col("doc_id") + 1000))
    kept = one_of_similar(spark, copied, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id: tuple(r) for r in kept.collect()} == by_id

    pieces = packed(spark, docs, str(tmp_path)).groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n")).collect()
    assert len(pieces) == len(rows) and all(p.n == p.doc_tokens for p in pieces)
