"""Offer statistics and a learned subcategory for new supplier products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import reference_key
from vitrine.sources.tables import utc_date


def monthly_refs(lines: DataFrame) -> DataFrame:
    """Per UTC month of ``sent_at``: line count and distinct cleaned SKUs.

    Lines are first counted per month and SKU, partially in every task, so a
    SKU that fills a third of the lines crosses the shuffle once per task.
    """
    month = F.trunc(utc_date("sent_at"), "month").alias("month")
    refs = lines.groupBy(month, reference_key(F.col("ref")).alias("ref")).agg(F.count(F.lit(1)).alias("lines"))
    return refs.groupBy("month").agg(F.sum("lines").alias("lines"), F.count("ref").alias("distinct_refs"))


def name_text(c) -> F.Column:
    """Text a product is classified by: lower-cased, all white space removed.

    Supplier families and descriptions arrive with their spaces removed
    ('PCPortable'), so names are read the same way and compared through
    character n-grams.
    """
    return F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), r"\s+", "")


def first_word(c) -> F.Column:
    """The first white-space separated word of a text, lower-cased ('' for null)."""
    return F.get(F.split(F.trim(F.lower(F.coalesce(c, F.lit("")))), r"\s+"), 0)


def _word_votes(train: DataFrame) -> DataFrame:
    """Per first word: its most frequent subcategory, ties to the smaller id."""
    votes = train.groupBy("first_word", "subcategory_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        votes.groupBy("first_word")
        .agg(F.max(F.struct("_n", (-F.col("subcategory_id")).alias("_neg"))).alias("b"))
        .select("first_word", (-F.col("b._neg")).alias("_word_pred"))
    )


def subcategory_model(train: DataFrame, n: int = 3, features: int = 1 << 15, smoothing: float = 0.1) -> dict:
    """Fit the subcategory model on ``text``, ``first_word`` and ``subcategory_id``.

    Two parts: the most frequent subcategory of each known first word,
    and, for texts whose first word is unknown (supplier families arrive
    with spaces removed), a multinomial naive Bayes over hashed character
    n-grams of the space-free text. The model holds one weight per class
    and hashed feature (2^15 features by default), so its size is bounded
    by the number of subcategories, not by the data.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer

    labelled = train.withColumn("_label_text", F.col("subcategory_id").cast("string"))
    labels = StringIndexer(inputCol="_label_text", outputCol="_label", handleInvalid="keep").fit(labelled)
    chars = RegexTokenizer(inputCol="text", outputCol="_chars", pattern="", gaps=True, toLowercase=False,
                           minTokenLength=1)
    grams = NGram(n=n, inputCol="_chars", outputCol="_grams")
    tf = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=features)
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                    smoothing=smoothing, modelType="multinomial")
    back = IndexToString(inputCol="_pred", outputCol="_pred_text", labels=labels.labels)
    pipeline = Pipeline(stages=[labels, chars, grams, tf, nb, back]).fit(labelled)
    return {"ngrams": pipeline, "words": _word_votes(train)}


def predict_subcategory(model: dict, rows: DataFrame) -> DataFrame:
    """Adds ``subcategory_pred`` (BIGINT) from ``first_word`` and ``text``; never null."""
    scored = model["ngrams"].transform(rows.withColumn("_label_text", F.lit(None).cast("string")))
    scored = scored.join(model["words"], "first_word", "left")
    pred = F.coalesce(F.col("_word_pred"), F.col("_pred_text").cast("bigint"))
    return scored.select(*rows.columns, pred.alias("subcategory_pred"))


def first_word_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """The comparison rule: the most frequent training subcategory of the same first word.

    Ties go to the smaller subcategory; unknown first words get the
    overall most frequent subcategory. Adds ``subcategory_pred``.
    """
    overall = train.groupBy("subcategory_id").agg(F.count(F.lit(1)).alias("_n")) \
        .agg(F.max(F.struct("_n", (-F.col("subcategory_id")).alias("_neg"))).alias("b")) \
        .select((-F.col("b._neg")).alias("_overall")).first()["_overall"]
    return (
        test.join(_word_votes(train), "first_word", "left")
        .withColumn("subcategory_pred", F.coalesce(F.col("_word_pred"), F.lit(overall).cast("bigint")))
        .drop("_word_pred")
    )
