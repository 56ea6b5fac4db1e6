"""The operators applied to a folder of stored tables: ``documents``, ``pages``, ``benchmark`` and so on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontaminate import mark_contamination
from vitrine.llm.encoding import read_definition
from vitrine.llm.htmltext import extract_main_text
from vitrine.llm.language import identify_languages, train_languages
from vitrine.llm.negatives import mine_hard_negatives
from vitrine.llm.packing import pack_sequences
from vitrine.llm.resampling import draw_like_target
from vitrine.llm.setjoin import link_similar_texts
from vitrine.llm.tokencounts import count_tokens, read_pieces
from vitrine.llm.tokenfiles import read_token_files, write_token_files
from vitrine.llm.toxicity import score_toxicity, train_toxicity
from vitrine.llm.urlrules import judge_urls
from vitrine.llm.vectors import link_near_vectors
from vitrine.session import fresh_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files to the work folder, then read every document back from them."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(table(spark, root, "documents"), folder, read_definition(), end_id=2)
    return read_token_files(spark, folder)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 ids along the similarity curve."""
    return pack_sequences(table(spark, root, "documents"), read_definition(), end_id=1)


def remainder(column: str, divisor: int) -> Column:
    """The CRC-32 of a column's text modulo ``divisor``, which splits rows for training and testing; null reads as empty."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from training."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", remainder("doc_id", 4) == 2)
    found = identify_languages(docs, train_languages(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; a third of the documents is held out from training."""
    docs = table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", remainder("doc_id", 3) == 1)
    labels = table(spark, root, "labels").where(remainder("doc_id", 3) != 1)
    return score_toxicity(docs, train_toxicity(docs, labels)).select("doc_id", "held_out", "score", "predicted")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_main_text(table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The near duplicates among all stored embeddings, whatever their labels."""
    return link_near_vectors(table(spark, root, "embeddings"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Ten-word passages of benchmark items in every document."""
    found = mark_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.drop("x", "y")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their four-word shingles."""
    return link_similar_texts(table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The number of unigram tokens in every document."""
    return count_tokens(table(spark, root, "documents").select("doc_id", "text"), read_pieces()).select("doc_id", "n_tokens")


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with every seventh label moved on by one to stand for label noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(table(spark, root, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)


HARD_NEGATIVES_SQL = """
WITH v AS (SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
        list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS e FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
s AS (SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS same, list_inner_product(a.e, b.e)::BIGINT AS score
    FROM v a JOIN v b ON a.vec_id % 100 = 0 AND a.vec_id <> b.vec_id),
p AS (SELECT * FROM s WHERE same QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, p.vec_id AS positive_id, (row_number() OVER w)::INTEGER AS rank, s.vec_id AS negative_id,
    p.score AS positive_score, s.score AS negative_score
FROM p JOIN s USING (anchor_id) WHERE NOT s.same AND 100 * s.score BETWEEN 80 * p.score AND 100 * p.score
WINDOW w AS (PARTITION BY anchor_id, p.vec_id ORDER BY s.score DESC, s.vec_id)
QUALIFY row_number() OVER w <= 5
"""


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents of at least 20 words, drawn by their resemblance to the benchmark texts."""
    drawn = draw_like_target(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


URL_RULES = """VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')"""


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every stored page's address judged by ``URL_RULES``."""
    rules = spark.sql(f"SELECT * FROM {URL_RULES} AS rules(verdict, host, path)")
    return judge_urls(table(spark, root, "pages").select("page_id", "url"), rules).drop("url")


JUDGED_URLS_SQL = fr"""
WITH u AS (SELECT page_id, coalesce(translate(regexp_extract(url, '://([^/?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
    coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path FROM pages),
a AS (SELECT DISTINCT host, path FROM u),
r AS (SELECT a.*, r.host || r.path AS rule, r.verdict
    FROM a JOIN ({URL_RULES}) r(verdict, host, path) ON (a.host = r.host OR ends_with(a.host, '.' || r.host)) AND starts_with(a.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY a.host, a.path ORDER BY length(r.host || r.path) DESC) = 1)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM u LEFT JOIN r USING (host, path)
"""
