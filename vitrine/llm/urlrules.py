"""Allow and block rules for page addresses, looked up by hash prefix.

A rule names a host and the beginning of a path. An address is expanded into its
host suffixes and path folders; these meet the rules on a short prefix of their
SHA-256 digest. The full digest then settles whether a rule applies, and the
longest rule that does decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX = 8  # hexadecimal digits of a digest that the join compares


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def labels_in(host: str) -> Column:
    return F.size(F.split(host, r"\."))


def folders_in(path: str) -> Column:
    return F.size(F.split(path, "/")) - 1


def folder(path: str, depth: int) -> Column:
    """The beginning of a path up to and with its ``depth``-th slash."""
    return F.concat(F.substring_index(path, "/", depth), F.lit("/")) if depth else F.lit("")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge the ``url`` of every page by ``rules (verdict, host, path)``.

    A rule applies to its host and all subdomains if the address's path begins with
    the rule's. The longest one (host and path together, then the longer host) wins;
    of equal rules the greatest verdict as text does, so ``block`` beats ``allow``.
    Returns the columns of ``pages`` with ``host``, ``path``, ``rule`` (null if
    none applies) and ``verdict`` (then ``otherwise``), which replace columns of
    those names. Addresses that are null or have no ``://`` have an empty host and
    path, and no rule applies to them. A null path of a rule is empty; rules without
    a host are ignored. Repeated pages are judged alike and all stay.
    """
    rules = rules.where("host <> ''").select(
        F.col("verdict").alias("rule_verdict"), F.lower("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"))
    depth = folders_in("rule_path")
    shapes = rules.agg(F.sort_array(F.collect_set(labels_in("rule_host"))).alias("labels"),
                       F.sort_array(F.collect_set(depth)).alias("folders")).first()
    listed = rules.withColumn("key", F.concat("rule_host", F.regexp_extract("rule_path", "(?s)^(.*/)?", 0)))
    listed = listed.select("rule_verdict", "rule_host", "rule_path", F.sha2("key", 256).alias("rule_digest"),
                           F.substring(F.sha2("key", 256), 1, PREFIX).alias("prefix"))

    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    pages = pages.select(F.struct(*kept).alias("page"),
                         host_of("url").alias("host"), path_of("url").alias("path"))
    # an address is looked up once, however many pages have it
    addresses = pages.where("host <> ''").select("host", "path").distinct()
    suffixes = F.array(*[F.when(labels_in("host") >= n, F.substring_index("host", ".", -n)) for n in shapes["labels"]]).cast("array<string>")
    folders = F.array(*[F.when(folders_in("path") >= n, folder("path", n)) for n in shapes["folders"]]).cast("array<string>")
    expressions = (addresses.select("host", "path", F.explode(F.array_compact(suffixes)).alias("suffix"))
                   .select("host", "path", "suffix", F.explode(F.array_compact(folders)).alias("folder"))
                   .select("host", "path", F.sha2(F.concat("suffix", "folder"), 256).alias("digest"))
                   .withColumn("prefix", F.substring("digest", 1, PREFIX)))
    length = F.length("rule_host") + F.length("rule_path")
    found = (expressions.join(listed, "prefix").where("digest = rule_digest and startswith(path, rule_path)")
             .groupBy("host", "path").agg(F.max(F.struct(
                 length.alias("length"), F.length("rule_host").alias("host_length"), "rule_verdict",
                 F.concat("rule_host", "rule_path").alias("rule"))).alias("best"))
             .select(F.concat("host", "path").alias("address"), "best.rule", F.col("best.rule_verdict").alias("verdict")))
    # pages without a host get an address of their own, so that they do not meet in one task
    address = F.when(F.col("host") == "", F.concat(F.lit("?"), F.xxhash64("page").cast("string"))).otherwise(F.concat("host", "path"))
    judged = pages.withColumn("address", address).join(found, "address", "left")
    return judged.select("page.*", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
