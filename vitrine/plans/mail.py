"""Supplier mail jobs: messages to staged offers, and the sync of those offers.

Each public function takes ``(spark, root)`` where ``root`` is a folder of
stored tables. ``*_SQL`` constants state answers that need no MIME or HTML
parsing in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import pricelists as L
from vitrine.operators import reconcile as R
from vitrine.plans import supplier
from vitrine.plans.tables import load
from vitrine.session import checkpoint, fresh_dir
from vitrine.sources import tables as store


def _messages(spark, root):
    return load(spark, root, "messages")


def scan_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message rows decoded from the raw e-mails' headers."""
    return L.scan_messages(_messages(spark, root)).select("message_id", "sender", "subject", "sent_at")


SCAN_MESSAGES_SQL = "SELECT DISTINCT message_id, sender, subject, sent_at FROM messages"


def filter_messages(spark: SparkSession, root: str) -> DataFrame:
    """Supplier price-list mail selected by sender and subject terms."""
    return (
        L.filter_messages(_messages(spark, root))
        .select("message_id", "sent_at", "sender", "subject")
        .dropDuplicates(["message_id"])
    )


def _terms_sql(column: str, terms) -> str:
    return " OR ".join(f"coalesce(contains(lower({column}), '{t.lower()}'), false)" for t in terms)


_FILTER_WHERE = f"({_terms_sql('sender', L.SENDER_TERMS)} OR {_terms_sql('subject', L.SUBJECT_TERMS)})"
FILTER_MESSAGES_SQL = f"SELECT DISTINCT message_id, sent_at, sender, subject FROM messages WHERE {_FILTER_WHERE}"


def extract_html_body(spark: SparkSession, root: str) -> DataFrame:
    """The first HTML part of every message that has one."""
    return L.extract_html_body(_messages(spark, root))


def _rows(spark, root, clean=True) -> DataFrame:
    # extracted once; the layout steps read the rows in several branches
    return checkpoint(L.extract_html_tables(L.filter_messages(_messages(spark, root)), clean=clean))


def extract_html_tables(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of every table of the selected supplier mail, cells cleaned."""
    return _rows(spark, root)


def clean_cells(spark: SparkSession, root: str) -> DataFrame:
    """Table rows with each cell normalised, spaces removed and trimmed."""
    raw = _rows(spark, root, clean=False).select("message_id", "table_no", "row_no", "cells")
    return L.clean_cells(raw)


def drop_header_row(spark: SparkSession, root: str) -> DataFrame:
    """Table rows without each table's header row."""
    return L.drop_header_row(_rows(spark, root))


def map_columns_by_width(spark: SparkSession, root: str) -> DataFrame:
    """Rows of 2- to 5-column tables with named fields."""
    return L.map_columns_by_width(L.drop_header_row(_rows(spark, root)))


def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    """Rows of wide tables without their all-null columns."""
    return L.drop_empty_columns(L.drop_header_row(_rows(spark, root))).select(
        "message_id", "table_no", "row_no", "cells", "width")


def split_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """Side-by-side price lists split into one list."""
    return L.split_wide_table(L.drop_empty_columns(L.drop_header_row(_rows(spark, root))))


def quarantine_tables(spark: SparkSession, root: str) -> DataFrame:
    """Wide tables whose layout cannot be read, with the reason."""
    return L.quarantine_tables(L.drop_empty_columns(L.drop_header_row(_rows(spark, root))))


def union_offer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every readable layout in one table."""
    return L.offers_from_rows(_rows(spark, root))["rows"]


def project_offers(spark: SparkSession, root: str) -> DataFrame:
    """Offer lines of the readable rows."""
    return L.offers_from_rows(_rows(spark, root))["offers"]


class NoInputError(RuntimeError):
    """A supplier job found no matching mail or no readable table."""


def run_supplier_offers(spark: SparkSession, messages: DataFrame, out_root: str, keep_spaces: bool = False) -> dict:
    """The whole extraction job, with its outputs saved under ``out_root``.

    ``keep_spaces`` leaves the words of a cell apart, so that a family reads as in product names.

    Fails, writing nothing, when no message matches or no table has a
    readable layout. Writes and returns the staged offers, the rejected
    tables and the counts of extracted lines.
    """
    selected = L.filter_messages(messages)
    if selected.isEmpty():
        raise NoInputError("no supplier message matches the search terms")
    rows = checkpoint(L.extract_html_tables(selected, keep_spaces=keep_spaces))
    result = L.offers_from_rows(rows)
    if result["rows"].isEmpty():
        raise NoInputError("no table of the selected mail has a readable layout")
    offers_path = store.write_table(result["offers"], out_root, "staged_offers")
    rejects_path = store.write_table(result["rejects"], out_root, "quarantined_tables")
    offers = spark.read.parquet(offers_path)
    counts_path = store.write_table(offers.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("message_id").alias("messages"),
    ), out_root, "staged_offer_counts")
    return {"offers": offers, "rejects": spark.read.parquet(rejects_path), "counts": spark.read.parquet(counts_path)}


def supplier_offers(spark: SparkSession, root: str) -> DataFrame:
    """Staged offer lines extracted from the stored supplier mail."""
    return run_supplier_offers(spark, _messages(spark, root), fresh_dir(spark, "supplier-offers"))["offers"]


def preview_offers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first offers in offer order, for a quick look."""
    return L.preview_offers(supplier_offers(spark, root), n)


def supplier_mail_sync(spark: SparkSession, root: str) -> DataFrame:
    """The exported catalog after syncing the offers extracted from mail."""
    out = fresh_dir(spark, "supplier-mail-sync")
    store.require_columns(store.read_current(spark, root, "catalog"), ["name"], "catalog")
    offers = run_supplier_offers(spark, _messages(spark, root), out)["offers"]
    result = supplier.run_supplier_sync(spark, load(spark, root, "catalog"), offers, out)
    return result["exported"]


def new_mail_products(spark: SparkSession, root: str) -> DataFrame:
    """Products in supplier mail whose SKU the catalog lacks, with the subcategory that their family suggests."""
    catalog = load(spark, root, "catalog")
    offers = run_supplier_offers(spark, _messages(spark, root), fresh_dir(spark, "mail-products"), keep_spaces=True)["offers"]
    new = checkpoint(R.select_new_offers(R.dedupe_offers(offers), catalog))
    categories = R.infer_category(new, catalog).withColumnRenamed("family", "_family")
    return new.join(categories, new["family"].eqNullSafe(F.col("_family"))).select("ref", "family", "cost", "supplier_stock", "subcategory_id")


def require_input(spark: SparkSession, root: str) -> DataFrame:
    """The three input checks of the supplier jobs and whether each passes."""
    messages = _messages(spark, root)
    selected = L.filter_messages(messages)
    has_messages = not selected.isEmpty()
    has_tables = has_messages and not L.offers_from_rows(L.extract_html_tables(selected))["rows"].isEmpty()
    # the stored columns, before any missing column is filled in
    has_name = "name" in store.read_current(spark, root, "catalog").columns
    return spark.createDataFrame(
        [("messages", has_messages), ("tables", has_tables), ("name_column", has_name)],
        "check string, passed boolean",
    )

