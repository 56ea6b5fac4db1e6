"""Supplier price lists from mail: messages to staged offer lines.

Raw messages are parsed once each in Python workers (headers, first HTML
part, table rows); everything after that is Spark expressions over small
rows: header detection, layouts by table width, removal of empty columns,
splitting of side-by-side lists and the offer projection. Tables whose
layout cannot be read are returned as rejects with a reason instead of
stopping the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import header_key, normalize_stock, strip_ws, supplier_price
from vitrine.operators.mail import read_headers, read_html_body, read_tables
from vitrine.operators.rowmap import map_rows

# Supplier mail searches: sender and subject terms, matched as
# case-insensitive substrings.
SENDER_TERMS = ("supplier-one.example.com", "distrib-two.example.net")
SUBJECT_TERMS = ("tarif", "norvik")

# Header words that mark a table's first row as a header, in normalised
# form: SKU, family, description, price and stock labels.
HEADER_WORDS = (
    "ref reference code sku codearticle refprod refproduit productcode productref referenceproduit "
    "famille categorie category family productfamily categorieproduit familleproduit fam cat groupe "
    "nom nomproduit nomprod "
    "description designation designationproduit libelle descr desc titre productname "
    "prix prixht prixhtva prixunitaire prixunitaireht prixunitairehtva puht price unitprice "
    "disponibilite stock availability availabilitystatus etat etatstock status stockstatus"
).split()

# Field names of a price list by table width.
LAYOUTS = {
    2: ("ref", "price"),
    3: ("ref", "family", "price"),
    4: ("ref", "family", "description", "price"),
    5: ("ref", "family", "description", "price", "stock"),
}
SPLIT_WIDTH = 6
SPLIT_FIELDS = ("ref", "family", "price")

OFFER_COLUMNS = ["message_id", "sent_at", "table_no", "side", "row_no", "ref", "family",
                 "description", "cost", "supplier_stock"]
OFFER_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("table_no", T.IntegerType()),
    T.StructField("side", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("ref", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("cost", T.StringType()),
    T.StructField("supplier_stock", T.StringType()),
])
ROW_COLUMNS = ["message_id", "sent_at", "table_no", "side", "row_no", "ref", "family",
               "description", "price", "stock"]

HEADERS = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])
BODY = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])
TABLE_ROW = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("table_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def _headers(row: dict) -> list[dict]:
    return [read_headers(row["raw"])]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per stored Message-ID (stored copies are identical).

    The deduplication aggregates partially in every task, so a message
    stored many times is parsed once instead of once per copy.
    """
    return messages.dropDuplicates(["message_id"])


def scan_messages(messages: DataFrame) -> DataFrame:
    """Headers decoded from the raw messages alone, one row per Message-ID header."""
    return map_rows(messages.select("raw"), _headers, ["raw"], HEADERS).dropDuplicates(["message_id"])


def filter_messages(messages: DataFrame, senders=SENDER_TERMS, subjects=SUBJECT_TERMS) -> DataFrame:
    """Messages whose sender or subject contains a search term, ignoring case.

    All columns are kept (including ``raw``); repeated copies of a message
    remain until ``distinct_messages``.
    """
    cond = F.lit(False)
    for term in senders:
        cond = cond | F.coalesce(F.lower(F.col("sender")).contains(term.lower()), F.lit(False))
    for term in subjects:
        cond = cond | F.coalesce(F.lower(F.col("subject")).contains(term.lower()), F.lit(False))
    return messages.where(cond)


def _body(row: dict) -> list[dict]:
    html = read_html_body(row["raw"])
    if html is None:
        return []
    return [{"message_id": row["message_id"], "sent_at": row["sent_at"], "html": html}]


def extract_html_body(messages: DataFrame) -> DataFrame:
    """The first HTML part of each message, decoded; messages without one give nothing."""
    return map_rows(distinct_messages(messages), _body, ["message_id", "sent_at", "raw"], BODY)


def _tables(row: dict) -> list[dict]:
    about = {"message_id": row["message_id"], "sent_at": row["sent_at"]}
    return [about | table_row for table_row in read_tables(read_html_body(row["raw"]))]


def extract_html_tables(messages: DataFrame, clean: bool = True, keep_spaces: bool = False) -> DataFrame:
    """Every data row of every table in the first HTML part of each message.

    Copies of a message are dropped first, and the body never leaves the
    Python worker: one pass reads the message and emits only table rows.
    With ``clean`` the cells also get ``clean_cells``.
    """
    rows = map_rows(distinct_messages(messages), _tables, ["message_id", "sent_at", "raw"], TABLE_ROW)
    return clean_cells(rows, keep_spaces) if clean else rows


def clean_cells(rows: DataFrame, keep_spaces: bool = False) -> DataFrame:
    """Every Unicode separator removed and the ends stripped, for each non-null cell.

    With ``keep_spaces`` words stay apart: each run of white space becomes one space.
    The table reader has already put the cells in compatibility normal form.
    """
    space, kept = (r"[\p{Z}\s]+", " ") if keep_spaces else (r"\p{Z}", "")
    return rows.withColumn("cells", F.transform("cells", lambda c: strip_ws(F.regexp_replace(c, space, kept))))


def drop_header_row(rows: DataFrame, words=HEADER_WORDS) -> DataFrame:
    """Drop each table's first data row when any cell's key is a header word."""
    lit_words = F.array(*[F.lit(w) for w in words])
    keys = F.transform(F.col("cells"), lambda c: header_key(c))
    is_header = (F.col("row_no") == 0) & F.coalesce(F.arrays_overlap(keys, lit_words), F.lit(False))
    return rows.where(~is_header)


def with_width(rows: DataFrame) -> DataFrame:
    """Adds ``width``, the cell count of the row (equal for all rows of a table)."""
    return rows.withColumn("width", F.size("cells"))


def map_columns_by_width(rows: DataFrame) -> DataFrame:
    """Rows of tables 2 to 5 cells wide, cells named by position."""
    r = with_width(rows).where(F.col("width").between(2, 5))
    fields = {}
    for name in ("ref", "family", "description", "price", "stock"):
        expr = F.lit(None).cast("string")
        for width, names in LAYOUTS.items():
            if name in names:
                expr = F.when(F.col("width") == width, F.get(F.col("cells"), names.index(name))).otherwise(expr)
        fields[name] = expr
    return r.select("message_id", "sent_at", "table_no", "row_no", F.lit(0).alias("side"),
                    *[e.alias(n) for n, e in fields.items()])


def drop_empty_columns(rows: DataFrame) -> DataFrame:
    """In tables wider than five cells, drop the positions null in every row.

    Which positions hold a value is one small aggregate per table (partial
    in every task); the kept positions are joined back to the rows.
    """
    wide = with_width(rows).where(F.col("width") > 5)
    kept = (
        wide.select("message_id", "table_no", F.posexplode("cells").alias("pos", "cell"))
        .groupBy("message_id", "table_no", "pos")
        .agg(F.max(F.col("cell").isNotNull()).alias("filled"))
        .where(F.col("filled"))
        .groupBy("message_id", "table_no")
        .agg(F.array_sort(F.collect_list("pos")).alias("_kept"))
    )
    out = wide.join(kept, ["message_id", "table_no"], "left").withColumn(
        "_kept", F.coalesce(F.col("_kept"), F.array().cast("array<int>")))
    cells = F.filter(F.col("cells"), lambda c, i: F.array_contains(F.col("_kept"), i))
    return out.select(
        "message_id", "sent_at", "table_no", "row_no", cells.alias("cells"),
        F.col("width").alias("width_before"),
    ).withColumn("width", F.size("cells"))


def split_wide_table(narrowed: DataFrame) -> DataFrame:
    """Tables exactly six cells wide after narrowing, as two three-column lists."""
    r = narrowed.where(F.col("width") == SPLIT_WIDTH)
    sides = F.array(*[
        F.struct(F.lit(side).alias("side"),
                 *[F.get(F.col("cells"), side * 3 + i).alias(n) for i, n in enumerate(SPLIT_FIELDS)])
        for side in (0, 1)
    ])
    return r.select("message_id", "sent_at", "table_no", "row_no", F.explode(sides).alias("s")).select(
        "message_id", "sent_at", "table_no", "s.side", "row_no", "s.ref", "s.family", "s.price")


def quarantine_tables(narrowed: DataFrame) -> DataFrame:
    """Wide tables whose narrowed width is not six: their layout cannot be read."""
    return (
        narrowed.where(F.col("width") != SPLIT_WIDTH)
        .groupBy("message_id", "table_no")
        .agg(F.max("width_before").alias("width"), F.max("width").alias("width_after"))
        .withColumn("reason", F.lit("layout"))
    )


def union_offer_tables(mapped: DataFrame, split: DataFrame) -> DataFrame:
    """Rows of every readable layout, matched by column name; missing columns are null."""
    return mapped.unionByName(split, allowMissingColumns=True).select(*ROW_COLUMNS)


def project_offers(rows: DataFrame) -> DataFrame:
    """Offer lines: rows with a SKU, cost in '<n>,000' form, stock normalised."""
    return rows.where(F.col("ref").isNotNull() & (F.col("ref") != "")).select(
        "message_id", "sent_at", "table_no", "side", "row_no", "ref", "family", "description",
        supplier_price(F.col("price")).alias("cost"),
        normalize_stock(F.col("stock")).alias("supplier_stock"),
    )


def preview_offers(offers: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` offers in offer order (a top-n: each task keeps only its first ``n``)."""
    order = [F.col("sent_at").asc_nulls_first(), "message_id", "table_no", "side", "row_no"]
    return offers.orderBy(*order).limit(n)


def offers_from_rows(rows: DataFrame) -> dict:
    """All layout steps from extracted table rows: offers, rejects and the readable row count."""
    headed = drop_header_row(rows)
    narrowed = drop_empty_columns(headed)
    union = union_offer_tables(map_columns_by_width(headed), split_wide_table(narrowed))
    return {"rows": union, "offers": project_offers(union), "rejects": quarantine_tables(narrowed)}
