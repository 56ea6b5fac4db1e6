"""Declared columns of the stored tables and of the intermediate extracts."""

from __future__ import annotations

from pyspark.sql import types as T

SHOPS = ("a", "b")
SHOP_FIELDS = ("ref", "list_price", "price", "stock", "url")

CATALOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("official_ref", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("cost", T.StringType()),
        T.StructField("supplier_stock", T.StringType()),
        T.StructField("subcategory_id", T.LongType()),
        T.StructField("seed_id", T.LongType()),
    ]
    + [T.StructField(f"{f}_{s}", T.StringType()) for s in SHOPS for f in SHOP_FIELDS]
)
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

ATTRIBUTES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("subcategory_id", T.LongType()),
    ]
)

ATTRIBUTE_VALUES = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("attribute_id", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

SEEDS = T.StructType(
    [
        T.StructField("seed_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("subcategory_id", T.LongType()),
        T.StructField("url", T.StringType()),
    ]
)

PAGE_SNAPSHOTS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("sender", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("raw", T.BinaryType()),
    ]
)

PRICE_LINES = T.StructType(
    [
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
    ]
)

TABLES = {
    "catalog": CATALOG,
    "attributes": ATTRIBUTES,
    "attribute_values": ATTRIBUTE_VALUES,
    "seeds": SEEDS,
    "page_snapshots": PAGE_SNAPSHOTS,
    "messages": MESSAGES,
    "price_lines": PRICE_LINES,
}

# Supplier offer lines as staged from mail (price lines carry the same columns).
OFFERS = PRICE_LINES
OFFER_ORDER = ("sent_at", "message_id", "table_no", "side", "row_no")

SPEC = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

LISTING_ITEM = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("ref", T.StringType()),
    ]
)
