"""Schema completion, projections and row filters over catalog-shaped tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine import schemas
from vitrine.functions import is_blank, strip_ws
from vitrine.functions.margins import above_threshold
from vitrine.sources.tables import require_columns

PRICE_COLUMNS = ("cost", "price_a", "list_price_a", "price_b", "list_price_b")


def ensure_columns(catalog: DataFrame, shops=schemas.SHOPS, fields=schemas.SHOP_FIELDS) -> DataFrame:
    """Add each absent shop column as a null string.

    An added ``stock_X`` goes right after ``price_X``; other added columns
    go at the end. Present columns keep their values and order, and extra
    columns pass through.
    """
    order = list(catalog.columns)
    added = []
    for shop in shops:
        for field in fields:
            name = f"{field}_{shop}"
            if name in order or name in added:
                continue
            price = f"price_{shop}"
            if field == "stock" and price in order:
                order.insert(order.index(price) + 1, name)
            else:
                order.append(name)
            added.append(name)
    cols = [F.lit(None).cast("string").alias(c) if c in added else F.col(f"`{c}`") for c in order]
    return catalog.select(*cols)


def trim_strings(df: DataFrame) -> DataFrame:
    """Every string column stripped of Unicode white space; names trimmed too."""
    cols = []
    for field in df.schema.fields:
        name = field.name
        new_name = name.strip()
        if isinstance(field.dataType, T.StringType):
            cols.append(strip_ws(F.col(f"`{name}`")).alias(new_name))
        else:
            cols.append(F.col(f"`{name}`").alias(new_name))
    return df.select(*cols)


def first_non_empty(cols, default=None):
    """First of ``cols`` that is neither null nor exactly ''; '0' and ' ' count."""
    picks = [F.nullif(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols]
    if default is not None:
        picks.append(F.lit(default))
    return F.coalesce(*picks)


def drop_priceless_rows(df: DataFrame, price_cols=PRICE_COLUMNS) -> DataFrame:
    """Keep rows with at least one non-blank price; zero counts as a price."""
    present = [c for c in price_cols if c in df.columns]
    keep = F.lit(False)
    for c in present:
        keep = keep | ~is_blank(F.col(c))
    return df.where(keep)


def append_rows(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Bag union by column name, no deduplication; a column one side lacks is null."""
    return table.unionByName(new_rows, allowMissingColumns=True)


def drop_columns(df: DataFrame, cols) -> DataFrame:
    """Drop the listed columns that exist."""
    return df.drop(*[c for c in cols if c in df.columns])


def move_columns_after(df: DataFrame, anchor: str, cols) -> DataFrame:
    """Place ``cols`` (those present) right after ``anchor``; without that column nothing moves."""
    if anchor not in df.columns:
        return df
    moving = [c for c in cols if c in df.columns and c != anchor]
    rest = [c for c in df.columns if c not in moving]
    at = rest.index(anchor) + 1
    return df.select(*[F.col(f"`{c}`") for c in rest[:at] + moving + rest[at:]])


def export_order(catalog: DataFrame) -> DataFrame:
    """The column order that readers of the exported catalog expect: official SKU after id, cost and stock after name."""
    require_columns(catalog, ["name"], "catalog")
    return move_columns_after(move_columns_after(catalog, "id", ["official_ref"]), "name", ["cost", "supplier_stock"])


def drop_high_margins(df: DataFrame, margin_cols=("margin_a", "margin_b"), threshold: float = 35.0) -> DataFrame:
    """Drop rows where any margin is strictly above ``threshold``; nulls never drop."""
    return df.where(~above_threshold(list(margin_cols), threshold))


def stamp_run_date(df: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Add ``run_date`` and its ``dd-MM-yyyy`` label; the clock is never read."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    d = F.lit(run_date).cast("date")
    return df.withColumn("run_date", d).withColumn("run_label", F.date_format(d, "dd-MM-yyyy"))


def conform_catalog(df: DataFrame) -> DataFrame:
    """The catalog columns in catalog order (absent ones null), then all others as they are."""
    cols = []
    for field in schemas.CATALOG.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *[F.col(f"`{c}`") for c in df.columns if c not in schemas.CATALOG_COLUMNS])
