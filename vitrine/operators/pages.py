"""Captured shop pages: current captures, fetch status, product details, refreshes.

Page captures are the largest table, and one listing URL may be polled so
often that it holds a large share of all rows. Every reduction per URL is
therefore an aggregate with a partial step in each task (the newest
capture of a URL is a ``max_by``), so a hot URL sends at most one row per
task across the shuffle. Current pages are parsed only after that
reduction; the price history parses each distinct successful capture of
a catalog URL once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.rowmap import map_rows
from vitrine.session import checkpoint
from vitrine.operators.shops import (
    OUT_OF_STOCK,
    kept_specs,
    page_price,
    page_stock,
    read_prices,
    read_product,
    shop_ref,
)
from vitrine.sources.tables import utc_date

SHOP_COLUMNS = {"a": "url_a", "b": "url_b"}

SPEC_PAIR = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

DETAILS = T.StructType([
    T.StructField("shop", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("fetch_ok", T.BooleanType()),
    T.StructField("price", T.StringType()),
    T.StructField("list_price", T.StringType()),
    T.StructField("stock", T.StringType()),
    T.StructField("ref", T.StringType()),
    T.StructField("specs", T.ArrayType(SPEC_PAIR)),
    T.StructField("store_stock", T.StringType()),
])

# What a page holds, before one candidate of each field is chosen.
CANDIDATES = T.StructType(DETAILS.fields[:4] + [
    T.StructField("prices", T.ArrayType(T.StringType())),
    T.StructField("old_price", T.StringType()),
    T.StructField("stock", T.StringType()),
    T.StructField("ref", T.StringType()),
    T.StructField("pairs", T.ArrayType(SPEC_PAIR)),
    T.StructField("store_stock", T.StringType()),
])

# Host of a URL: after the scheme, before any path, query, fragment or port.
HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def is_http(c: Column) -> Column:
    """An absolute link as the crawler accepts it: starts with 'http', case-sensitive."""
    return F.coalesce(c.startswith("http"), F.lit(False))


def capture_stats(snapshots: DataFrame) -> DataFrame:
    """Per URL: newest ``captured_at``, its status, and the number of distinct capture times.

    Only narrow columns are read, so the page bodies never leave the scan.
    """
    distinct = snapshots.select("url", "captured_at", "status").dropDuplicates(["url", "captured_at"])
    return distinct.groupBy("url").agg(
        F.max("captured_at").alias("captured_at"),
        F.max_by("status", "captured_at").alias("status"),
        F.count(F.lit(1)).alias("captures"),
    )


def current_captures(snapshots: DataFrame) -> DataFrame:
    """The newest capture of every URL with its body, and its number of capture times.

    Rows equal in (url, captured_at) are copies, so the newest row is
    well defined. ``max_by`` aggregates partially in every task.
    """
    newest = snapshots.groupBy("url").agg(
        F.max_by(F.struct("captured_at", "status", "html"), "captured_at").alias("c"))
    counts = capture_stats(snapshots).select("url", "captures")
    return newest.join(counts, "url").select(
        "url", "c.captured_at", "c.status", "c.html", "captures")


def newest_captures(snapshots: DataFrame, urls: DataFrame) -> DataFrame:
    """The current captures of the given URLs (column ``url``); stored copies of one stay.

    The capture to read is chosen from narrow columns. Page bodies meet only that
    choice, so those of other URLs and older captures never leave the scan
    while the choice is small enough to be sent to every task.
    """
    wanted = urls.select("url").where("url is not null").distinct()
    newest = snapshots.select("url", "captured_at").join(wanted, "url", "left_semi").groupBy("url").agg(F.max("captured_at").alias("captured_at"))
    return snapshots.select("url", "captured_at", "status", "html").join(newest, ["url", "captured_at"])


def shop_urls(catalog: DataFrame) -> DataFrame:
    """(id, shop, url) for each non-null shop URL of the catalog."""
    return catalog.select(
        "id",
        F.explode(F.array(*[
            F.struct(F.lit(shop).alias("shop"), F.col(col).alias("url"))
            for shop, col in SHOP_COLUMNS.items()
        ])).alias("u"),
    ).select("id", "u.shop", "u.url").where(F.col("url").isNotNull())


def attach_pages(catalog: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each catalog product URL with whether it was captured and fetched successfully."""
    urls = shop_urls(catalog).where(is_http(F.col("url")))
    stats = capture_stats(snapshots).select("url", "captured_at", "status")
    return urls.join(stats, "url", "left").select(
        "id", "shop", "url",
        F.col("captured_at").isNotNull().alias("captured"),
        F.coalesce(F.col("status") == 200, F.lit(False)).alias("fetch_ok"),
        "captured_at",
    )


def missing_captures(catalog: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Product URLs that were never captured."""
    return attach_pages(catalog, snapshots).where(~F.col("captured")).select("id", "shop", "url")


def url_host(c: Column) -> Column:
    """Lower-cased host of a URL ('' when it has none)."""
    return F.lower(F.regexp_extract(c, HOST_PATTERN, 1))


def crawl_health(snapshots: DataFrame) -> DataFrame:
    """Daily capture outcomes per host over distinct (url, captured_at) captures."""
    caps = snapshots.select("url", "captured_at", "status").dropDuplicates(["url", "captured_at"])
    s = F.col("status")
    return (
        caps.withColumn("host", url_host(F.col("url")))
        .withColumn("day", utc_date("captured_at"))
        .groupBy("host", "day")
        .agg(
            F.count(F.lit(1)).alias("captures"),
            F.count_if(s == 200).alias("ok"),
            F.count_if(s == 404).alias("not_found"),
            F.count_if(s.between(500, 599)).alias("server_error"),
            F.count_if(s.isNull()).alias("network_error"),
            F.count_if(s.isNotNull() & (s != 200) & (s != 404) & ~s.between(500, 599)).alias("other"),
            F.count_distinct("url").alias("urls"),
        )
    )


def _read_candidates(row: dict) -> list[dict]:
    fetched = row["status"] == 200
    found = read_product(row["shop"], row["html"]) if fetched else {"prices": [], "pairs": []}
    return [{"shop": row["shop"], "url": row["url"], "captured_at": row["captured_at"], "fetch_ok": fetched, **found}]


def read_product_pages(targets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Parse the current capture of each (shop, url) target.

    Copies are dropped among the parsed fields. Targets without a capture give no
    row. The result holds every field later steps need (price, stock, SKU,
    specifications), so pages are never parsed twice.
    """
    t = targets.select("shop", "url").where(F.col("url").isNotNull()).distinct()
    return read_pages(newest_captures(snapshots, t).join(t, "url")).dropDuplicates(["shop", "url"])


def read_pages(pages: DataFrame) -> DataFrame:
    """Parse captured product pages given as (shop, url, captured_at, status, html) rows.

    A failed capture (status other than 200) reads as out of stock with no
    price, SKU or specification.
    """
    found = map_rows(pages, _read_candidates, ["shop", "url", "captured_at", "status", "html"], CANDIDATES)
    shop, price = F.col("shop"), page_price(F.col("shop"), F.col("prices"))
    stock = page_stock(shop, F.col("pairs"), F.col("stock"))
    return found.select(
        "shop", "url", "captured_at", "fetch_ok", price.alias("price"),
        F.coalesce(F.nullif("old_price", F.lit("")), price).alias("list_price"),
        F.when(F.col("fetch_ok"), stock).otherwise(F.lit(OUT_OF_STOCK)).alias("stock"),
        shop_ref(shop, F.col("ref")).alias("ref"), kept_specs(F.col("pairs")).alias("specs"), "store_stock")


def catalog_details(catalog: DataFrame, snapshots: DataFrame, shop: str) -> DataFrame:
    """Details of the current captures of the catalog's distinct URLs of one shop."""
    targets = catalog.select(F.lit(shop).alias("shop"), F.col(SHOP_COLUMNS[shop]).alias("url"))
    return read_product_pages(targets, snapshots)


def refresh_shop_prices(catalog: DataFrame, details: DataFrame) -> DataFrame:
    """Refresh price, list price, stock and SKU of both shops from page details.

    Only URLs starting with 'http' that have a capture are applied. Stock
    always takes the page's value ('rupture de stock' after a failed
    capture); prices only a non-empty value; the SKU only fills a null.
    """
    out = catalog
    for shop, url_col in SHOP_COLUMNS.items():
        d = details.where(F.col("shop") == shop).select(
            F.col("url").alias("_u"), F.col("price").alias("_p"), F.col("list_price").alias("_lp"),
            F.col("stock").alias("_s"), F.col("ref").alias("_r"), F.lit(True).alias("_hit"))
        joined = out.join(d, is_http(F.col(url_col)) & (F.col(url_col) == F.col("_u")), "left")
        hit = F.coalesce(F.col("_hit"), F.lit(False))

        def non_empty(c):
            return F.col(c).isNotNull() & (F.col(c) != "")

        joined = joined.withColumns({
            f"stock_{shop}": F.when(hit, F.col("_s")).otherwise(F.col(f"stock_{shop}")),
            f"price_{shop}": F.when(hit & non_empty("_p"), F.col("_p")).otherwise(F.col(f"price_{shop}")),
            f"list_price_{shop}": F.when(hit & non_empty("_lp"), F.col("_lp"))
            .otherwise(F.col(f"list_price_{shop}")),
            f"ref_{shop}": F.coalesce(F.col(f"ref_{shop}"), F.when(hit, F.col("_r"))),
        })
        out = joined.drop("_u", "_p", "_lp", "_s", "_r", "_hit")
    return out


def _read_prices(row: dict) -> list[dict]:
    return [{"shop": row["shop"], "url": row["url"], "captured_at": row["captured_at"],
             "prices": read_prices(row["shop"], row["html"])}]


PRICE_CANDIDATES = T.StructType(DETAILS.fields[:3] + [T.StructField("prices", T.ArrayType(T.StringType()))])


def with_previous(df: DataFrame, keys: list[str], ts: str, value: str, then_by=()) -> DataFrame:
    """Each row with what precedes it among the rows of its key.

    Rows of a key are ordered by ``ts`` (nulls first), then ``then_by``.
    The previous row is found in two levels so that no task holds all the
    rows of a hot key: within (key, UTC day) by a window, and for the first
    row of a day from the last row of the key's previous day, taken from a
    per-day summary (at most one row per key and day).
    Adds ``previous_value``, ``position`` (1 for the key's first row) and ``key_rows`` (how many it has).
    """
    # rows without a time form the first bucket (a date before any real one),
    # so they join and order like the others
    day = F.coalesce(utc_date(ts), F.lit("0001-01-01").cast("date"))
    rows = df.withColumn("_day", day)
    order = [F.col(ts).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in then_by]]
    w = Window.partitionBy(*keys, "_day").orderBy(*order)
    rows = rows.withColumn("_prev", F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))
    position = F.struct(F.col(ts).isNotNull(), ts, *then_by)
    days = rows.groupBy(*keys, "_day").agg(F.max_by(value, position).alias("_last"), F.count(F.lit(1)).alias("_n"))
    all_days = Window.partitionBy(*keys)
    wd = all_days.orderBy("_day")
    days = days.select(
        *keys, "_day", F.lag("_last").over(wd).alias("_prev_day_last"), F.sum("_n").over(all_days).alias("key_rows"),
        (F.sum("_n").over(wd.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_before"))
    return (
        rows.join(days, [*keys, "_day"])
        .withColumn("previous_value", F.when(F.col("_rn") == 1, F.col("_prev_day_last")).otherwise(F.col("_prev")))
        .withColumn("position", F.col("_before") + F.col("_rn"))
        .drop("_day", "_prev", "_rn", "_prev_day_last", "_before")
    )


def value_changes(df: DataFrame, keys: list[str], ts: str, value: str, then_by=()) -> DataFrame:
    """Rows whose ``value`` differs (null-safe) from the previous row of the same key.

    Adds ``previous_value``; the first row of a key gives nothing. See ``with_previous`` for the order.
    """
    rows = with_previous(df, keys, ts, value, then_by)
    changed = (F.col("position") > 1) & ~F.col("previous_value").eqNullSafe(F.col(value))
    return rows.where(changed).drop("position", "key_rows")


def captured_prices(catalog: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The displayed price of every successful capture of a catalog product URL.

    Pages are read right after they meet their URL; copies of a capture are dropped
    among the small prices. The result is checkpointed: later steps read it more than once.
    """
    targets = shop_urls(catalog).select("shop", "url").distinct()
    ok = snapshots.where(F.col("status") == 200).select("url", "captured_at", "html")
    found = map_rows(ok.join(targets, "url"), _read_prices, ["shop", "url", "captured_at", "html"], PRICE_CANDIDATES)
    found = found.dropDuplicates(["shop", "url", "captured_at"])
    return checkpoint(found.select("shop", "url", "captured_at", page_price(F.col("shop"), F.col("prices")).alias("price")))


def price_change_events(catalog: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Displayed price changes between successive successful captures of catalog URLs."""
    prices = captured_prices(catalog, snapshots)
    return value_changes(prices, ["shop", "url"], "captured_at", "price").select(
        "shop", "url", "captured_at", F.col("previous_value").alias("previous_price"), "price")



def stale_captures(catalog: DataFrame, snapshots: DataFrame, days: int = 30) -> DataFrame:
    """Captured product URLs whose current capture is more than ``days`` older than the log's newest.

    The reference instant is the newest ``captured_at`` of the whole log,
    so the report does not depend on the clock. Only narrow columns are read.
    """
    stats = capture_stats(snapshots)
    newest = stats.agg(F.max("captured_at").alias("m")).first()["m"]
    if newest is None:
        return shop_urls(catalog).select("id", "shop", "url").where(F.lit(False)).withColumns({
            "captured_at": F.lit(None).cast("timestamp"), "age_days": F.lit(None).cast("int")})
    urls = shop_urls(catalog).where(is_http(F.col("url")))
    age = F.datediff(F.lit(newest).cast("timestamp"), F.col("captured_at"))
    cutoff = F.lit(newest).cast("timestamp") - F.make_dt_interval(F.lit(days))
    return urls.join(stats.select("url", "captured_at"), "url").where(F.col("captured_at") < cutoff).select(
        "id", "shop", "url", "captured_at", age.alias("age_days"))


def shop_price_index(catalog: DataFrame, prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per subcategory, UTC month and shop: median ratio of displayed price to supplier cost.

    ``prices`` is ``captured_prices``. Each capture is matched to the
    catalog products listing its URL; prices are read with the shop's
    parser (shop A's whole units, shop B's plain numbers) and costs with
    the supplier cost parser; captures without a positive cost or a price
    are left out. The median is a mergeable sketch per group
    (``percentile_approx``), so a large subcategory costs one partial
    sketch per task.
    """
    from vitrine.functions import coerce_numeric, integer_price, rescale_cost

    products = shop_urls(catalog).join(
        catalog.select("id", "subcategory_id", rescale_cost(F.col("cost")).alias("_cost")), "id")
    joined = prices.join(products, ["shop", "url"])
    value = F.when(F.col("shop") == "a", integer_price(F.col("price")).cast("double")) \
        .otherwise(coerce_numeric(F.col("price")))
    rows = joined.select(
        "subcategory_id", "shop", F.trunc(utc_date("captured_at"), "month").alias("month"),
        (value / F.col("_cost")).alias("ratio"),
    ).where(F.col("ratio").isNotNull() & (F.col("_cost") > 0))
    return rows.groupBy("subcategory_id", "month", "shop").agg(
        F.count(F.lit(1)).alias("captures"),
        F.percentile_approx("ratio", 0.5, accuracy).alias("median_ratio"),
    )
