"""Discovery of new shop products from stored category listings.

Seeds are routed to a shop, expanded to their candidate page URLs, and the
current capture of each page is parsed once into its product cards. A
listing ends before its first missing, failed or empty page; the cards of
the kept pages are filtered to absolute, unseen URLs, each URL is kept at
its first appearance, and the new products get consecutive ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine import schemas
from vitrine.operators import ids
from vitrine.operators.pages import SHOP_COLUMNS, is_http, newest_captures, shop_urls
from vitrine.operators.rowmap import map_rows
from vitrine.operators.shops import PROFILES, card_price, read_listing, shop_ref

CARD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("prices", T.ArrayType(T.StringType())),
    T.StructField("ref", T.StringType()),
])

LISTING_PAGE = T.StructType([
    T.StructField("seed_id", T.LongType()),
    T.StructField("shop", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("captured", T.BooleanType()),
    T.StructField("cards", T.ArrayType(CARD)),
])

CARD_COLUMNS = ["seed_id", "page_no", "item_no", "shop", "name", "url", "price", "ref"]


def filter_valid_seeds(seeds: DataFrame) -> DataFrame:
    """Seeds with both a URL (blank counts) and a subcategory."""
    return seeds.where(F.col("url").isNotNull() & F.col("subcategory_id").isNotNull())


def route_seeds(seeds: DataFrame, order=("b", "a")) -> DataFrame:
    """Valid seeds assigned to the first shop (B, then A) whose host their lower-cased URL contains."""
    lower = F.lower(F.col("url"))
    shop = None
    for name in order:
        cond = lower.contains(PROFILES[name]["host"])
        shop = F.when(cond, F.lit(name)) if shop is None else shop.when(cond, F.lit(name))
    return (
        filter_valid_seeds(seeds)
        .select("seed_id", shop.alias("shop"), "url", "subcategory_id")
        .where(F.col("shop").isNotNull())
    )


def expand_page_urls(routed: DataFrame) -> DataFrame:
    """Candidate listing page URLs of each routed seed, up to its shop's page limit."""
    max_pages = F.lit(None).cast("int")
    page_url = F.lit(None).cast("string")
    n = F.col("page_no").cast("string")
    for name, p in PROFILES.items():
        is_shop = F.col("shop") == name
        max_pages = F.when(is_shop, F.lit(p["max_pages"])).otherwise(max_pages)
        numbered = F.concat(F.col("url"), F.lit(p["page_param"]), n)
        if p["first_page_bare"]:
            numbered = F.when(F.col("page_no") == 1, F.col("url")).otherwise(numbered)
        page_url = F.when(is_shop, numbered).otherwise(page_url)
    return (
        routed.withColumn("page_no", F.explode(F.sequence(F.lit(1), max_pages)))
        .withColumn("page_no", F.col("page_no").cast("int"))
        .select("seed_id", "shop", "page_no", page_url.alias("page_url"))
    )


def _read_cards(row: dict) -> list[dict]:
    cards = read_listing(row["shop"], row["html"]) if row["status"] == 200 else []
    return [{"seed_id": row["seed_id"], "shop": row["shop"], "page_no": row["page_no"],
             "page_url": row["page_url"], "captured": row["captured"], "cards": cards}]


def listing_pages(pages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every candidate page with its current capture parsed into cards.

    An uncaptured page has no cards.
    """
    caps = newest_captures(snapshots, pages.select(F.col("page_url").alias("url"))).dropDuplicates(["url"]).select(
        F.col("url").alias("page_url"), "status", "html", F.lit(True).alias("captured"))
    joined = pages.join(caps, "page_url", "left").withColumn(
        "captured", F.coalesce(F.col("captured"), F.lit(False)))
    found = map_rows(joined, _read_cards,
                     ["seed_id", "shop", "page_no", "page_url", "captured", "status", "html"], LISTING_PAGE)
    shop = F.col("shop")
    return found.withColumn("cards", F.transform("cards", lambda c: F.struct(
        c["name"].alias("name"), c["url"].alias("url"), card_price(shop, c["prices"]).alias("price"),
        shop_ref(shop, c["ref"]).alias("ref"))))


def cut_pagination(parsed: DataFrame) -> DataFrame:
    """Pages of each seed before its first unusable one (missing, failed or without cards).

    The first unusable page number is one aggregate per seed over at most
    the shop's page limit of rows.
    """
    usable = F.size(F.col("cards")) > 0
    first_bad = parsed.groupBy("seed_id").agg(F.min(F.when(~usable, F.col("page_no"))).alias("_stop"))
    return (
        parsed.join(first_bad, "seed_id")
        .where(F.col("_stop").isNull() | (F.col("page_no") < F.col("_stop")))
        .drop("_stop")
    )


def listing_cards(kept: DataFrame, shop: str | None = None) -> DataFrame:
    """One row per product card of the kept pages, numbered from 0 on its page."""
    pages = kept if shop is None else kept.where(F.col("shop") == shop)
    return pages.select(
        "seed_id", "page_no", "shop", F.posexplode("cards").alias("item_no", "c")
    ).select(
        "seed_id", "page_no", F.col("item_no").cast("int"), "shop",
        "c.name", "c.url", "c.price", "c.ref",
    )


def filter_http_urls(cards: DataFrame) -> DataFrame:
    """Cards whose link starts with 'http'; relative links are not resolved."""
    return cards.where(is_http(F.col("url")))


def select_unseen_urls(cards: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cards whose exact URL the catalog does not hold for the same shop."""
    known = shop_urls(catalog).select("shop", "url")
    return cards.join(known, ["shop", "url"], "left_anti")


def first_seen_url(cards: DataFrame) -> DataFrame:
    """One card per (shop, url): the one with the smallest (seed_id, page_no, item_no).

    An aggregate rather than a window, so a URL listed on many pages is
    reduced partially in every task.
    """
    first = cards.groupBy("shop", "url").agg(
        F.min(F.struct("seed_id", "page_no", "item_no", "name", "price", "ref")).alias("c"))
    return first.select(*[f"c.{c}" if c not in ("shop", "url") else c for c in CARD_COLUMNS])


def build_discovered_rows(first_cards: DataFrame, seeds: DataFrame, details: DataFrame,
                          start_id: int) -> DataFrame:
    """Catalog rows for newly discovered products whose page was captured.

    ``details`` are the parsed detail pages (``read_product_pages``) of the
    cards' URLs; a card without one is deferred. Ids start at ``start_id``
    in (seed_id, page_no, item_no) order.
    """
    d = details.select(
        "shop", "url",
        F.col("price").alias("_dp"), F.col("list_price").alias("_dlp"),
        F.col("stock").alias("_ds"), F.col("ref").alias("_dr"),
    )
    cards = first_cards.join(d, ["shop", "url"])
    cards = cards.join(seeds.select("seed_id", F.col("subcategory_id").alias("_sub")), "seed_id", "left")
    numbered = ids.assign_ids(cards, start_id, ["seed_id", "page_no"], ["item_no"])
    price = F.when(F.col("_dp").isNotNull() & (F.col("_dp") != ""), F.col("_dp")).otherwise(F.col("price"))
    list_price = F.when(F.col("_dlp").isNotNull() & (F.col("_dlp") != ""), F.col("_dlp")).otherwise(price)
    cols = []
    for field in schemas.CATALOG.fields:
        name = field.name
        expr = F.lit(None)
        if name == "id":
            expr = F.col("id")
        elif name == "name":
            expr = F.col("name")
        elif name == "subcategory_id":
            expr = F.col("_sub")
        elif name == "seed_id":
            expr = F.col("seed_id")
        else:
            for shop in SHOP_COLUMNS:
                here = F.col("shop") == shop
                if name == f"url_{shop}":
                    expr = F.when(here, F.col("url"))
                elif name == f"price_{shop}":
                    expr = F.when(here, price)
                elif name == f"list_price_{shop}":
                    expr = F.when(here, list_price)
                elif name == f"ref_{shop}":
                    expr = F.when(here, F.col("_dr"))
                elif name == f"stock_{shop}":
                    expr = F.when(here, F.col("_ds"))
        cols.append(expr.cast(field.dataType).alias(name))
    return numbered.select(*cols)


__all__ = [
    "CARD_COLUMNS",
    "build_discovered_rows",
    "cut_pagination",
    "expand_page_urls",
    "filter_http_urls",
    "filter_valid_seeds",
    "first_seen_url",
    "listing_cards",
    "listing_pages",
    "route_seeds",
    "select_unseen_urls",
]
