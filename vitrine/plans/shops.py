"""Competitor jobs over captured shop pages: captures, details, refresh, discovery.

Each public function takes ``(spark, root)`` where ``root`` is a folder of
stored tables. ``*_SQL`` constants state, in DuckDB SQL over the same
tables, the answers that need no HTML parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import duck as D
from vitrine.functions import header_key, slug
from vitrine.operators import attributes as A
from vitrine.operators import discover as X
from vitrine.operators import ids
from vitrine.operators import pages as P
from vitrine.operators.shape import append_rows, conform_catalog, ensure_columns
from vitrine.operators.shops import STORE_STOCK_KEY
from vitrine.plans.tables import load, load_optional
from vitrine.session import checkpoint, fresh_dir
from vitrine.sources import tables as store


def _snapshots(spark, root):
    return load(spark, root, "page_snapshots")


def latest_page_captures(spark: SparkSession, root: str) -> DataFrame:
    """The current capture of every URL and its number of capture times."""
    return P.current_captures(_snapshots(spark, root))


_LATEST_CTE = (
    "cur AS (SELECT url, captured_at, status, html FROM (SELECT *, row_number() OVER "
    "(PARTITION BY url ORDER BY captured_at DESC) AS rn FROM page_snapshots) WHERE rn = 1), "
    "cnt AS (SELECT url, count(DISTINCT captured_at) AS captures FROM page_snapshots GROUP BY url)"
)
LATEST_PAGE_CAPTURES_SQL = (
    f"WITH {_LATEST_CTE} SELECT cur.url, captured_at, status, html, captures FROM cur JOIN cnt USING (url)"
)


def attach_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog product URL with its capture state."""
    return P.attach_pages(load(spark, root, "catalog"), _snapshots(spark, root))


_URLS_CTE = (
    "urls AS (SELECT id, 'a' AS shop, url_a AS url FROM catalog WHERE url_a LIKE 'http%' "
    "UNION ALL SELECT id, 'b', url_b FROM catalog WHERE url_b LIKE 'http%')"
)
ATTACH_PAGES_SQL = (
    f"WITH {_LATEST_CTE}, {_URLS_CTE} SELECT u.id, u.shop, u.url, cur.url IS NOT NULL AS captured, "
    "coalesce(cur.status = 200, false) AS fetch_ok, cur.captured_at FROM urls u LEFT JOIN cur USING (url)"
)


def missing_captures(spark: SparkSession, root: str) -> DataFrame:
    """Catalog product URLs never captured."""
    return P.missing_captures(load(spark, root, "catalog"), _snapshots(spark, root))


MISSING_CAPTURES_SQL = (
    f"WITH {_URLS_CTE} SELECT id, shop, url FROM urls WHERE url NOT IN (SELECT url FROM page_snapshots)"
)


def crawl_health(spark: SparkSession, root: str) -> DataFrame:
    """Capture outcomes per host and UTC day."""
    return P.crawl_health(_snapshots(spark, root))


CRAWL_HEALTH_SQL = (
    "WITH c AS (SELECT DISTINCT url, captured_at, status FROM page_snapshots) "
    f"SELECT lower(regexp_extract(url, {D.q(P.HOST_PATTERN)}, 1)) AS host, "
    f"{D.utc_date('captured_at')} AS day, count(*) AS captures, "
    "count(*) FILTER (WHERE status = 200) AS ok, count(*) FILTER (WHERE status = 404) AS not_found, "
    "count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_error, "
    "count(*) FILTER (WHERE status IS NULL) AS network_error, "
    "count(*) FILTER (WHERE status IS NOT NULL AND status <> 200 AND status <> 404 "
    "AND NOT status BETWEEN 500 AND 599) AS other, count(DISTINCT url) AS urls FROM c GROUP BY ALL"
)


def _details(spark, root, shop):
    return P.catalog_details(load(spark, root, "catalog"), _snapshots(spark, root), shop)


def extract_product_a(spark: SparkSession, root: str) -> DataFrame:
    """Price, list price, stock and SKU of shop A's current product captures."""
    return _details(spark, root, "a").select("url", "fetch_ok", "price", "list_price", "stock", "ref")


def extract_product_b(spark: SparkSession, root: str) -> DataFrame:
    """Price, stock and SKU of shop B's current product captures."""
    return _details(spark, root, "b").select("url", "fetch_ok", "price", "list_price", "stock", "ref")


def _spec_rows(details: DataFrame, with_store_stock: bool) -> DataFrame:
    d = details.where(F.col("fetch_ok"))
    pairs = F.col("specs")
    if with_store_stock:
        pairs = F.when(F.col("store_stock").isNotNull(), F.concat(pairs, F.array(F.struct(
            F.lit(STORE_STOCK_KEY).alias("key"), F.col("store_stock").alias("value"))))).otherwise(pairs)
    return d.select("url", F.posexplode(pairs).alias("spec_no", "p")).select(
        "url", F.col("spec_no").cast("int"), "p.key", "p.value")


def extract_specs_table(spark: SparkSession, root: str) -> DataFrame:
    """Shop A specification pairs of successfully captured product pages."""
    return _spec_rows(_details(spark, root, "a"), False)


def extract_specs_list(spark: SparkSession, root: str) -> DataFrame:
    """Shop B specification pairs of successfully captured product pages."""
    return _spec_rows(_details(spark, root, "b"), False)


def add_stock_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Shop B specification pairs plus the store-stock block as a last pair."""
    return _spec_rows(_details(spark, root, "b"), True)


def first_matching_spec(spark: SparkSession, root: str) -> DataFrame:
    """Shop A stock label from the specification table, per successfully captured page."""
    return _details(spark, root, "a").where(F.col("fetch_ok")).select("url", "stock")


def refresh_competitor_prices(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with both shops' prices, stock and SKU refreshed from current captures."""
    catalog = conform_catalog(ensure_columns(load(spark, root, "catalog")))
    return _refresh(catalog, _snapshots(spark, root))


def _refresh(catalog: DataFrame, snapshots: DataFrame) -> DataFrame:
    targets = P.shop_urls(catalog).where(P.is_http(F.col("url"))).select("shop", "url")
    # parsed once; the refresh reads it once per shop
    details = checkpoint(P.read_product_pages(targets, snapshots))
    return P.refresh_shop_prices(catalog, details)


def price_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Changes of the displayed price between successive successful captures."""
    return P.price_change_events(load(spark, root, "catalog"), _snapshots(spark, root))


# ------------------------------------------------------------- discovery

def filter_valid_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Seeds that have both a URL and a subcategory."""
    return X.filter_valid_seeds(load(spark, root, "seeds"))


FILTER_VALID_SEEDS_SQL = "SELECT * FROM seeds WHERE url IS NOT NULL AND subcategory_id IS NOT NULL"


def route_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Valid seeds assigned to a shop by their URL."""
    return X.route_seeds(load(spark, root, "seeds"))


_ROUTED_CTE = (
    "routed AS (SELECT seed_id, CASE WHEN contains(lower(url), 'shop-b.example.com') THEN 'b' "
    "WHEN contains(lower(url), 'shop-a.example.com') THEN 'a' END AS shop, url, subcategory_id "
    "FROM seeds WHERE url IS NOT NULL AND subcategory_id IS NOT NULL)"
)
ROUTE_SEEDS_SQL = f"WITH {_ROUTED_CTE} SELECT * FROM routed WHERE shop IS NOT NULL"


def expand_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Candidate listing page URLs of every routed seed."""
    return X.expand_page_urls(X.route_seeds(load(spark, root, "seeds")))


EXPAND_PAGE_URLS_SQL = (
    f"WITH {_ROUTED_CTE} SELECT seed_id, shop, CAST(n AS INTEGER) AS page_no, "
    "CASE WHEN shop = 'a' AND n = 1 THEN url WHEN shop = 'a' THEN url || '?p=' || n "
    "ELSE url || '?page=' || n END AS page_url FROM routed, "
    "range(1, 201) t(n) WHERE shop IS NOT NULL AND (shop = 'a' OR n <= 49)"
)


def _listing(spark, root) -> DataFrame:
    seeds = load(spark, root, "seeds")
    pages = X.expand_page_urls(X.route_seeds(seeds))
    return X.listing_pages(pages, _snapshots(spark, root))


def cut_pagination(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages kept before each seed's first unusable page."""
    return X.cut_pagination(_listing(spark, root)).select("seed_id", "shop", "page_no", "page_url")


def _cards(spark, root, shop=None) -> DataFrame:
    return X.listing_cards(X.cut_pagination(_listing(spark, root)), shop)


def extract_listing_a(spark: SparkSession, root: str) -> DataFrame:
    """Product cards of shop A's kept listing pages."""
    return _cards(spark, root, "a")


def extract_listing_b(spark: SparkSession, root: str) -> DataFrame:
    """Product cards of shop B's kept listing pages."""
    return _cards(spark, root, "b")


def filter_http_urls(spark: SparkSession, root: str) -> DataFrame:
    """Listing cards of both shops with an absolute link."""
    return X.filter_http_urls(_cards(spark, root))


def select_unseen_urls(spark: SparkSession, root: str) -> DataFrame:
    """Listing cards whose URL the catalog does not hold for the same shop."""
    return X.select_unseen_urls(X.filter_http_urls(_cards(spark, root)), load(spark, root, "catalog"))


def first_seen_url(spark: SparkSession, root: str) -> DataFrame:
    """Each unseen product URL at its first appearance."""
    unseen = X.select_unseen_urls(X.filter_http_urls(_cards(spark, root)), load(spark, root, "catalog"))
    return X.first_seen_url(unseen)


def discovery(catalog: DataFrame, attributes: DataFrame, seeds: DataFrame,
              snapshots: DataFrame) -> dict:
    """New products, attributes and values found in the stored listings.

    ``snapshots`` is the page log. Listing and detail pages are parsed once each; the parsed pages are checkpointed
    because several outputs read them.
    """
    pages = X.expand_page_urls(X.route_seeds(seeds))
    listing = checkpoint(X.listing_pages(pages, snapshots))
    cards = X.listing_cards(X.cut_pagination(listing))
    first = checkpoint(X.first_seen_url(X.select_unseen_urls(X.filter_http_urls(cards), catalog)))
    details = checkpoint(P.read_product_pages(first.select("shop", "url"), snapshots))
    new_rows = checkpoint(X.build_discovered_rows(first, seeds, details, ids.next_id(catalog)))
    products = new_rows.select(
        F.col("id").alias("product_id"),
        F.when(F.col("url_a").isNotNull(), F.lit("a")).otherwise(F.lit("b")).alias("shop"),
        F.coalesce("url_a", "url_b").alias("url"),
        "subcategory_id",
    )
    specs = A.product_specs(products, details)
    lookup = A.build_attribute_lookup(attributes)
    registered = checkpoint(A.register_attributes(specs, lookup, ids.next_id(attributes)))
    values = A.resolve_attribute_values(specs, lookup, registered)
    deferred = first.join(details.select("shop", "url"), ["shop", "url"], "left_anti")
    return {"new_rows": new_rows, "registered": registered, "values": values, "cards": cards,
            "deferred": deferred}


def _discovery(spark, root) -> dict:
    return discovery(conform_catalog(ensure_columns(load(spark, root, "catalog"))),
                     load(spark, root, "attributes"), load(spark, root, "seeds"),
                     _snapshots(spark, root))


def build_discovered_rows(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows for newly discovered, captured shop products."""
    return _discovery(spark, root)["new_rows"]


def register_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Attributes created for the specification keys of new products."""
    return _discovery(spark, root)["registered"].select("id", "name", "subcategory_id")


def resolve_attribute_values(spark: SparkSession, root: str) -> DataFrame:
    """EAV rows of new products' specifications."""
    return _discovery(spark, root)["values"]


def run_competitor_refresh(spark: SparkSession, root: str, out_root: str, refresh: bool = True,
                           catalog_root: str | None = None) -> dict:
    """The whole competitor job, published under ``out_root``.

    Completes the catalog schema, refreshes known products from their
    current captures (when ``refresh``), discovers new ones against the
    stored catalog, and publishes catalog, attributes and values as one
    version. Also writes the product URLs never captured: those of the
    catalog, and listed new products deferred until their page is captured.
    Catalog, attributes and values are read from ``catalog_root`` if given.
    """
    stored = catalog_root or root
    catalog = conform_catalog(ensure_columns(load(spark, stored, "catalog")))
    attributes = load(spark, stored, "attributes")
    values = load_optional(spark, stored, "attribute_values")
    seeds = load(spark, root, "seeds")
    snapshots = _snapshots(spark, root)
    found = discovery(catalog, attributes, seeds, snapshots)
    base = _refresh(catalog, snapshots) if refresh else catalog
    new_catalog = append_rows(base, found["new_rows"])
    new_attributes = append_rows(attributes, found["registered"].select("id", "name", "subcategory_id"))
    new_values = append_rows(values, found["values"].select("product_id", "attribute_id", "value"))
    version = store.publish_tables(
        {"catalog": new_catalog, "attributes": new_attributes, "attribute_values": new_values}, out_root)
    missing = store.write_table(P.missing_captures(catalog, snapshots), out_root, "missing_captures")
    # listed products whose page was never captured wait for a later run
    store.write_table(found["deferred"], out_root, "deferred_products")
    return {
        **{name: spark.read.parquet(store.table_path(version, name))
           for name in ("catalog", "attributes", "attribute_values")},
        "version": version,
        "missing": spark.read.parquet(missing),
    }


def discover_products(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after discovery: stored rows unchanged plus new products."""
    return run_competitor_refresh(spark, root, fresh_dir(spark, "discover"), refresh=False)["catalog"]


def competitor_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after the whole competitor job: refreshed rows plus new products."""
    return run_competitor_refresh(spark, root, fresh_dir(spark, "competitor"))["catalog"]


# ------------------------------------------------------------ attributes

def build_attribute_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The attribute dictionary: one id per (subcategory, key)."""
    return A.build_attribute_lookup(load(spark, root, "attributes"))


BUILD_ATTRIBUTE_LOOKUP_SQL = (
    "WITH k AS (SELECT id, name, subcategory_id, "
    f"CASE WHEN {D.slug('name')} = '' THEN lower(name) ELSE {D.slug('name')} END AS key FROM attributes "
    "WHERE subcategory_id IS NOT NULL AND name IS NOT NULL) "
    "SELECT subcategory_id, key, arg_max(id, id) AS attribute_id, arg_max(name, id) AS name FROM k GROUP BY ALL"
)


def orphan_attribute_values(spark: SparkSession, root: str) -> DataFrame:
    """Specification values pointing to a missing product or attribute."""
    return A.orphan_attribute_values(load(spark, root, "attribute_values"), load(spark, root, "catalog"),
                                     load(spark, root, "attributes"))


ORPHAN_ATTRIBUTE_VALUES_SQL = (
    "SELECT product_id, attribute_id, value, product_id NOT IN (SELECT id FROM catalog) AS missing_product, "
    "attribute_id NOT IN (SELECT id FROM attributes) AS missing_attribute FROM attribute_values "
    "WHERE product_id NOT IN (SELECT id FROM catalog) OR attribute_id NOT IN (SELECT id FROM attributes)"
)


def dedupe_attribute_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct specification rows with their number of copies."""
    return A.dedupe_attribute_values(load(spark, root, "attribute_values"))


DEDUPE_ATTRIBUTE_VALUES_SQL = (
    "SELECT product_id, attribute_id, value, count(*) AS copies FROM attribute_values GROUP BY ALL"
)


def product_spec_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Per product and attribute: names and distinct values."""
    return A.product_spec_sheet(load(spark, root, "attribute_values"), load(spark, root, "attributes"),
                                load(spark, root, "catalog"))


PRODUCT_SPEC_SHEET_SQL = (
    "WITH v AS (SELECT DISTINCT product_id, attribute_id, value FROM attribute_values "
    f"WHERE value IS NOT NULL AND {D.strip_ws('value')} <> '') "
    "SELECT v.product_id, c.name AS product_name, v.attribute_id, a.name AS attribute_name, "
    "array_to_string(list_sort(list(v.value)), ' | ') AS spec_values FROM v "
    "JOIN catalog c ON c.id = v.product_id JOIN attributes a ON a.id = v.attribute_id GROUP BY ALL"
)


def attribute_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per attribute: products of its subcategory carrying it and the share they make."""
    return A.attribute_coverage(load(spark, root, "attribute_values"), load(spark, root, "attributes"),
                                load(spark, root, "catalog"))


ATTRIBUTE_COVERAGE_SQL = (
    "WITH s AS (SELECT subcategory_id, count(*) AS n FROM catalog WHERE subcategory_id IS NOT NULL "
    "GROUP BY ALL), p AS (SELECT a.id AS attribute_id, count(DISTINCT v.product_id) AS products "
    "FROM attribute_values v JOIN catalog c ON c.id = v.product_id JOIN attributes a ON a.id = v.attribute_id "
    f"AND a.subcategory_id = c.subcategory_id WHERE v.value IS NOT NULL AND {D.strip_ws('v.value')} <> '' "
    "GROUP BY ALL) SELECT a.id AS attribute_id, a.subcategory_id, a.name, coalesce(p.products, 0) AS products, "
    "coalesce(s.n, 0) AS subcategory_products, CASE WHEN coalesce(s.n, 0) > 0 THEN "
    "coalesce(p.products, 0) / s.n END AS coverage FROM attributes a LEFT JOIN p ON p.attribute_id = a.id "
    "LEFT JOIN s ON s.subcategory_id = a.subcategory_id WHERE a.subcategory_id IS NOT NULL"
)



def header_keys(spark: SparkSession, root: str) -> DataFrame:
    """Compact matching key of every attribute name."""
    return load(spark, root, "attributes").select("id", header_key(F.col("name")).alias("header_key"))


HEADER_KEYS_SQL = f"SELECT id, {D.header_key('name')} AS header_key FROM attributes"


def slugs(spark: SparkSession, root: str) -> DataFrame:
    """Slug of every attribute name."""
    return load(spark, root, "attributes").select("id", slug(F.col("name")).alias("slug"))


SLUGS_SQL = f"SELECT id, {D.slug('name')} AS slug FROM attributes"


def shop_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Median displayed price over supplier cost per subcategory, month and shop."""
    catalog = load(spark, root, "catalog")
    return P.shop_price_index(catalog, P.captured_prices(catalog, _snapshots(spark, root)))


def stale_captures(spark: SparkSession, root: str) -> DataFrame:
    """Product URLs whose current capture is more than 30 days older than the newest capture."""
    return P.stale_captures(load(spark, root, "catalog"), _snapshots(spark, root), 30)


STALE_CAPTURES_SQL = (
    f"WITH {_URLS_CTE}, cur AS (SELECT url, max(captured_at) AS captured_at FROM page_snapshots GROUP BY url), "
    "newest AS (SELECT max(captured_at) AS m FROM page_snapshots) "
    "SELECT u.id, u.shop, u.url, cur.captured_at, CAST(date_diff('day', CAST(cur.captured_at AS DATE), "
    "CAST(newest.m AS DATE)) AS INTEGER) AS age_days FROM urls u JOIN cur USING (url), newest "
    "WHERE cur.captured_at < newest.m - INTERVAL 30 DAY"
)
