"""Each job with a SQL statement of its answer matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_rows, rows_of
from vitrine.plans import catalog, mail, merging, shops, storage, supplier

CASES = [
    (supplier.join_offers_all, supplier.JOIN_OFFERS_ALL_SQL),
    (merging.merge_attributes, merging.MERGE_ATTRIBUTES_SQL),
    (catalog.rescale_costs, catalog.RESCALE_COSTS_SQL),
    (catalog.integer_prices, catalog.INTEGER_PRICES_SQL),
    (catalog.decimal_prices, catalog.DECIMAL_PRICES_SQL),
    (catalog.supplier_prices, catalog.SUPPLIER_PRICES_SQL),
    (catalog.coerce_numbers, catalog.COERCE_NUMERIC_SQL),
    (catalog.clean_references, catalog.CLEAN_REFERENCES_SQL),
    (catalog.strip_shop_a_brackets, catalog.STRIP_BRACKETS_SQL),
    (catalog.first_non_empty_price, catalog.FIRST_NON_EMPTY_SQL),
    (catalog.trimmed_catalog, catalog.TRIM_STRINGS_SQL),
    (catalog.priced_catalog, catalog.DROP_PRICELESS_ROWS_SQL),
    (catalog.stamped_catalog, catalog.STAMP_RUN_DATE_SQL),
    (catalog.shop_margins, catalog.SHOP_MARGINS_SQL),
    (catalog.mean_margins, catalog.MEAN_MARGIN_SQL),
    (catalog.kept_margins, catalog.DROP_HIGH_MARGINS_SQL),
    (catalog.margin_report, catalog.MARGIN_REPORT_SQL),
    (catalog.margin_report_archive, catalog.MARGIN_REPORT_ARCHIVE_SQL),
    (catalog.completed_catalog, catalog.ENSURE_COLUMNS_SQL),
    (catalog.cheaper_shop, catalog.CHEAPER_SHOP_SQL),
    (catalog.margin_by_subcategory, catalog.MARGIN_BY_SUBCATEGORY_SQL),
    (catalog.top_margin_products, catalog.TOP_MARGIN_PRODUCTS_SQL),
    (catalog.shared_references, catalog.SHARED_REFERENCES_SQL),
    (catalog.product_clusters, catalog.PRODUCT_CLUSTERS_SQL),
    (catalog.approx_distinct_refs, catalog.APPROX_DISTINCT_REFS_SQL),
    (supplier.dedupe_offers, supplier.DEDUPE_OFFERS_SQL),
    (supplier.primary_matches, supplier.JOIN_OFFERS_PRIMARY_SQL),
    (supplier.fallback_matches, supplier.JOIN_OFFERS_FALLBACK_SQL),
    (supplier.merged_values, supplier.KEEP_PREVIOUS_VALUES_SQL),
    (supplier.changed_counts, supplier.COUNT_CHANGES_SQL),
    (supplier.known_references, supplier.KNOWN_REFERENCES_SQL),
    (supplier.new_references, supplier.NEW_REFERENCES_SQL),
    (supplier.new_offers, supplier.SELECT_NEW_OFFERS_SQL),
    (supplier.family_matches, supplier.MATCH_FAMILY_TO_NAMES_SQL),
    (supplier.inferred_categories, supplier.INFER_CATEGORY_SQL),
    (supplier.next_product_id, supplier.NEXT_ID_SQL),
    (supplier.new_offer_ids, supplier.ASSIGN_IDS_SQL),
    (supplier.new_catalog_rows, supplier.CONFORM_NEW_OFFERS_SQL),
    (supplier.supplier_sync, supplier.SUPPLIER_SYNC_SQL),
    (supplier.run_counts, supplier.RUN_COUNTS_SQL),
    (supplier.normalized_stock, supplier.NORMALIZE_STOCK_SQL),
    (shops.latest_page_captures, shops.LATEST_PAGE_CAPTURES_SQL),
    (shops.attach_pages, shops.ATTACH_PAGES_SQL),
    (shops.missing_captures, shops.MISSING_CAPTURES_SQL),
    (shops.crawl_health, shops.CRAWL_HEALTH_SQL),
    (shops.filter_valid_seeds, shops.FILTER_VALID_SEEDS_SQL),
    (shops.route_seeds, shops.ROUTE_SEEDS_SQL),
    (shops.expand_page_urls, shops.EXPAND_PAGE_URLS_SQL),
    (shops.build_attribute_lookup, shops.BUILD_ATTRIBUTE_LOOKUP_SQL),
    (shops.orphan_attribute_values, shops.ORPHAN_ATTRIBUTE_VALUES_SQL),
    (shops.dedupe_attribute_values, shops.DEDUPE_ATTRIBUTE_VALUES_SQL),
    (shops.product_spec_sheet, shops.PRODUCT_SPEC_SHEET_SQL),
    (shops.attribute_coverage, shops.ATTRIBUTE_COVERAGE_SQL),
    (mail.scan_messages, mail.SCAN_MESSAGES_SQL),
    (mail.filter_messages, mail.FILTER_MESSAGES_SQL),
    (storage.scan_table, storage.SCAN_TABLE_SQL),
    (storage.scan_or_empty, storage.SCAN_OR_EMPTY_SQL),
    (storage.scan_run_date, storage.SCAN_RUN_DATE_SQL),
    (storage.write_table, storage.SCAN_TABLE_SQL),
    (storage.replace_table, storage.REPLACE_TABLE_SQL),
    (storage.publish_tables, storage.PUBLISH_TABLES_SQL),
    (shops.header_keys, shops.HEADER_KEYS_SQL),
    (shops.slugs, shops.SLUGS_SQL),
    (shops.stale_captures, shops.STALE_CAPTURES_SQL),
    (supplier.supplier_cost_history, supplier.SUPPLIER_COST_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert rows_of(job(spark, root)) == duck_rows(sql, root)
