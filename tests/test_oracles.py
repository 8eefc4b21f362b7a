"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import pytest

from shopflow.operators import approx as approx_ops
from shopflow.operators import catalog as catalog_ops
from shopflow.operators import gateway as gateway_ops
from shopflow.plans import catalog, gateway

from compare import assert_same_rows, duckdb_rows

ORACLE_SQL = {
    "catalog_browse": catalog_ops.CATALOG_BROWSE_ALL_SQL,
    "catalog_total_price": catalog_ops.CATALOG_TOTAL_PRICE_SQL,
    "catalog_count": catalog_ops.CATALOG_COUNT_SQL,
    "catalog_category_stats": catalog_ops.CATALOG_CATEGORY_STATS_SQL,
    "catalog_brand_category_counts": catalog_ops.CATALOG_BRAND_CATEGORY_COUNTS_SQL,
    "catalog_quality_report": catalog_ops.CATALOG_QUALITY_REPORT_SQL,
    "catalog_import_parts": catalog_ops.CATALOG_IMPORT_PARTS_SQL,
    "product_lookup_batch": catalog_ops.PRODUCT_LOOKUP_BATCH_SQL,
    "lookup_outcomes_daily": catalog_ops.LOOKUP_OUTCOMES_DAILY_SQL,
    "most_looked_up_products": catalog_ops.MOST_LOOKED_UP_PRODUCTS_SQL,
    "top_rated_products_per_category": catalog_ops.TOP_RATED_PRODUCTS_PER_CATEGORY_SQL,
    "product_get": catalog_ops.PRODUCT_GET_7_SQL,
    "catalog_load": catalog_ops.CATALOG_LOAD_SQL,
    "upstream_outcome": gateway_ops.UPSTREAM_OUTCOME_SQL,
    "upstream_error_breakdown": gateway_ops.UPSTREAM_ERROR_BREAKDOWN_SQL,
    "access_log_format": gateway_ops.ACCESS_LOG_FORMAT_SQL,
    "access_log_export": gateway_ops.ACCESS_LOG_EXPORT_SQL,
    "request_log_ingest": gateway_ops.REQUEST_LOG_INGEST_SQL,
    "heavy_hitter_paths_approx": approx_ops.HEAVY_HITTER_PATHS_SQL,
}

JOBS = {
    "catalog_browse": catalog.catalog_browse,
    "catalog_total_price": catalog.catalog_total_price,
    "catalog_count": catalog.catalog_count,
    "catalog_category_stats": catalog.catalog_category_stats,
    "catalog_brand_category_counts": catalog.catalog_brand_category_counts,
    "catalog_quality_report": catalog.catalog_quality_report,
    "catalog_import_parts": catalog.catalog_import_parts,
    "product_lookup_batch": catalog.product_lookup_batch,
    "lookup_outcomes_daily": catalog.lookup_outcomes_daily,
    "most_looked_up_products": catalog.most_looked_up_products,
    "top_rated_products_per_category": catalog.top_rated_products_per_category,
    "upstream_outcome": gateway.upstream_outcome,
    "upstream_error_breakdown": gateway.upstream_error_breakdown,
    "access_log_format": gateway.access_log_format,
    "product_get": catalog.product_get,
    "catalog_load": catalog.catalog_load,
    "request_log_ingest": gateway.request_log_ingest,
    "access_log_export": gateway.access_log_export,
    "heavy_hitter_paths_approx": gateway.heavy_hitter_paths_approx,
}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, name, folder, request):
    tables_dir = request.getfixturevalue(folder)
    got = [tuple(r) for r in JOBS[name](spark, tables_dir).collect()]
    assert_same_rows(got, duckdb_rows(tables_dir, ORACLE_SQL[name]))
