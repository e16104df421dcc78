"""Compare every query expressible in SQL against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill.queries import (
    baskets,
    loads,
    markets,
    orders,
    retail,
    segments,
    sensor_streams,
    sensors,
    text,
)
from tallymill.session import overridden
from tallymill.sources.schemas import TABLE_SCHEMAS
from tests.odd_tables import write_table
from tests.support import LARGE_SCALE_PLAN_CONF, assert_matches_sql

CASES = {
    text.corpus_tokens: text.CORPUS_TOKENS_SQL,
    text.tokenize: text.DOCUMENT_TOKENS_SQL,
    text.word_counts: text.WORD_COUNTS_SQL,
    text.word_count_job: text.WORD_COUNTS_SQL,
    text.word_length_distribution: text.CORPUS_WORD_LENGTHS_SQL,
    text.top_words: text.TOP_WORDS_SQL,
    text.corpus_stats: text.CORPUS_STATS_SQL,
    text.merge_counts: text.MERGED_COUNTS_SQL,
    text.word_length_job: text.RECORDED_WORD_LENGTHS_SQL,
    text.word_report_job: text.WORD_REPORT_SQL,
    text.text_analysis_job: text.TEXT_ANALYSIS_SQL,
    text.word_counts_refresh: text.REFRESHED_COUNTS_SQL,
    text.word_count_stream: text.WORD_AND_LINE_COUNTS_SQL,
    text.file_word_stats: text.FILE_WORD_STATS_SQL,
    text.top_words_by_language: text.TOP_WORDS_BY_LANGUAGE_SQL,
    text.word_rank_coverage: text.WORD_RANK_COVERAGE_SQL,
    text.word_pair_counts: text.WORD_PAIR_COUNTS_SQL,
    retail.clean_sales: retail.CLEAN_SALES_SQL,
    retail.invoice_line_audit: retail.INVOICE_LINE_AUDIT_SQL,
    retail.customer_order_counts: retail.CUSTOMER_ORDER_COUNTS_SQL,
    retail.avg_order_value: retail.AVG_ORDER_VALUE_SQL,
    retail.top_products: retail.TOP_PRODUCTS_SQL,
    retail.customer_profile: retail.CUSTOMER_PROFILE_SQL,
    retail.customer_profile_job: retail.CUSTOMER_PROFILE_SQL,
    retail.first_last_product: retail.FIRST_LAST_PRODUCT_SQL,
    retail.order_sequence: retail.ORDER_SEQUENCE_SQL,
    retail.purchase_history: retail.PURCHASE_HISTORY_SQL,
    retail.purchase_history_job: retail.PURCHASE_HISTORY_SQL,
    retail.customer_spend: retail.SPEND_RANKING_SQL,
    retail.customer_product_quantities: retail.CUSTOMER_PRODUCT_QUANTITIES_SQL,
    retail.customer_summary_refresh: retail.CUSTOMER_SUMMARY_SQL,
    retail.invoice_sequence: retail.INVOICE_SEQUENCE_SQL,
    retail.cancellation_matching: retail.CANCELLATION_MATCHING_SQL,
    retail.invoices_to_nested_orders: retail.NESTED_INVOICES_SQL,
    segments.invoice_totals: segments.INVOICE_TOTALS_SQL,
    segments.order_sizes: segments.ORDER_SIZES_SQL,
    segments.order_size_job: segments.ORDER_SIZES_SQL,
    segments.order_sizes_custom_rule: segments.ORDER_SIZE_SUMMARY_SQL,
    segments.loyal_customers: segments.LOYAL_CUSTOMERS_SQL,
    segments.loyal_customers_job: segments.LOYAL_CUSTOMERS_SQL,
    segments.loyalty_tiers: segments.LOYALTY_TIERS_SQL,
    segments.invoice_tier_job: segments.TIERED_INVOICES_SQL,
    segments.loyalty_stream: segments.TIER_CHANGES_SQL,
    segments.net_customer_spend: segments.NET_CUSTOMER_SPEND_SQL,
    segments.order_size_mix_by_tier: segments.ORDER_SIZE_MIX_SQL,
    segments.customer_rfm_scores: segments.RFM_SCORES_SQL,
    segments.cohort_retention: segments.COHORT_RETENTION_SQL,
    markets.revenue_rollup: markets.REVENUE_ROLLUP_SQL,
    markets.top_products_by_market: markets.TOP_PRODUCTS_BY_MARKET_SQL,
    markets.product_abc_classes: markets.PRODUCT_ABC_CLASSES_SQL,
    markets.description_word_revenue: markets.DESCRIPTION_WORD_REVENUE_SQL,
    baskets.basket_pair_rules: baskets.PAIR_RULES_SQL,
    baskets.frequent_product_sets: baskets.FREQUENT_SETS_SQL,
    baskets.product_families: baskets.PRODUCT_FAMILIES_SQL,
    baskets.similar_products: baskets.SIMILAR_PRODUCTS_SQL,
    orders.flatten_orders: orders.ORDER_ITEMS_SQL,
    orders.product_summary: orders.PRODUCT_SUMMARY_SQL,
    orders.product_summary_job: orders.PRODUCT_SUMMARY_SQL,
    orders.customer_product_pivot_job: orders.PIVOT_CELLS_SQL,
    orders.order_total_check: orders.ORDER_TOTAL_CHECK_SQL,
    orders.product_price_periods: orders.PRODUCT_PRICE_PERIODS_SQL,
    loads.invoice_csv_load: loads.LOADED_INVOICE_LINES_SQL,
    loads.invoice_csv_column_types: loads.INVOICE_COLUMN_TYPES_SQL,
    loads.order_json_load: loads.LOADED_ORDERS_SQL,
    loads.order_json_field_types: loads.ORDER_FIELD_TYPES_SQL,
    loads.order_upsert: loads.MERGED_ORDERS_SQL,
    loads.order_adjustments_job: loads.ORDER_ADJUSTMENTS_SQL,
    loads.product_summary_stream: loads.LATEST_PRODUCT_SUMMARY_SQL,
    sensors.sensor_readings: sensors.PARSED_READINGS_SQL,
    sensors.running_sensor_stats: sensors.RUNNING_STATS_SQL,
    sensors.tumbling_stats: sensors.TUMBLING_STATS_SQL,
    sensors.sliding_stats: sensors.SLIDING_STATS_SQL,
    sensors.sensor_windows_backfill: sensors.ALL_WINDOWS_SQL,
    sensors.sensor_resample: sensors.RESAMPLED_READINGS_SQL,
    sensors.sensor_spikes: sensors.SPIKES_SQL,
    sensors.sensor_calibration_fit: sensors.CALIBRATION_FIT_SQL,
    sensors.sensor_lateness_report: sensors.LATENESS_REPORT_SQL,
    sensors.sensor_table_compaction_job: sensors.COMPACTED_DATES_SQL,
    sensor_streams.sensor_running_stats_stream: sensors.RUNNING_STATS_SQL,
    sensor_streams.sensor_tumbling_stats_stream: sensor_streams.FINISHED_TUMBLING_SQL,
    sensor_streams.sensor_sliding_stats_stream: sensor_streams.FINISHED_SLIDING_SQL,
    sensor_streams.sensor_monitor_job: sensor_streams.MONITOR_TABLES_SQL,
    sensor_streams.sensor_monitor_status_job: sensor_streams.MONITOR_STATUS_SQL,
    sensor_streams.sensor_late_data_stream: sensor_streams.WINDOWS_WITHOUT_LATE_DATA_SQL,
    sensor_streams.sensor_json_load_stream: sensor_streams.LOADED_READINGS_SQL,
    sensor_streams.sensor_dedup_stream: sensor_streams.DISTINCT_READINGS_SQL,
    sensor_streams.sensor_sessions_stream: sensor_streams.FINISHED_SESSIONS_SQL,
    sensor_streams.sensor_latest_reading_stream: sensor_streams.LATEST_READINGS_SQL,
    sensor_streams.sensor_hourly_rollup_stream: sensor_streams.FINISHED_HOURS_SQL,
    sensor_streams.sensor_hottest_stream: sensor_streams.HOTTEST_SENSORS_SQL,
    sensor_streams.sensor_heat_alerts_stream: sensor_streams.HEAT_ALERTS_SQL,
    sensor_streams.sensor_heat_alerts_by_delivery: sensor_streams.HEAT_ALERT_CHANGES_SQL,
    sensor_streams.sensor_baseline_alerts_stream: sensor_streams.BASELINE_ALERTS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", CASES, ids=lambda query: query.__name__
)


def start_parallel_comparisons(request, spark, data_dir):
    """Submit comparisons for the class's selected tests to a thread pool to use all cores."""
    selected = [item for item in request.session.items if item.cls is request.cls]

    def compare(query):
        assert_matches_sql(query(spark, data_dir), CASES[query], data_dir)

    pool = ThreadPoolExecutor(max_workers=4)
    queries = [item.callspec.params["query"] for item in selected]
    yield {query: pool.submit(compare, query) for query in queries}
    pool.shutdown(cancel_futures=True)


class TestOnTheSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, sample_dir):
        yield from start_parallel_comparisons(request, spark, sample_dir)

    @parametrize_queries
    def test_result(self, comparisons, query):
        comparisons[query].result()


class TestOnOddRowsWithLargeScalePlans:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, odd_dir):
        # Results must be in UTC regardless of the session time zone, even across a DST transition.
        time_zone_conf = {"spark.sql.session.timeZone": "America/St_Johns"}
        with overridden(
            spark,
            LARGE_SCALE_PLAN_CONF
            | time_zone_conf
            | {"spark.sql.shuffle.partitions": 3},
        ):
            yield from start_parallel_comparisons(request, spark, odd_dir)

    @parametrize_queries
    def test_result(self, comparisons, query):
        comparisons[query].result()


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, tmp_path_factory):
        data_dir = tmp_path_factory.mktemp("empty")
        for name in TABLE_SCHEMAS:
            write_table(data_dir, name, [])
        yield from start_parallel_comparisons(request, spark, str(data_dir))

    @parametrize_queries
    def test_result(self, comparisons, query):
        comparisons[query].result()
