"""Compare every job that has an exact result with its DuckDB SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from reelstock.plans.catalog import (
    collaboration,
    collaboration_sql,
    deliveries,
    deliveries_sql,
    exports,
    exports_sql,
    markets,
    markets_sql,
    people,
    people_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
)
from reelstock.plans.catalog import steps as catalog_steps
from reelstock.plans.catalog import steps_sql as catalog_steps_sql
from reelstock.plans.crawl import (
    freshness,
    freshness_sql,
    handover,
    handover_sql,
    history,
    history_sql,
    images,
    images_sql,
    ingest,
    ingest_sql,
    price_index,
    price_index_sql,
    products,
    products_sql,
    retries,
    retries_sql,
    store,
    store_sql,
    traffic,
    traffic_sql,
    worklist,
    worklist_sql,
)
from reelstock.plans.crawl import steps as crawl_steps
from reelstock.plans.crawl import steps_sql as crawl_steps_sql
from reelstock.streaming import (
    catalog,
    catalog_sql,
    id_feed,
    id_feed_sql,
    request_log,
    request_log_sql,
)
from tests.support import assert_matches_sql, like_large_data

JOBS = {
    reports.movies_sorted_by_release: reports_sql.RELEASE_ORDER_SQL,
    reports.movies_high_rated_export: reports_sql.HIGH_RATED_EXPORT_SQL,
    reports.movies_revenue_extremes: reports_sql.REVENUE_EXTREMES_SQL,
    reports.movies_total_revenue: reports_sql.TOTAL_REVENUE_SQL,
    reports.movies_top_profit: reports_sql.TOP_PROFIT_SQL,
    reports.movies_top_director_and_actor: reports_sql.TOP_PEOPLE_SQL,
    reports.movies_genre_counts: reports_sql.GENRE_COUNTS_SQL,
    reports.movies_report_from_files: reports_sql.REPORT_DIGEST_SQL,
    deliveries.movie_csv_load: deliveries_sql.LOADED_RECORDS_SQL,
    deliveries.movie_csv_transcode: deliveries_sql.TAB_SEPARATED_RECORDS_SQL,
    deliveries.movie_line_date_scan: deliveries_sql.LINE_DATES_SQL,
    deliveries.movie_delivery_merge: deliveries_sql.MERGED_CATALOG_SQL,
    quality.movie_typed_catalog: quality_sql.TYPED_CATALOG_SQL,
    quality.movie_field_quality: quality_sql.FIELD_QUALITY_SQL,
    quality.movie_repeated_ids: quality_sql.REPEATED_IDS_SQL,
    quality.release_date_audit: quality_sql.DATE_PROBLEMS_SQL,
    quality.person_name_variants: quality_sql.NAME_VARIANTS_SQL,
    markets.genre_year_rollup: markets_sql.GENRE_YEAR_ROLLUP_SQL,
    markets.top_profit_per_genre: markets_sql.TOP_PROFIT_PER_GENRE_SQL,
    markets.yearly_revenue_trend: markets_sql.YEARLY_REVENUE_SQL,
    markets.revenue_concentration: markets_sql.REVENUE_CONCENTRATION_SQL,
    markets.genre_combinations: markets_sql.GENRE_COMBINATIONS_SQL,
    people.director_scorecard: people_sql.DIRECTOR_SCORECARD_SQL,
    people.actor_careers: people_sql.ACTOR_CAREERS_SQL,
    people.top_people_per_genre_decade: people_sql.GENRE_DECADE_LEADERS_SQL,
    collaboration.costar_pairs: collaboration_sql.COSTAR_PAIRS_SQL,
    collaboration.director_actor_pairs: collaboration_sql.DIRECTOR_ACTOR_PAIRS_SQL,
    collaboration.similar_cast_movies: collaboration_sql.SIMILAR_CASTS_SQL,
    ingest.product_lookup_attempts: ingest_sql.REQUESTS_MADE_SQL,
    ingest.product_ingest_fresh: ingest_sql.FRESH_CRAWL_SQL,
    ingest.product_ingest_resume: ingest_sql.RESUMED_CRAWL_SQL,
    ingest.product_ingest_restart: ingest_sql.FINISHED_FOLDER_SQL,
    ingest.failed_id_retry: ingest_sql.RETRIED_FAILURES_SQL,
    worklist.id_list_scan: worklist_sql.LINE_VERDICTS_SQL,
    worklist.failure_log_scan: worklist_sql.FAILURE_SUMMARY_SQL,
    worklist.completed_ids: worklist_sql.COMPLETED_IDS_SQL,
    worklist.id_block_page: worklist_sql.NEXT_BLOCK_SQL,
    worklist.pending_ids: worklist_sql.PENDING_LINES_SQL,
    worklist.ingest_reconciliation: worklist_sql.RECONCILIATION_SQL,
    store.batch_file_scan: store_sql.BATCH_PRODUCTS_SQL,
    store.folder_resume_points: store_sql.RESUME_POINTS_SQL,
    store.batch_integrity_audit: store_sql.BATCH_AUDIT_SQL,
    store.store_compaction: store_sql.COMPACTED_STORE_SQL,
    store.crawl_folder_merge: store_sql.MERGED_FOLDERS_SQL,
    products.product_extract: products_sql.EXTRACTED_PRODUCTS_SQL,
    products.product_store_upsert: products_sql.REFRESHED_CATALOG_SQL,
    products.product_price_history: products_sql.PRICE_HISTORY_SQL,
    products.response_schema_drift: products_sql.RESPONSE_SHAPES_SQL,
    products.product_alias_resolution: products_sql.RESOLVED_ALIASES_SQL,
    images.image_download_list: images_sql.DISTINCT_IMAGES_SQL,
    images.product_image_groups: images_sql.VARIANT_GROUPS_SQL,
    retries.attempt_class_and_backoff: retries_sql.CLASSES_AND_BACKOFF_SQL,
    retries.retry_resolve: retries_sql.OUTCOMES_SQL,
    retries.retry_limit_curve: retries_sql.ATTEMPT_LIMIT_CURVE_SQL,
    retries.backoff_compliance: retries_sql.EARLY_RETRIES_SQL,
    traffic.request_concurrency_peaks: traffic_sql.CONCURRENCY_PEAKS_SQL,
    history.ingest_run_report: history_sql.RUN_SUMMARIES_SQL,
    history.ingest_batch_report: history_sql.BATCH_SUMMARIES_SQL,
    history.ingest_run_history: history_sql.RUN_HISTORY_SQL,
    history.crash_loops: history_sql.CRASH_LOOPS_SQL,
    deliveries.movie_delivery_preview: deliveries_sql.CORRECTIONS_SQL,
    history.crawl_throughput: history_sql.DAILY_THROUGHPUT_SQL,
    freshness.vanished_products: freshness_sql.VANISHED_PRODUCTS_SQL,
    freshness.recrawl_plan: freshness_sql.RECRAWL_ORDER_SQL,
    catalog.stream_high_rated_feed: catalog_sql.HIGH_RATED_FEED_SQL,
    catalog.stream_genre_totals: catalog_sql.GENRE_TOTALS_SQL,
    catalog.stream_top_profit: catalog_sql.CURRENT_TOP_PROFIT_SQL,
    id_feed.stream_pending_ids: id_feed_sql.WORK_QUEUE_SQL,
    request_log.stream_lookup_outcomes: request_log_sql.LOOKUP_OUTCOMES_SQL,
    request_log.stream_latest_products: request_log_sql.LATEST_PRODUCTS_SQL,
    request_log.stream_request_health: request_log_sql.REQUEST_HEALTH_SQL,
    request_log.stream_throttle_episodes: request_log_sql.THROTTLE_EPISODES_SQL,
    catalog_steps.all_profits: catalog_steps_sql.ALL_PROFITS_SQL,
    catalog_steps.catalog_export: catalog_steps_sql.CATALOG_EXPORT_SQL,
    catalog_steps.delivered_genre_counts: catalog_steps_sql.DELIVERED_GENRE_COUNTS_SQL,
    catalog_steps.delivered_lines: catalog_steps_sql.DELIVERED_LINES_SQL,
    catalog_steps.delivered_revenue: catalog_steps_sql.DELIVERED_REVENUE_SQL,
    catalog_steps.delivered_top_profit: catalog_steps_sql.DELIVERED_TOP_PROFIT_SQL,
    catalog_steps.extreme_revenue_records: catalog_steps_sql.EXTREME_REVENUE_RECORDS_SQL,
    catalog_steps.first_dates: catalog_steps_sql.FIRST_DATES_SQL,
    catalog_steps.high_rated_records: catalog_steps_sql.HIGH_RATED_RECORDS_SQL,
    catalog_steps.highest_revenue_record: catalog_steps_sql.HIGHEST_REVENUE_RECORD_SQL,
    catalog_steps.lowest_revenue_record: catalog_steps_sql.LOWEST_REVENUE_RECORD_SQL,
    catalog_steps.most_credited_actor: catalog_steps_sql.MOST_CREDITED_ACTOR_SQL,
    catalog_steps.most_credited_director: catalog_steps_sql.MOST_CREDITED_DIRECTOR_SQL,
    catalog_steps.name_lists: catalog_steps_sql.NAME_LISTS_SQL,
    catalog_steps.numeric_fields: catalog_steps_sql.NUMERIC_FIELDS_SQL,
    catalog_steps.records_by_release: catalog_steps_sql.DATED_RECORDS_SQL,
    catalog_steps.records_with_known_money: catalog_steps_sql.POSITIVE_FINANCIALS_SQL,
    catalog_steps.release_dates: catalog_steps_sql.RELEASE_DATES_SQL,
    catalog_steps.whole_amounts: catalog_steps_sql.INTEGER_AMOUNTS_SQL,
    crawl_steps.answer_descriptions: crawl_steps_sql.RESPONSE_DESCRIPTIONS_SQL,
    crawl_steps.answer_images: crawl_steps_sql.RESPONSE_IMAGES_SQL,
    crawl_steps.batch_durations: crawl_steps_sql.BATCH_DURATIONS_SQL,
    crawl_steps.batch_fill: crawl_steps_sql.BATCH_FILL_SQL,
    crawl_steps.failure_export: crawl_steps_sql.FAILURE_EXPORT_SQL,
    crawl_steps.first_block: crawl_steps_sql.FIRST_BLOCK_SQL,
    crawl_steps.line_ids: crawl_steps_sql.LINE_IDS_SQL,
    crawl_steps.outcomes_by_run: crawl_steps_sql.OUTCOMES_BY_RUN_SQL,
    crawl_steps.planned_batches: crawl_steps_sql.PLANNED_BATCHES_SQL,
    crawl_steps.request_classes: crawl_steps_sql.REQUEST_CLASSES_SQL,
    crawl_steps.request_urls: crawl_steps_sql.REQUEST_URLS_SQL,
    crawl_steps.routed_outcomes: crawl_steps_sql.ROUTED_OUTCOMES_SQL,
    crawl_steps.standard_file_names: crawl_steps_sql.STANDARD_FILE_NAMES_SQL,
    crawl_steps.store_export: crawl_steps_sql.STORE_EXPORT_SQL,
    crawl_steps.store_resume_point: crawl_steps_sql.STORE_RESUME_POINT_SQL,
    crawl_steps.waits_due: crawl_steps_sql.BACKOFF_DELAYS_SQL,
    history.full_run_history: history_sql.FULL_RUN_HISTORY_SQL,
    id_feed.resumed_ingest_stream: id_feed_sql.RESUMED_STREAM_SQL,
    exports.movie_exports_as_delivered: exports_sql.DELIVERED_EXPORTS_SQL,
    handover.crawl_folder_export: handover_sql.EXPORTED_CRAWL_SQL,
    price_index.shop_price_index: price_index_sql.PRICE_INDEX_SQL,
    deliveries.movie_files_consolidate: deliveries_sql.CONSOLIDATED_FILE_SQL,
    request_log.stream_retry_queue: request_log_sql.RETRY_QUEUE_SQL,
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield a comparison future per selected job. Jobs run concurrently, as query planning dominates."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare_with_sql(job):
        assert_matches_sql(job(spark, data_dir), JOBS[job], data_dir)

    with like_large_data(spark) if request.param == "awkward_dir" else nullcontext():
        pool = ThreadPoolExecutor(6)
        yield {job: pool.submit(compare_with_sql, job) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
