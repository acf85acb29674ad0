"""Each job against its DuckDB statement on the sf0.01 tables and the odd-rows tables."""
import pytest

from lakeshore.plans import activity, dashboard, deliveries, events, tallies, trip_reports, trips
from tests.compare import same_rows
from tests.conftest import duck

CASES = [
    (trips.staged_yellow_trips, trips.STAGED_YELLOW_TRIPS_SQL),
    (trips.staged_green_trips, trips.STAGED_GREEN_TRIPS_SQL),
    (trips.zone_seed_table, trips.ZONE_SEED_SQL),
    (trips.dim_zones_table, trips.DIM_ZONES_SQL),
    (trips.fact_trips_table, trips.FACT_TRIPS_SQL),
    (trips.monthly_zone_revenue_table, trips.MONTHLY_ZONE_REVENUE_SQL),
    (trips.trip_model_test_report, trips.TRIP_MODEL_TESTS_SQL),
    (trips.fact_tripid_duplicates, trips.FACT_TRIPID_DUPLICATES_SQL),
    (trips.trip_zone_orphans, trips.TRIP_ZONE_ORPHANS_SQL),
    (trips.payment_type_violations, trips.PAYMENT_TYPE_VIOLATIONS_SQL),
    (trips.service_union_common, trips.SERVICE_UNION_COMMON_SQL),
    (trips.trips_per_service, trips.TRIPS_PER_SERVICE_SQL),
    (trips.monthly_revenue_by_zone_id_report, trips.MONTHLY_REVENUE_BY_ZONE_ID_SQL),
    (trips.hourly_revenue_by_zone_report, trips.HOURLY_REVENUE_BY_ZONE_SQL),
    (trip_reports.trips_on_date, trip_reports.TRIPS_ON_DATE_SQL),
    (trip_reports.trips_on_day_of_month, trip_reports.TRIPS_ON_DAY_OF_MONTH_SQL),
    (trip_reports.max_tip_per_day, trip_reports.MAX_TIP_PER_DAY_SQL),
    (trip_reports.max_tip_trips, trip_reports.MAX_TIP_TRIPS_SQL),
    (trip_reports.top_dropoff_from_zone, trip_reports.TOP_DROPOFF_FROM_ZONE_SQL),
    (trip_reports.avg_total_per_route, trip_reports.AVG_TOTAL_PER_ROUTE_SQL),
    (trip_reports.yellow_trips_per_month_label, trip_reports.YELLOW_TRIPS_PER_MONTH_LABEL_SQL),
    (trip_reports.yellow_monthly_backfill, trip_reports.YELLOW_MONTHLY_BACKFILL_SQL),
    (trip_reports.green_monthly_backfill, trip_reports.GREEN_MONTHLY_BACKFILL_SQL),
    (trip_reports.yellow_external_table, trip_reports.YELLOW_EXTERNAL_TABLE_SQL),
    (trip_reports.fhv_year_count, trip_reports.FHV_YEAR_COUNT_SQL),
    (trip_reports.fhv_listed_bases_count, trip_reports.FHV_LISTED_BASES_COUNT_SQL),
    (trip_reports.fhv_excluded_bases, trip_reports.FHV_EXCLUDED_BASES_SQL),
    (trip_reports.fhv_after_date_by_base, trip_reports.FHV_AFTER_DATE_BY_BASE_SQL),
    (trip_reports.fhv_sr_flag_sorted, trip_reports.FHV_SR_FLAG_SORTED_SQL),
    (trip_reports.fhv_distinct_bases, trip_reports.FHV_DISTINCT_BASES_SQL),
    (trip_reports.fhv_trips_per_month_label, trip_reports.FHV_TRIPS_PER_MONTH_LABEL_SQL),
    (trip_reports.fhv_partitioned_clustered, trip_reports.FHV_PARTITIONED_CLUSTERED_SQL),
    (trip_reports.fhv_range_partitioned, trip_reports.FHV_RANGE_PARTITIONED_SQL),
    (trip_reports.fhv_clustered, trip_reports.FHV_CLUSTERED_SQL),
    (trip_reports.fhv_monthly_backfill, trip_reports.FHV_MONTHLY_BACKFILL_SQL),
    (trip_reports.hvfhv_trips_per_day, trip_reports.HVFHV_TRIPS_PER_DAY_SQL),
    (trip_reports.hvfhv_longest_trips, trip_reports.HVFHV_LONGEST_TRIPS_SQL),
    (trip_reports.busiest_base_count, trip_reports.BUSIEST_BASE_COUNT_SQL),
    (trip_reports.busiest_base, trip_reports.BUSIEST_BASE_SQL),
    (trip_reports.top_zone_pairs, trip_reports.TOP_ZONE_PAIRS_SQL),
    (trip_reports.location_pair_counts, trip_reports.LOCATION_PAIR_COUNTS_SQL),
    (trip_reports.hvfhv_license_trips, trip_reports.HVFHV_LICENSE_TRIPS_SQL),
    (trip_reports.hvfhv_base_labels, trip_reports.HVFHV_BASE_LABELS_SQL),
    (events.events_clean_table, events.CLEAN_EVENTS_SQL),
    (events.events_hour_partitioned, events.CLEAN_EVENTS_SQL),
    (events.event_total_count, events.EVENT_TOTAL_COUNT_SQL),
    (events.events_per_hour_by_type_report, events.EVENTS_PER_HOUR_BY_TYPE_SQL),
    (events.events_per_minute_report, events.EVENTS_PER_MINUTE_SQL),
    (events.event_type_share_report, events.EVENT_TYPE_SHARE_SQL),
    (events.events_id_checks, events.EVENTS_ID_CHECKS_SQL),
    (events.events_freshness, events.EVENTS_FRESHNESS_SQL),
    (events.latest_events, events.LATEST_EVENTS_SQL),
    (events.event_arrival_delay, events.EVENT_ARRIVAL_DELAY_SQL),
    (activity.actor_sessions, activity.ACTOR_SESSIONS_SQL),
    (activity.event_volume_monitor, activity.EVENT_VOLUME_MONITOR_SQL),
    (trip_reports.trips_under_way, trip_reports.TRIPS_UNDER_WAY_SQL),
    (deliveries.event_deliveries_merge, deliveries.EVENT_DELIVERIES_MERGE_SQL),
    (dashboard.event_dashboard_refresh, dashboard.EVENT_DASHBOARD_SQL),
    (trips.monthly_service_share_report, trips.MONTHLY_SERVICE_SHARE_SQL),
    (events.commit_count_distribution_report, events.COMMIT_COUNT_DISTRIBUTION_SQL),
    (events.push_commit_stats_report, events.PUSH_COMMIT_STATS_SQL),
    (events.commit_word_table, events.COMMIT_WORD_TABLE_SQL),
    (events.top_commit_words, events.TOP_COMMIT_WORDS_SQL),
    (events.commit_word_count_plain, events.COMMIT_WORD_COUNT_PLAIN_SQL),
    (events.event_flatten_all, events.EVENT_FLATTEN_ALL_SQL),
    (events.event_hourly_ingest, events.EVENT_HOURLY_INGEST_SQL),
    (events.event_hourly_backfill, events.EVENT_HOURLY_BACKFILL_SQL),
    (events.event_load_tolerant, events.EVENT_LOAD_TOLERANT_SQL),
    (tallies.word_tally_totals, tallies.WORD_TALLY_TOTALS_SQL),
    (tallies.word_tally_no_apostrophe, tallies.WORD_TALLY_NO_APOSTROPHE_SQL),
    (tallies.median_country_population, tallies.MEDIAN_COUNTRY_POPULATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_ordered_reports_keep_their_order(spark, sf001):
    rows = trip_reports.fhv_sr_flag_sorted(spark, sf001).collect()
    flags = [r.SR_Flag for r in rows]
    assert flags == sorted(flags, reverse=True)
    rows = trip_reports.fhv_after_date_by_base(spark, sf001).collect()
    bases = [r.dispatching_base_num for r in rows]
    assert bases == sorted(bases, key=lambda b: (b is not None, (b or "").encode()))
    sums = [r.sum_word_count for r in tallies.word_tally_no_apostrophe(spark, sf001).collect()]
    assert sums == sorted(sums, reverse=True)


def test_every_statement_is_compared():
    used = {sql for _, sql in CASES}
    for module in (activity, dashboard, deliveries, events, tallies, trip_reports, trips):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                assert getattr(module, name) in used or any(
                    getattr(module, name) in sql for sql in used), f"{module.__name__}.{name}"
