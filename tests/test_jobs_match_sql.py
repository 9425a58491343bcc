"""Each job against the DuckDB statement that states its result, at sf0.01
and on the table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quayside.plans import customers as C
from quayside.plans import topics as TP
from quayside.plans import weather as W
from tests.compare import assert_same_rows, duck

CASES = [
    (C.customer_source_load, C.ACCEPTED_CUSTOMERS_SQL),
    (C.customer_source_clustered, C.ACCEPTED_CUSTOMERS_SQL),
    (C.customer_load_rejects, C.REJECTED_CUSTOMERS_SQL),
    (C.customer_key_conflicts, C.CUSTOMER_KEY_CONFLICTS_SQL),
    (C.customer_source_scan, C.ALL_CUSTOMER_ROWS_SQL),
    (C.drop_incomplete_customers, C.COMPLETE_CUSTOMER_ROWS_SQL),
    (C.income_mean_by_age_source, C.MEAN_INCOME_BY_AGE_SQL),
    (C.customer_profile_by_age, C.CUSTOMER_PROFILE_BY_AGE_SQL),
    (C.customer_message_text, C.MESSAGE_TEXT_SQL.format(table="customer_messages")),
    (C.customer_fields_extract, C.CUSTOMER_CAPTURES_SQL),
    (C.customer_fields_roundtrip, C.CUSTOMER_ROUNDTRIP_SQL),
    (C.customer_conform, C.CUSTOMER_CONFORM_SQL),
    (C.customer_ingest, C.STORED_CUSTOMERS_SQL),
    (C.customer_message_defects, C.CUSTOMER_MESSAGE_DEFECTS_SQL),
    (C.customer_current, C.CUSTOMER_CURRENT_SQL),
    (C.customer_current_as_of, C.CUSTOMER_AS_OF_SQL),
    (C.customer_changes, C.CUSTOMER_CHANGES_SQL),
    (C.income_by_age_backfill, C.INCOME_BY_AGE_BACKFILL_SQL),
    (C.income_by_age, C.INCOME_BY_AGE_SQL),
    (C.income_refresh_on_change, C.INCOME_REFRESHED_ON_CHANGE_SQL),
    (C.customer_publish_changes, C.CUSTOMER_PUBLISHED_CHANGES_SQL),
    (C.income_versions_compact, C.INCOME_VERSIONS_COMPACT_SQL),
    (C.income_current, C.CURRENT_INCOME_BY_AGE_SQL),
    (C.income_versions_as_of, C.INCOME_VERSIONS_AS_OF_SQL),
    (C.income_version_changes, C.INCOME_VERSION_CHANGES_SQL),
    (C.customer_feed, C.CUSTOMER_FEED_SQL),
    (TP.topic_offsets_report, TP.TOPIC_OFFSETS_SQL),
    (TP.topic_hourly_rates, TP.TOPIC_HOURLY_RATES_SQL),
    (TP.topic_consumer_lag, TP.TOPIC_CONSUMER_LAG_SQL),
    (W.weather_message_text, C.MESSAGE_TEXT_SQL.format(table="weather_messages")),
    (W.weather_decode, W.VALID_WEATHER_MESSAGES_SQL),
    (W.weather_decode_rejects, W.REJECTED_WEATHER_MESSAGES_SQL),
    (W.weather_assign_ids, W.WEATHER_IDS_SQL),
    (W.weather_flatten, W.FLAT_REPLIES_SQL),
    (W.weather_poll_errors, W.POLL_ERRORS_SQL),
    (W.weather_round_coverage, W.ROUND_COVERAGE_SQL),
    (W.weather_responses_once, W.FIRST_REPLY_PER_ROUND_SQL),
    (W.weather_late_messages, W.LATE_WEATHER_MESSAGES_SQL),
    (W.city_key_audit, W.CITY_KEY_AUDIT_SQL),
    (W.weather_store_scan, W.STORE_ROWS_SQL),
    (W.weather_export_json, W.EXPORTED_STORE_SQL),
    (W.weather_export_jsonl, W.EXPORTED_STORE_SQL),
    (W.weather_store_by_date, W.STORE_BY_DATE_SQL),
    (W.weather_latest_per_city, W.LATEST_PER_CITY_SQL),
    (W.weather_city_stats, W.CITY_STATS_SQL),
    (W.weather_daily_city_stats, W.DAILY_CITY_STATS_SQL),
    (W.weather_changes, W.WEATHER_CHANGES_SQL),
    (W.weather_city_outages, W.CITY_OUTAGES_SQL),
    (W.weather_hourly_series, W.HOURLY_SERIES_SQL),
    (W.weather_recover_outages, W.RECOVERED_OUTAGES_SQL),
    (W.weather_condition_counts, W.CONDITION_COUNTS_SQL),
    (W.weather_with_city, W.STORE_WITH_CITY_SQL),
    (W.weather_city_stats_stream, W.CITY_STATS_STREAM_SQL),
    (W.weather_hourly_stream, W.HOURLY_CITY_STATS_SQL),
]


@pytest.mark.parametrize("variant", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, variant, job, sql):
    tables = os.path.join(data_root, variant)
    if not os.path.isdir(tables):
        pytest.skip(f"no {variant} tables")
    assert_same_rows(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("variant", ["sf0.01", "odd"])
def test_published_replies_match_sql(spark, data_root, variant):
    tables = os.path.join(data_root, variant)
    cols = ["fetch_id", "city", "temperature", "condition"]
    assert_same_rows(W.weather_poll_publish(spark, tables), duck(tables), W.PUBLISHED_REPLIES_SQL, cols)


@pytest.mark.parametrize("variant", ["sf0.01", "odd"])
def test_weather_feed_exports_store_plus_published(spark, data_root, variant):
    tables = os.path.join(data_root, variant)
    con = duck(tables)
    got = W.weather_feed(spark, tables)
    old = got.where(F.col("id") <= W.max_store_id(W.store_table(spark, tables)))
    assert_same_rows(old, con, W.EXPORTED_STORE_SQL)
    new = got.where(F.col("id") > W.max_store_id(W.store_table(spark, tables)))
    assert_same_rows(new, con, W.PUBLISHED_REPLIES_SQL, ["city", "temperature", "condition"])
    ids = sorted(r.id for r in new.select("id").collect())
    assert ids == list(range(ids[0], ids[0] + len(ids)))
