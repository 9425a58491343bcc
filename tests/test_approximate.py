"""Approximate aggregates within their stated error bounds, checked against
exact answers computed with plain Python."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb

from quayside.plans import customers as C
from quayside.plans import weather as W


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return ranks and min(abs(r - target) for r in ranks) <= slack


def test_temperature_quantiles_within_rank_error(spark, sf_dir):
    store = os.path.join(sf_dir, "weather_store.parquet")
    groups = defaultdict(list)
    for city, t in duckdb.sql(f"SELECT city, temperature FROM '{store}' "
                              "WHERE city IS NOT NULL AND temperature IS NOT NULL").fetchall():
        groups[city].append(t)
    for row in W.weather_temperature_quantiles_approx(spark, sf_dir).collect():
        vals = groups[row.city]
        assert row.temps == len(vals)
        for q, est in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            assert _rank_ok(vals, est, q), (row.city, q)


def test_income_quantiles_within_rank_error(spark, sf_dir):
    stored = C.stored_customers(spark, C.landed_topic(sf_dir)).where("Age IS NOT NULL AND Income IS NOT NULL")
    groups = defaultdict(list)
    for r in stored.collect():
        groups[r.Age].append(r.Income)
    for row in C.income_quantiles_by_age_approx(spark, sf_dir).collect():
        vals = groups[row.Age]
        assert row.rows == len(vals)
        for q, est in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            assert _rank_ok(vals, est, q)


def test_distinct_counts_within_two_percent(spark, sf_dir):
    exact = C.stored_customers(spark, C.landed_topic(sf_dir)).where("Number IS NOT NULL") \
        .select("Number").distinct().count()
    est = C.customer_distinct_approx(spark, sf_dir).first().numbers
    assert abs(est - exact) <= 0.02 * exact
    store = os.path.join(sf_dir, "weather_store.parquet")
    per_day = dict(duckdb.sql(f"SELECT CAST(timestamp AS DATE), count(DISTINCT city) FROM '{store}' "
                              "GROUP BY 1").fetchall())
    for row in W.weather_distinct_cities_approx(spark, sf_dir).collect():
        assert abs(row.cities - per_day[row.day]) <= 0.02 * per_day[row.day]
