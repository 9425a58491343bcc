"""Physical plans: filters reach the Parquet scan, only the needed columns
are read, and aggregates are partial before their shuffle."""

from __future__ import annotations

import re

from quayside.plans import customers as C
from quayside.plans import weather as W


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mean_income_pushes_null_filters_and_prunes(spark, sf_dir):
    plan = _plan(C.income_mean_by_age_source(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(age), IsNotNull(income)]" in plan
    assert "ReadSchema: struct<age:int,income:decimal(11,5)>" in plan
    assert "partial_avg" in plan


def test_city_stats_reads_three_columns(spark, sf_dir):
    plan = _plan(W.weather_city_stats(spark, sf_dir))
    assert "ReadSchema: struct<city:string,temperature:double,timestamp:timestamp_ntz>" in plan
    assert "PushedFilters: [IsNotNull(city)]" in plan


def test_latest_per_city_pre_aggregates_before_shuffle(spark, sf_dir):
    plan = _plan(W.weather_latest_per_city(spark, sf_dir))
    assert "partial_max_by" in plan


def test_decode_has_no_python_in_plan(spark, sf_dir):
    plan = _plan(W.weather_decode(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Generate inline" in plan


def test_valid_messages_are_checked_once(spark, sf_dir):
    """Choosing the valid messages reads the outcome of the checks instead of repeating them."""
    plan = _plan(W.weather_decode(spark, sf_dir))
    assert plan.count("SchemaOfVariant.schemaOfVariant(") == len(W.MESSAGE_FIELDS)


def test_numbering_shuffles_messages_once(spark, sf_dir):
    """Copies are dropped and ids counted in the same blocks of offsets."""
    plan = _plan(W.weather_assign_ids(spark, sf_dir)).split("Initial Plan")[0]
    assert set(re.findall(r"hashpartitioning\((\w+)#", plan)) == {"block"}
