"""Results do not depend on how many partitions the work is cut into."""

from __future__ import annotations

import pytest

from quayside.plans import customers as C
from quayside.plans import weather as W
from tests.compare import rows_of_spark, key

JOBS = [C.customer_changes, C.income_by_age_backfill, C.customer_current, W.weather_assign_ids,
        W.weather_changes, W.weather_late_messages, W.weather_export_json, C.customer_load_rejects]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_with_other_partitioning(spark, sf_dir, job):
    base = job(spark, sf_dir)
    cols = base.columns
    want = sorted(rows_of_spark(base, cols), key=key)
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = sorted(rows_of_spark(job(spark, sf_dir), cols), key=key)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert got == want
