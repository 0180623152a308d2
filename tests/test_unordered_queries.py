"""Queries with approximate or open-ended results, checked against brute force."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from pulsekit.plans.loans import queries as loans
from pulsekit.plans.sensors import queries as sensors
from pulsekit.plans.streams import queries as streams


def test_distinct_devices_per_day_within_five_percent(spark, mid_dir):
    silver = sensors.silver_readings(spark, mid_dir)
    exact = {
        r.event_date: (r.n, r.d)
        for r in silver.groupBy("event_date").agg(
            F.count(F.lit(1)).alias("n"), F.countDistinct("device_id").alias("d")
        ).collect()
    }
    got = sensors.approx_distinct_devices_by_day(spark, mid_dir).collect()
    assert {r.event_date for r in got} == set(exact)
    for r in got:
        n, d = exact[r.event_date]
        assert r.readings == n and abs(r.devices - d) <= 0.05 * d


def test_z_score_quantiles_within_rank_error(spark, mid_dir):
    scores = sorted(r[0] for r in sensors.device_stats(spark, mid_dir).select("temperature_z_score").collect())
    n = len(scores)
    row = sensors.approx_z_score_quantiles(spark, mid_dir).collect()[0]
    assert row.windows == n
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = [i + 1 for i, v in enumerate(scores) if v == value]
        assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_previews_are_sub_multisets(spark, small_dir):
    silver = Counter(map(tuple, sensors.silver_readings(spark, small_dir).collect()))
    preview = Counter(map(tuple, sensors.preview_rows(spark, small_dir).collect()))
    assert sum(preview.values()) == min(20, sum(silver.values()))
    assert all(silver[row] >= k for row, k in preview.items())
    master = {r.loan_id: tuple(r) for r in loans.loan_master(spark, small_dir).collect()}
    shown = loans.preview_master_rows(spark, small_dir).collect()
    assert len(shown) == min(20, len(master)) and len({r.loan_id for r in shown}) == len(shown)
    assert all(master[r.loan_id] == tuple(r) for r in shown)
