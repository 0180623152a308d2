"""Physical-plan properties the queries rely on for speed at scale."""

from __future__ import annotations

import contextlib
import io

from pulsekit.plans.loans import queries as loans
from pulsekit.plans.loans.model import LoanModel
from pulsekit.plans.sensors import queries as sensors
from pulsekit.plans.streams import queries as streams


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_payload_is_parsed_once(spark, small_dir):
    plan = physical_plan(sensors.silver_readings(spark, small_dir))
    assert plan.count("from_json(") == 1
    assert "Generate inline" in plan


def test_key_dedupe_limits_rows_before_the_shuffle(spark, small_dir):
    plan = physical_plan(loans.clean_loans(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_redelivery_dedupe_is_a_hash_aggregate(spark, small_dir):
    plan = physical_plan(sensors.redelivered_record_dedupe(spark, small_dir))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_window_statistics_aggregate_partially(spark, small_dir):
    plan = physical_plan(sensors.device_stats(spark, small_dir))
    assert "partial_count" in plan and "SortAggregate" not in plan


def test_reports_use_no_nested_loop_joins(spark, small_dir):
    def quality_summary(spark, data_dir):
        return LoanModel.from_tables(spark, data_dir).quality_summary

    for query in (loans.loan_master, loans.loan_share_by_state, loans.loan_totals_reconcile,
                  quality_summary, loans.top_customers):
        plan = physical_plan(query(spark, small_dir))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, query.__name__


def test_scans_read_only_needed_columns(spark, small_dir):
    gold = physical_plan(sensors.device_stats(spark, small_dir))
    record_scans = [line for line in gold.splitlines() if "ReadSchema" in line]
    assert record_scans and all("partition_key" not in l and "arrival_time" not in l for l in record_scans)
    loans_plan = physical_plan(loans.loan_master(spark, small_dir))
    loan_scans = [line for line in loans_plan.splitlines() if "ReadSchema: struct<loan_id" in line]
    # The hot-key count reads the keys only; the join input reads the amount too.
    assert any("loan_amount" not in line for line in loan_scans)
    assert any("loan_amount" in line for line in loan_scans)


def test_hot_keys_are_salted_in_unbroadcast_joins(spark, small_dir):
    plan = physical_plan(loans.loan_customer(spark, small_dir))
    assert "_salt" in plan and "xxhash64" in plan


def test_late_data_decodes_each_payload_once(spark, small_dir):
    plan = physical_plan(streams.stream_late_data(spark, small_dir))
    assert "from_json(" not in plan
