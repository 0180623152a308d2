"""Streaming behaviour: watermark lateness, restarts, sinks and alert delivery."""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.request

import pytest

from pulsekit.operators import alerts, lateness
from pulsekit.operators.windows import GOLD_COLUMNS
from pulsekit.streaming import jobs

BASE = dt.datetime(2026, 2, 2, 0, 0, 0)
SILVER_DDL = (
    "device_id STRING, event_time_ms BIGINT, event_timestamp TIMESTAMP, event_date DATE, "
    "event_hour INT, temperature DOUBLE, humidity DOUBLE, air_quality DOUBLE, light DOUBLE, "
    "loudness DOUBLE"
)


def silver_rows(spark, minutes):
    rows = []
    for m in minutes:
        ts = BASE + dt.timedelta(minutes=m)
        ms = int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        rows.append(("d1", ms, ts, ts.date(), ts.hour, 20.0, 50.0, 1.0, 1.0, 1.0))
    return spark.createDataFrame(rows, SILVER_DDL)


def failing_sender(alerts):
    # Stands in for a webhook that is down.
    raise RuntimeError("webhook unreachable")


def test_webhook_sender_retries_then_fails(monkeypatch):
    calls = []

    def refuse(request, timeout):
        calls.append((timeout, request.get_header("Idempotency-key")))
        raise OSError("connection refused")

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    sender = alerts.WebhookSender("http://alerts.invalid/hook", attempts=3, backoff=0.0)
    with pytest.raises(RuntimeError):
        sender([("d1|2026-02-02 00:00:00", '{"text": "x"}')])
    assert calls == [(5.0, "d1|2026-02-02 00:00:00")] * 3


def test_watermark_drops_match_simulation(spark):
    # Made-up readings: (event minute, arrival second) pairs, some far behind.
    events = [(1, 5), (2, 6), (16, 25), (3, 40), (6, 41), (17, 55), (0, 70), (30, 90), (12, 95), (21, 100)]
    rows = []
    for i, (minute, arrival) in enumerate(events):
        ts = BASE + dt.timedelta(minutes=minute)
        rows.append(("d1", ts, BASE + dt.timedelta(seconds=arrival), float(i)))
    df = spark.createDataFrame(rows, "device_id STRING, event_timestamp TIMESTAMP, arrival_time TIMESTAMP, temperature DOUBLE")
    got = sorted(r.event_timestamp for r in lateness.watermark_drops(df).collect())

    batches = {}
    for _, ts, arrival, _ in rows:
        batches.setdefault(int((arrival - BASE).total_seconds() // 10), []).append(ts)
    expected, seen_max = [], None
    for b in sorted(batches):
        mark = None if seen_max is None else seen_max - dt.timedelta(minutes=10)
        for ts in batches[b]:
            start = ts - dt.timedelta(minutes=ts.minute % 5, seconds=ts.second)
            if mark is not None and start + dt.timedelta(minutes=5) <= mark:
                expected.append(ts)
        seen_max = max([seen_max] * (seen_max is not None) + batches[b])
    assert got == sorted(expected) and got
    summary = lateness.late_drops_by_device(lateness.watermark_drops(df)).collect()
    assert [(r.device_id, r.dropped_readings) for r in summary] == [("d1", len(expected))]
    assert summary[0].max_behind_ms > 0


def test_source_options_from_environment(monkeypatch):
    # Made-up credentials for the test.
    monkeypatch.setenv("PULSEKIT_SOURCE_AWSACCESSKEY", "example-key")
    monkeypatch.setenv("PULSEKIT_SOURCE_STREAMNAME", "sensors")
    options = jobs.options_from_env()
    assert options["awsaccesskey"] == "example-key" and options["streamname"] == "sensors"


def test_alert_keys_fit_a_header():
    assert alerts.alert_key("ä\nb", 1_770_000_000_000.0) == "%C3%A4%0Ab|1770000000000"
    assert alerts.alert_key(None, None) == "None|null"
