"""Edge cases of decoding, validation and window scoring on rows built here."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from pulsekit.operators import anomalies, readings, windows
from pulsekit.operators.alerts import alert_messages

T0 = 1_770_000_000_000 - (1_770_000_000_000 % 300_000)


# Every payload in this file is made up for the test; several are
# deliberately malformed or mistyped JSON.


def records(spark, payloads):
    return spark.createDataFrame([(p,) for p in payloads], "data BINARY")


def reading(ms=T0, temp=20.0, hum=50.0, aq=1.0, light=1.0, loud=1.0, dev="d1") -> bytes:
    return json.dumps(
        {"event_time": ms, "temperature": temp, "humidity": hum, "air_quality": aq,
         "light": light, "loudness": loud, "device_id": dev}
    ).encode()


def decode_one(spark, payload: bytes):
    return readings.decode_json_events(records(spark, [payload])).collect()[0]


@pytest.mark.parametrize(
    "payload",
    [b"{bad", b'[{"temperature": 1}]', b"null", b"", b"  ", b"5", b'"x"', b'{"temperature": 1} x'],
)
def test_non_objects_decode_to_all_null(spark, payload):
    assert all(v is None for v in decode_one(spark, payload))


def test_field_types(spark):
    row = decode_one(spark, b'{"temperature": "2.5", "event_time": 1.5, "device_id": 7, "humidity": 3}')
    assert row.temperature is None and row.event_time is None
    assert row.device_id == "7" and row.humidity == 3.0
    row = decode_one(spark, b'{"Temperature": 3, "light": NaN, "device_id": "a\\u002db"}')
    assert row.temperature is None and math.isnan(row.light) and row.device_id == "a-b"


@pytest.mark.parametrize(
    "payload",
    [
        b"{'temperature': 5}",
        b'{"temperature": 1}{"temperature": 2}',
        b'{"temperature": 1} junk}',
        b'{"temperature": 1},{"temperature": 2}',
        b'{"temperature": 1}],[{"temperature": 2}',
        b'{"temperature": +INF}x',
    ],
)
def test_more_or_less_than_one_object_decodes_to_null(spark, payload):
    assert all(v is None for v in decode_one(spark, payload))


def test_brackets_inside_an_object_are_fine(spark):
    row = decode_one(spark, b' {"temperature": 1, "tags": [1, 2], "device_id": "a]b"}')
    assert (row.temperature, row.device_id) == (1.0, "a]b")
    row = decode_one(spark, b'{"light": NaN, "tags": [{"x": 1}], "humidity": 2}')
    assert math.isnan(row.light) and row.humidity == 2.0


def test_nearly_constant_window_is_normal(spark):
    """Differences beyond six decimals count in the mean as in the deviation."""
    temps = [21.2999994] * 99 + [21.29999939]
    payloads = [reading(ms=T0 + i * 1000, temp=t) for i, t in enumerate(temps)]
    row = windows.device_stats(silver_of(spark, payloads)).collect()[0]
    assert row.status == "NORMAL" and 0 < row.temperature_z_score < 0.2


def test_constant_windows_have_no_deviation(spark):
    payloads = [reading(ms=T0 + i * 100, temp=21.3 + i // 500 * 0.1, dev=f"d{i // 500}") for i in range(2000)]
    rows = windows.device_stats(silver_of(spark, payloads).repartition(7)).collect()
    assert len(rows) == 4 and all(r.std_temperature == 0 and r.temperature_z_score == 0 for r in rows)


def test_quoted_special_numbers_and_non_text_ids_are_null(spark):
    row = decode_one(spark, b'{"temperature": "NaN", "humidity": "Infinity", "light": -Infinity, "device_id": true}')
    assert row.temperature is None and row.humidity is None and row.light is None
    assert row.device_id is None
    assert decode_one(spark, b'{"device_id": {"a": 1}}').device_id is None
    assert decode_one(spark, b'{"device_id": "true"}').device_id == "true"
    assert decode_one(spark, b'{"device_id": "{x"}').device_id == "{x"
    assert decode_one(spark, b'{"device_id": 7.50}').device_id == "7.50"
    assert decode_one(spark, b'{"device_id": -1e3, "light": 2}').device_id == "-1e3"
    assert decode_one(spark, b'{"light": 2, "device_id": "7"}\n\t ').device_id == "7"


def test_pretty_printed_payload(spark):
    row = decode_one(spark, b'{\n "event_time": 5,\n "loudness": 1.25\n}')
    assert row.event_time == 5 and row.loudness == 1.25


def test_unusable_times_dropped_without_error(spark):
    payloads = [reading(ms=2**63 - 1), reading(ms=T0), reading(ms=1_770_000_000), b'{"temperature": 1}']
    out = readings.normalize_event_time(readings.decode_json_events(records(spark, payloads))).collect()
    assert sorted(r.event_time_ms for r in out) == [1_770_000_000, T0]
    seconds = [r for r in out if r.event_time_ms == 1_770_000_000][0]
    assert seconds.event_timestamp.year == 1970


def test_nested_fields_do_not_change_outer_ones(spark):
    assert decode_one(spark, b'{"meta": {"device_id": 5}, "device_id": 7.50}').device_id == "7.50"
    assert decode_one(spark, b'{"device_id": true, "meta": {"device_id": "x"}}').device_id is None
    assert math.isnan(decode_one(spark, b'{"light": NaN, "meta": {"light": "x"}}').light)
    assert decode_one(spark, b'{"light": "NaN", "meta": {"light": NaN}}').light is None


def test_device_id_trimming(spark):
    payloads = [reading(dev=None), reading(dev="  "), reading(dev=" a "), reading(dev="\ta")]
    out = readings.clean_device_id(readings.decode_json_events(records(spark, payloads)))
    assert sorted(r.device_id for r in out.collect()) == ["\ta", "a"]


def test_sensor_bounds(spark):
    kept = [reading(temp=-20), reading(temp=80), reading(hum=0), reading(hum=100),
            reading(light=0), reading(light=float("nan"))]
    dropped = [reading(temp=80.01), reading(temp=float("nan")), reading(hum=float("nan")),
               reading(aq=None), reading(loud=-0.5)]
    out = readings.filter_sensor_ranges(readings.decode_json_events(records(spark, kept + dropped)))
    assert out.count() == len(kept)


def test_time_parts_ignore_session_time_zone(spark):
    ms = 1_770_076_799_999  # 2026-02-02 23:59:59.999 UTC
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = readings.silver_readings(readings.decode_json_events(records(spark, [reading(ms=ms)]))).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.event_date == dt.date(2026, 2, 2) and row.event_hour == 23


def test_silver_rejects_name_first_failing_rule(spark):
    df = spark.createDataFrame(
        [("1", "s", reading(ms=None, dev=None)), ("2", "s", reading(dev=" ")),
         ("3", "s", reading(temp=99, hum=-1)), ("4", "s", reading(loud=-1)), ("5", "s", reading()),
         ("6", "s", b"{bad")],
        "sequence_number STRING, shard_id STRING, data BINARY",
    )
    got = {r.sequence_number: r.reason for r in readings.silver_rejects(df).collect()}
    assert got == {"1": "event_time", "2": "device_id", "3": "temperature", "4": "loudness", "6": "event_time"}


def silver_of(spark, payloads):
    return readings.silver_readings(readings.decode_json_events(records(spark, payloads)))


def test_window_boundaries(spark):
    out = windows.tumbling_window(silver_of(spark, [reading(ms=T0 + 299_999), reading(ms=T0 + 300_000)]))
    starts = sorted(r.window_start for r in out.collect())
    assert starts[1] - starts[0] == dt.timedelta(minutes=5)
    assert all(r.window_end - r.window_start == dt.timedelta(minutes=5) for r in out.collect())


def gold_of(spark, temps):
    payloads = [reading(ms=T0 + i * 1000, temp=t) for i, t in enumerate(temps)]
    return windows.device_stats(silver_of(spark, payloads)).collect()[0]


def test_spike_scores_sqrt_ten(spark):
    g = gold_of(spark, [20.0] * 10 + [53.0])
    assert g.avg_temperature == pytest.approx(23.0)
    assert g.std_temperature == pytest.approx(math.sqrt(90))
    assert g.temperature_z_score == pytest.approx(math.sqrt(10))
    assert g.is_anomaly and g.status == "ANOMALY"


def test_cold_dip_is_not_flagged(spark):
    g = gold_of(spark, [20.0] * 10 + [-13.0])
    assert g.avg_temperature == pytest.approx(17.0)
    assert g.temperature_z_score == pytest.approx(0.316228, abs=1e-6)
    assert not g.is_anomaly and g.status == "NORMAL"


def test_eight_readings_cannot_flag(spark):
    g = gold_of(spark, [20.0] * 8 + [60.0])
    assert g.temperature_z_score == pytest.approx(math.sqrt(8))
    assert not g.is_anomaly


@pytest.mark.parametrize("temps", [[21.5], [19.25] * 7])
def test_constant_or_single_reading_scores_zero(spark, temps):
    g = gold_of(spark, temps)
    assert g.std_temperature == 0.0 and g.temperature_z_score == 0.0 and g.status == "NORMAL"


def test_nan_sensor_makes_its_mean_nan(spark):
    payloads = [reading(ms=T0, light=float("nan")), reading(ms=T0 + 1, light=2.0)]
    g = windows.device_stats(silver_of(spark, payloads)).collect()[0]
    assert math.isnan(g.avg_light) and g.avg_loudness == 1.0


def test_timeline_matches_sorted_order(spark, small_dir):
    from pulsekit.plans.sensors import queries

    flagged = queries.anomalous_windows(spark, small_dir)
    got = [(r.position, r.device_id, r.window_start) for r in anomalies.anomaly_timeline(flagged).collect()]
    expected = sorted((r.window_start, r.device_id) for r in flagged.collect())
    assert sorted(got) == [(i + 1, d, w) for i, (w, d) in enumerate(expected)]


def test_alert_text_lines(spark):
    row = spark.createDataFrame(
        [("d1", dt.datetime(2026, 2, 3, 4, 5, 6, 789000), dt.datetime(2026, 2, 3, 4, 10, 6), 2.675, 23.0, None, "ANOMALY")],
        "device_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, avg_temperature DOUBLE, "
        "avg_humidity DOUBLE, temperature_z_score DOUBLE, status STRING",
    )
    msg = alert_messages(row, F.lit(dt.datetime(2026, 2, 9))).collect()[0]
    assert msg.text.split("\n") == [
        "🚨 *IoT Sensor Anomaly Detected!*",
        "*Device:* d1",
        "*Window:* 2026-02-03 04:05:06 → 2026-02-03 04:10:06",
        "*Avg Temp:* 2.68 °C",
        "*Avg Humidity:* 23.0%",
        "*Z-Score:* null",
        "*Status:* ANOMALY",
    ]
    assert json.loads(msg.body) == {"text": msg.text}


def test_exact_window_mean_ignores_partitioning(spark):
    temps = [20.01, 30.02, 25.37, 26.38, 21.1, 29.99, 24.24] * 20
    payloads = [reading(ms=T0 + i * 100, temp=t) for i, t in enumerate(temps)]
    silver = silver_of(spark, payloads)
    means = {
        windows.device_stats(silver.repartition(n)).collect()[0].avg_temperature for n in (1, 3, 7, 16)
    }
    assert len(means) == 1


def test_numbering_with_one_hot_time(spark):
    hot = dt.datetime(2026, 2, 3, 10, 0)
    rows = [(hot, f"dev-{i:04d}") for i in range(600)]
    rows += [(hot + dt.timedelta(minutes=5 * k), "dev-0001") for k in range(1, 40)]
    rows += [(hot - dt.timedelta(minutes=5 * k), "dev-0002") for k in range(1, 40)]
    df = spark.createDataFrame(rows, "window_start TIMESTAMP, device_id STRING").repartition(7)
    got = anomalies.number_in_order(df, ["window_start", "device_id"]).collect()
    expected = sorted(rows)
    assert sorted((r.position, r.window_start, r.device_id) for r in got) == [
        (i + 1, w, d) for i, (w, d) in enumerate(expected)
    ]


def test_alert_numbers_print_without_exponent(spark):
    from pulsekit.operators.alerts import two_decimals

    values = [1e7, 123456789.125, 22.4, 23.0, -0.001, 2.675, None]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = [r[0] for r in df.select(two_decimals(F.col("x"))).collect()]
    # Decimal rounding has no negative zero: -0.001 prints 0.0.
    assert got == ["10000000.0", "123456789.13", "22.4", "23.0", "0.0", "2.68", "null"]


def test_windows_before_1970(spark):
    payloads = [reading(ms=-1), reading(ms=-300_000), reading(ms=-300_001), reading(ms=0)]
    out = windows.tumbling_window(silver_of(spark, payloads)).collect()
    starts = sorted(int((r.window_start - dt.datetime(1970, 1, 1)).total_seconds()) for r in out)
    assert starts == [-600, -300, -300, 0]


def test_alert_window_text_ignores_session_time_zone(spark):
    row = spark.createDataFrame(
        [("d1", dt.datetime(2026, 2, 3, 23, 55), dt.datetime(2026, 2, 4, 0, 0), 1.0, 1.0, 1.0, "ANOMALY")],
        "device_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, avg_temperature DOUBLE, "
        "avg_humidity DOUBLE, temperature_z_score DOUBLE, status STRING",
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        text = alert_messages(row, F.lit(dt.datetime(2026, 2, 9))).collect()[0].text
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert "*Window:* 2026-02-03 23:55:00 → 2026-02-04 00:00:00" in text.split("\n")


def test_incidents_join_touching_windows(spark):
    """Made-up windows: a fault across midnight, a gap, and another device at the same time."""
    at = lambda minute: dt.datetime(2026, 2, 3, 23, 50) + dt.timedelta(minutes=minute)
    rows = [("a", at(m), at(m + 5), 2, float(m), 3.0 + m) for m in (0, 5, 10, 20)] + [("b", at(5), at(10), 1, 9.0, 4.0)]
    schema = "device_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, event_count BIGINT, max_temperature DOUBLE, temperature_z_score DOUBLE"
    found = anomalies.anomaly_incidents(spark.createDataFrame(rows, schema)).select("device_id", "windows", "readings", "peak_temperature", "peak_z_score")
    assert sorted(map(tuple, found.collect())) == [("a", 1, 2, 20.0, 23.0), ("a", 3, 6, 10.0, 13.0), ("b", 1, 1, 9.0, 4.0)]
