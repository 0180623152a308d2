"""Reference SQL for the batch sensor queries, written for DuckDB.

Each constant states, over the raw tables registered as views under their
own names, what the sensor query of the same name returns.  Timestamps are
produced as UTC wall-clock values.  Tests compare the Spark queries with
them.
"""

# Decoded payloads (bronze), silver readings and gold windows, shared below.
SENSOR_LAYERS = """
WITH raw AS (
    SELECT sequence_number, shard_id, arrival_time, decode(data) AS txt FROM sensor_records
), obj AS (
    SELECT sequence_number, shard_id, arrival_time,
           CASE WHEN json_valid(txt) THEN txt END AS j0 FROM raw
), typed AS (
    SELECT sequence_number, shard_id, arrival_time,
           CASE WHEN j0 IS NOT NULL AND json_type(j0) = 'OBJECT' THEN j0 END AS j FROM obj
), bronze_ids AS (
    SELECT sequence_number, shard_id, arrival_time,
        CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(j, '$.event_time') AS BIGINT) END AS event_time,
        CASE WHEN json_type(j, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(j, '$.temperature') AS DOUBLE) END AS temperature,
        CASE WHEN json_type(j, '$.humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(j, '$.humidity') AS DOUBLE) END AS humidity,
        CASE WHEN json_type(j, '$.air_quality') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(j, '$.air_quality') AS DOUBLE) END AS air_quality,
        CASE WHEN json_type(j, '$.light') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(j, '$.light') AS DOUBLE) END AS light,
        CASE WHEN json_type(j, '$.loudness') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(j, '$.loudness') AS DOUBLE) END AS loudness,
        CASE WHEN json_type(j, '$.device_id') = 'VARCHAR' THEN json_extract_string(j, '$.device_id')
             WHEN json_type(j, '$.device_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract(j, '$.device_id') AS VARCHAR) END AS device_id
    FROM typed
), bronze AS (
    SELECT event_time, temperature, humidity, air_quality, light, loudness, device_id FROM bronze_ids
), checked AS (
    SELECT *,
        coalesce(event_time BETWEEN -62135596800000 AND 253402300799999, false) AS ok_time,
        coalesce(trim(device_id, ' ') <> '', false) AS ok_device,
        coalesce(temperature >= -20 AND temperature <= 80, false) AS ok_temperature,
        coalesce(humidity >= 0 AND humidity <= 100, false) AS ok_humidity,
        coalesce(air_quality >= 0, false) AS ok_air_quality,
        coalesce(light >= 0, false) AS ok_light,
        coalesce(loudness >= 0, false) AS ok_loudness
    FROM bronze_ids
), silver_ext AS (
    SELECT arrival_time,
           trim(device_id, ' ') AS device_id,
           event_time AS event_time_ms,
           epoch_ms(event_time) AS event_timestamp,
           CAST(epoch_ms(event_time) AS DATE) AS event_date,
           CAST(hour(epoch_ms(event_time)) AS INTEGER) AS event_hour,
           temperature, humidity, air_quality, light, loudness
    FROM checked
    WHERE ok_time AND ok_device AND ok_temperature AND ok_humidity AND ok_air_quality AND ok_light AND ok_loudness
), silver AS (
    SELECT device_id, event_time_ms, event_timestamp, event_date, event_hour,
           temperature, humidity, air_quality, light, loudness FROM silver_ext
), windowed AS (
    SELECT *, event_time_ms - (((event_time_ms % 300000) + 300000) % 300000) AS ws_ms FROM silver
), metrics AS (
    SELECT device_id, epoch_ms(ws_ms) AS window_start, epoch_ms(ws_ms + 300000) AS window_end,
           count(*) AS event_count,
           avg(CAST(temperature AS DECIMAL(16, 13))) AS avg_temperature,
           min(temperature) AS min_temperature,
           max(temperature) AS max_temperature,
           CASE WHEN min(temperature) = max(temperature) THEN 0.0 ELSE stddev_pop(temperature) END AS std_temperature,
           avg(CAST(humidity AS DECIMAL(16, 13))) AS avg_humidity, avg(air_quality) AS avg_air_quality,
           avg(light) AS avg_light, avg(loudness) AS avg_loudness
    FROM windowed GROUP BY device_id, ws_ms
), scored AS (
    SELECT *, CASE WHEN std_temperature > 0 THEN (max_temperature - avg_temperature) / std_temperature
                   ELSE 0.0 END AS temperature_z_score
    FROM metrics
), gold AS (
    SELECT *, abs(temperature_z_score) > 3.0 AS is_anomaly,
           CASE WHEN abs(temperature_z_score) > 3.0 THEN 'ANOMALY' ELSE 'NORMAL' END AS status
    FROM scored
), manual AS (
    SELECT device_id,
           CAST(window_start AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_start,
           CAST(window_end AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_end,
           CAST(event_count AS BIGINT) AS event_count,
           CAST(avg_temperature AS DOUBLE) AS avg_temperature,
           CAST(min_temperature AS DOUBLE) AS min_temperature,
           CAST(max_temperature AS DOUBLE) AS max_temperature,
           CAST(std_temperature AS DOUBLE) AS std_temperature,
           CAST(avg_humidity AS DOUBLE) AS avg_humidity,
           CAST(avg_air_quality AS DOUBLE) AS avg_air_quality,
           CAST(avg_light AS DOUBLE) AS avg_light,
           CAST(avg_loudness AS DOUBLE) AS avg_loudness,
           CAST(temperature_z_score AS DOUBLE) AS temperature_z_score,
           is_anomaly, status
    FROM manual_windows
)
"""

GOLD_COLUMNS = (
    "device_id, window_start, window_end, event_count, avg_temperature, min_temperature, "
    "max_temperature, std_temperature, avg_humidity, avg_air_quality, avg_light, avg_loudness, "
    "temperature_z_score, is_anomaly, status"
)

DECODED_EVENTS = SENSOR_LAYERS + "SELECT * FROM bronze"

EVENT_TIME_NORMALIZED = SENSOR_LAYERS + """
SELECT event_time AS event_time_ms, epoch_ms(event_time) AS event_timestamp,
       temperature, humidity, air_quality, light, loudness, device_id
FROM checked WHERE ok_time
"""

DEVICE_ID_CLEANED = SENSOR_LAYERS + """
SELECT event_time, temperature, humidity, air_quality, light, loudness, trim(device_id, ' ') AS device_id
FROM checked WHERE ok_device
"""

SENSORS_IN_RANGE = SENSOR_LAYERS + """
SELECT event_time, temperature, humidity, air_quality, light, loudness, device_id
FROM checked WHERE ok_temperature AND ok_humidity AND ok_air_quality AND ok_light AND ok_loudness
"""

TIME_PARTS_ADDED = SENSOR_LAYERS + """
SELECT event_time AS event_time_ms, epoch_ms(event_time) AS event_timestamp,
       CAST(epoch_ms(event_time) AS DATE) AS event_date,
       CAST(hour(epoch_ms(event_time)) AS INTEGER) AS event_hour,
       temperature, humidity, air_quality, light, loudness, device_id
FROM checked WHERE ok_time
"""

SILVER_READINGS = SENSOR_LAYERS + "SELECT * FROM silver"

SILVER_REJECT_REASONS = SENSOR_LAYERS + """
SELECT sequence_number, shard_id,
       CASE WHEN NOT ok_time THEN 'event_time'
            WHEN NOT ok_device THEN 'device_id'
            WHEN NOT ok_temperature THEN 'temperature'
            WHEN NOT ok_humidity THEN 'humidity'
            WHEN NOT ok_air_quality THEN 'air_quality'
            WHEN NOT ok_light THEN 'light'
            WHEN NOT ok_loudness THEN 'loudness' END AS reason
FROM checked
WHERE NOT (ok_time AND ok_device AND ok_temperature AND ok_humidity AND ok_air_quality AND ok_light AND ok_loudness)
"""

DISTINCT_RECORDS = """
SELECT sequence_number, shard_id, partition_key,
       CAST(arrival_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS arrival_time, data
FROM (SELECT *, row_number() OVER (PARTITION BY shard_id, sequence_number) AS rn FROM sensor_records)
WHERE rn = 1
"""

READINGS_PER_DEVICE_HOUR = SENSOR_LAYERS + """
SELECT device_id, event_date, event_hour, count(*) AS readings, avg(temperature) AS avg_temperature
FROM silver GROUP BY device_id, event_date, event_hour
"""

LATE_READINGS_BY_DEVICE = SENSOR_LAYERS + """
, late AS (
    SELECT device_id,
           epoch_us(arrival_time) - epoch_us(event_timestamp) AS delta_us
    FROM silver_ext
)
SELECT device_id, count(*) AS readings,
       count(*) FILTER (WHERE delta_us > 600000000) AS late_readings,
       max(CAST(floor(delta_us / 1000.0) AS BIGINT)) AS max_lateness_ms
FROM late GROUP BY device_id
"""

READING_WINDOWS = SENSOR_LAYERS + """
SELECT device_id, event_timestamp, epoch_ms(ws_ms) AS window_start, epoch_ms(ws_ms + 300000) AS window_end
FROM windowed
"""

DEVICE_WINDOW_METRICS = SENSOR_LAYERS + "SELECT * FROM metrics"

WINDOW_Z_SCORES = SENSOR_LAYERS + "SELECT device_id, window_start, temperature_z_score FROM scored"

WINDOW_FLAGS = SENSOR_LAYERS + """
SELECT device_id, window_start, temperature_z_score, is_anomaly, status FROM gold
"""

DEVICE_STATS = SENSOR_LAYERS + f"SELECT {GOLD_COLUMNS} FROM gold"

ANOMALOUS_WINDOWS = SENSOR_LAYERS + f"SELECT {GOLD_COLUMNS} FROM gold WHERE is_anomaly"

ANOMALY_INCIDENTS = SENSOR_LAYERS + """, begun AS (
    SELECT *, window_start IS DISTINCT FROM lag(window_end) OVER (PARTITION BY device_id ORDER BY window_start) AS begins
    FROM gold WHERE is_anomaly
), numbered AS (
    SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY device_id ORDER BY window_start) AS incident FROM begun
)
SELECT device_id, min(window_start) AS started_at, max(window_end) AS ended_at, count(*) AS windows,
       sum(event_count)::BIGINT AS readings, max(max_temperature) AS peak_temperature, max(temperature_z_score) AS peak_z_score
FROM numbered GROUP BY device_id, incident
"""

ANOMALY_LOG = SENSOR_LAYERS + f"""
SELECT {GOLD_COLUMNS}, TIMESTAMP '2026-02-09 00:00:00' AS logged_at FROM gold WHERE is_anomaly
"""

ANOMALY_TIMELINE = SENSOR_LAYERS + f"""
SELECT row_number() OVER (ORDER BY window_start, device_id) AS position, {GOLD_COLUMNS}
FROM gold WHERE is_anomaly
"""

Z_SCORE_HISTOGRAM = SENSOR_LAYERS + """
SELECT CAST(floor(temperature_z_score / 0.5) * 0.5 AS DOUBLE) AS bucket_low, count(*) AS windows
FROM gold WHERE temperature_z_score IS NOT NULL GROUP BY 1
"""

ANOMALY_COUNT_BY_DEVICE = SENSOR_LAYERS + """
SELECT device_id, count(*) AS windows,
       count(*) FILTER (WHERE is_anomaly) AS anomalies,
       min(window_start) FILTER (WHERE is_anomaly) AS first_anomaly_start
FROM gold GROUP BY device_id
"""

ANOMALY_RATE_BY_HOUR = SENSOR_LAYERS + """
SELECT CAST(hour(window_start) AS INTEGER) AS hour_utc, count(*) AS windows,
       count(*) FILTER (WHERE is_anomaly) AS anomalies,
       count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_share
FROM gold GROUP BY 1
"""

MANUAL_WINDOW_ROWS = SENSOR_LAYERS + "SELECT * FROM manual"

MANUAL_ROWS_WITHOUT_TEST_DEVICE = SENSOR_LAYERS + """
SELECT * FROM manual WHERE device_id IS DISTINCT FROM 'test-device-100'
"""


def _two_decimals(col: str) -> str:
    """Shortest decimal text of a double, rounded half away from zero to 2 places."""
    return (
        f"coalesce(CAST(CAST(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38, 20)), 2) "
        f"AS DOUBLE) AS VARCHAR), 'null')"
    )


ALERT_MESSAGES = SENSOR_LAYERS + f"""
, flagged AS (
    SELECT {GOLD_COLUMNS} FROM gold WHERE is_anomaly
    UNION ALL
    SELECT {GOLD_COLUMNS} FROM manual WHERE coalesce(is_anomaly, false)
), texts AS (
    SELECT device_id, window_start,
           TIMESTAMP '2026-02-09 00:00:00' AS alert_time,
           concat_ws(chr(10),
               '🚨 *IoT Sensor Anomaly Detected!*',
               '*Device:* ' || coalesce(device_id, 'null'),
               '*Window:* ' || coalesce(strftime(window_start, '%Y-%m-%d %H:%M:%S'), 'null')
                   || ' → ' || coalesce(strftime(window_end, '%Y-%m-%d %H:%M:%S'), 'null'),
               '*Avg Temp:* ' || {_two_decimals('avg_temperature')} || ' °C',
               '*Avg Humidity:* ' || {_two_decimals('avg_humidity')} || '%',
               '*Z-Score:* ' || {_two_decimals('temperature_z_score')},
               '*Status:* ' || coalesce(status, 'null')) AS text
    FROM flagged
)
SELECT device_id, window_start, alert_time, text, CAST(json_object('text', text) AS VARCHAR) AS body
FROM texts
"""

DEVICE_OUTAGES = SENSOR_LAYERS + """
, moments AS (SELECT DISTINCT device_id, event_time_ms, event_timestamp FROM silver)
, steps AS (
    SELECT device_id, lag(event_timestamp) OVER w AS last_reading, event_timestamp AS next_reading,
           event_time_ms - lag(event_time_ms) OVER w AS silent_ms
    FROM moments WINDOW w AS (PARTITION BY device_id ORDER BY event_time_ms)
)
SELECT * FROM steps WHERE silent_ms > 600000
"""

READING_OUTLIERS = SENSOR_LAYERS + """
, compared AS (
    SELECT device_id, event_timestamp, temperature, count(*) OVER w AS baseline_count,
           avg(temperature) OVER w AS baseline_avg,
           CASE WHEN min(temperature) OVER w < max(temperature) OVER w THEN stddev_pop(temperature) OVER w ELSE 0.0 END AS baseline_std
    FROM silver
    WINDOW w AS (PARTITION BY device_id ORDER BY event_time_ms RANGE BETWEEN 300000 PRECEDING AND 1 PRECEDING)
)
SELECT *, (temperature - baseline_avg) / baseline_std AS z_score FROM compared
WHERE baseline_count >= 10 AND baseline_std > 0 AND abs((temperature - baseline_avg) / baseline_std) > 3.0
"""

# Query name -> reference statement.
BY_QUERY = {
    "decode_json_events": DECODED_EVENTS,
    "normalize_event_time": EVENT_TIME_NORMALIZED,
    "clean_device_id": DEVICE_ID_CLEANED,
    "filter_sensor_ranges": SENSORS_IN_RANGE,
    "add_time_parts": TIME_PARTS_ADDED,
    "silver_readings": SILVER_READINGS,
    "silver_rejects": SILVER_REJECT_REASONS,
    "redelivered_record_dedupe": DISTINCT_RECORDS,
    "readings_per_device_hour": READINGS_PER_DEVICE_HOUR,
    "late_readings_by_device": LATE_READINGS_BY_DEVICE,
    "tumbling_window": READING_WINDOWS,
    "device_window_metrics": DEVICE_WINDOW_METRICS,
    "score_windows": WINDOW_Z_SCORES,
    "flag_anomalies": WINDOW_FLAGS,
    "device_stats": DEVICE_STATS,
    "anomalous_windows": ANOMALOUS_WINDOWS,
    "anomaly_incidents": ANOMALY_INCIDENTS,
    "anomaly_log": ANOMALY_LOG,
    "anomaly_timeline": ANOMALY_TIMELINE,
    "z_score_histogram": Z_SCORE_HISTOGRAM,
    "anomaly_count_by_device": ANOMALY_COUNT_BY_DEVICE,
    "manual_window_append": MANUAL_WINDOW_ROWS,
    "device_rows_delete": MANUAL_ROWS_WITHOUT_TEST_DEVICE,
    "alert_messages": ALERT_MESSAGES,
    "anomaly_rate_by_hour": ANOMALY_RATE_BY_HOUR,
    "device_outages": DEVICE_OUTAGES,
    "reading_outliers": READING_OUTLIERS,
}
