"""Webhook alerts for flagged windows: message text and delivery.

Messages are built with column expressions.  Delivery runs inside the
executors through ``mapInPandas``: each task posts its own rows and yields
one delivery record per alert, so nothing is collected to the driver and a
failed send fails the task visibly after bounded retries.
"""

from __future__ import annotations

import json
import os
import time
import urllib.request
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.timeparts import utc_text
from pulsekit.operators.joins import DEFAULT_BROADCAST_ROWS, sized_dimension, within_rows

WEBHOOK_URL_ENV = "PULSEKIT_WEBHOOK_URL"

ATTEMPT_SCHEMA = (
    "device_id STRING, window_start TIMESTAMP, attempt BIGINT, outcome STRING, http_status INT, attempted_at TIMESTAMP"
)
DELIVERY_COLUMNS = ("device_id", "window_start", "text", "alert_time")
DELIVERY_SCHEMA = "device_id STRING, window_start TIMESTAMP, text STRING, alert_time TIMESTAMP, outbox STRING"


def _or_null(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def two_decimals(c: Column) -> Column:
    """Text of a double rounded half away from zero to two decimals.

    Spark's ``round`` works on the value's shortest decimal form (2.675 gives
    2.68) and the cast prints it shortest (22.4, 23.0); null prints null.
    From 10 million up, where that cast switches to exponent notation, the
    value is printed through a two-place decimal with one trailing zero
    dropped (10000000.0, 123456789.13).  Values that round to zero print
    0.0, without a sign.
    """
    rounded = F.round(c.cast("double"), 2)
    plain = F.regexp_replace(rounded.cast("decimal(38,2)").cast("string"), "([.][0-9])0$", "$1")
    text = F.when(F.abs(rounded) >= F.lit(1e7), plain).otherwise(rounded.cast("string"))
    return _or_null(text)


def alert_text() -> Column:
    """The seven-line alert of one window row."""
    start, end = _or_null(utc_text(F.col("window_start"))), _or_null(utc_text(F.col("window_end")))
    return F.concat_ws(
        "\n",
        F.lit("🚨 *IoT Sensor Anomaly Detected!*"),
        F.concat(F.lit("*Device:* "), _or_null(F.col("device_id"))),
        F.concat(F.lit("*Window:* "), start, F.lit(" → "), end),
        F.concat(F.lit("*Avg Temp:* "), two_decimals(F.col("avg_temperature")), F.lit(" °C")),
        F.concat(F.lit("*Avg Humidity:* "), two_decimals(F.col("avg_humidity")), F.lit("%")),
        F.concat(F.lit("*Z-Score:* "), two_decimals(F.col("temperature_z_score"))),
        F.concat(F.lit("*Status:* "), _or_null(F.col("status"))),
    )


def alert_messages(windows: DataFrame, alert_time: Column | None = None) -> DataFrame:
    """One alert per window row: text, JSON body ``{"text": ...}`` and time."""
    clock = F.current_timestamp() if alert_time is None else alert_time
    with_text = windows.select(
        "device_id", "window_start", clock.cast("timestamp").alias("alert_time"), alert_text().alias("text")
    )
    return with_text.withColumn("body", F.to_json(F.struct("text")))


def alert_key(device_id: str | None, start_ms: float | None) -> str:
    """Key a receiver can use to drop repeated deliveries of one alert.

    The device id is percent-encoded, so that any id can travel in an HTTP
    header, and the window start is given in epoch milliseconds, which name
    one moment in every time zone.
    """
    start = "null" if pd.isna(start_ms) else int(start_ms)
    return f"{quote(str(device_id), safe='')}|{start}"


@dataclass(frozen=True)
class WebhookSender:
    """POSTs JSON bodies to a webhook with a timeout and bounded retries.

    Each request carries the alert's key in an ``Idempotency-Key`` header,
    so a receiver can drop the repeats that at-least-once delivery allows.
    """

    url: str
    timeout: float = 5.0
    attempts: int = 3
    backoff: float = 0.5

    @classmethod
    def from_env(cls, variable: str = WEBHOOK_URL_ENV, **kwargs) -> "WebhookSender":
        url = os.environ.get(variable)
        if not url:
            raise RuntimeError(f"set {variable} to the webhook address")
        return cls(url, **kwargs)

    def __call__(self, alerts: list[tuple[str, str]]) -> None:
        for key, body in alerts:
            self._send(key, body)

    def _send(self, key: str, body: str) -> None:
        last: Exception | None = None
        for attempt in range(self.attempts):
            request = urllib.request.Request(
                self.url,
                data=body.encode("utf-8"),
                headers={"Content-Type": "application/json", "Idempotency-Key": key},
                method="POST",
            )
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    if 200 <= response.status < 300:
                        return
                    last = RuntimeError(f"webhook answered HTTP {response.status}")
            except Exception as exc:  # any transport error counts as a failed attempt
                last = exc
            time.sleep(self.backoff * (2**attempt))
        raise RuntimeError(f"alert not delivered after {self.attempts} attempts") from last


def outbox_line(key: str, body: str) -> str:
    """An alert kept for forwarding: ``{"key": ..., "body": {...}}``."""
    return json.dumps({"key": key, "body": json.loads(body)}, ensure_ascii=False)


@dataclass(frozen=True)
class OutboxColumn:
    """Keeps alerts as JSON lines in the ``outbox`` column of their delivery rows.

    Spark writes them with those rows, so this works on every storage that
    Spark can write to; another process can forward the column later.
    """

    def __call__(self, alerts: list[tuple[str, str]]) -> list[str]:
        return [outbox_line(key, body) for key, body in alerts]


@dataclass(frozen=True)
class OutboxSender:
    """Writes alerts as JSON lines ``{"key": ..., "body": {...}}`` in a folder
    every executor mounts.

    Useful where no webhook is reachable: another process can forward the
    outbox later.  Each call writes one new file.
    """

    folder: str

    def __call__(self, alerts: list[tuple[str, str]]) -> None:
        if not alerts:
            return
        os.makedirs(self.folder, exist_ok=True)
        path = os.path.join(self.folder, f"alerts-{uuid.uuid4().hex}.jsonl")
        with open(path, "w", encoding="utf-8") as out:
            for key, body in alerts:
                out.write(outbox_line(key, body) + "\n")


def deliver(alerts: DataFrame, sender) -> DataFrame:
    """Send each alert's body through ``sender``; one delivery row per alert.

    ``sender`` takes a list of ``(key, body)`` pairs, the key naming the
    device and window (see :func:`alert_key`), and raises when any cannot be
    delivered.  A sender that keeps alerts instead of sending them returns one
    text per alert for the column ``outbox``, which is null for sent alerts.
    ``alert_time`` of a delivery row is the time its batch was sent.

    Delivery is at least once: a retried task sends its rows again, and the
    device id and window start let the receiver drop repeats.
    """

    def send_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [alert_key(d, w) for d, w in zip(batch["device_id"], batch["start_ms"])]
            kept = sender(list(zip(keys, batch["body"].tolist())))
            sent_at = pd.Timestamp.now(tz="UTC")
            yield pd.DataFrame(
                {
                    "device_id": batch["device_id"],
                    "window_start": batch["window_start"],
                    "text": batch["text"],
                    "alert_time": [sent_at] * len(batch),
                    "outbox": [None] * len(batch) if kept is None else kept,
                }
            )

    start_ms = F.unix_millis("window_start").alias("start_ms")
    return alerts.select("device_id", "window_start", start_ms, "text", "body").mapInPandas(
        send_batches, DELIVERY_SCHEMA
    )


def log_attempts(alerts: DataFrame, post, attempts: int = 3) -> DataFrame:
    """Send each alert until it is delivered, ``attempts`` times at most; one row per attempt.

    ``post(alert, attempt)`` sends one row of ``alerts`` and returns the HTTP
    status, or None when no answer came in time.  An alert that fails for good
    stays in the log and keeps no other from being sent.
    """

    def send_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            log = {name: [] for name in ("device_id", "window_start", "attempt", "outcome", "http_status", "attempted_at")}
            for alert in batch.itertuples(index=False):
                for attempt in range(1, attempts + 1):
                    sent_at, status = pd.Timestamp.now(tz="UTC"), post(alert, attempt)
                    outcome = "timeout" if status is None else "delivered" if 200 <= status < 300 else "rejected"
                    row = (alert.device_id, alert.window_start, attempt, outcome, status, sent_at)
                    for column, value in zip(log.values(), row):
                        column.append(value)
                    if outcome == "delivered":
                        break
            yield pd.DataFrame(log).astype({"http_status": "Int32"})

    return alerts.mapInPandas(send_batches, ATTEMPT_SCHEMA)


def with_recorded_answers(alerts: DataFrame, replies: DataFrame, attempts: int = 3, timeout_ms: int = 5000) -> DataFrame:
    """Add ``answers``: the status that each attempt gets, 0 for none in time.

    ``replies`` holds recorded answers by device and attempt; attempts without
    one are answered 200.  With :func:`recorded_answer` a delivery can be
    rehearsed without a webhook.
    """
    status = F.when(F.col("answer_ms") <= timeout_ms, F.col("http_status"))
    given = [F.max(F.when(F.col("attempt") == n, F.coalesce(status, F.lit(0)))) for n in range(1, attempts + 1)]
    recorded = replies.groupBy("device_id").agg(F.array(*[F.coalesce(g, F.lit(200)) for g in given]).alias("answers"))
    small = within_rows(recorded, DEFAULT_BROADCAST_ROWS)
    every_ok = F.array(*[F.lit(200)] * attempts)
    return alerts.join(sized_dimension(recorded, small), "device_id", "left").withColumn("answers", F.coalesce("answers", every_ok))


def recorded_answer(alert, attempt: int) -> int | None:
    """The answer that :func:`with_recorded_answers` gave this attempt."""
    return int(alert.answers[attempt - 1]) or None
