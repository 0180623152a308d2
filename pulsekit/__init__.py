"""pulsekit: loan reporting and sensor anomaly detection as Spark DataFrame jobs.

Two workloads share one package:

* Loan reporting (batch): raw branch, customer and loan extracts are cleaned,
  audited for key problems, joined into a master table and summarised into
  reports.
* Sensor anomaly detection (batch and streaming): JSON sensor payloads are
  decoded (bronze), validated (silver), aggregated into per-device five-minute
  windows with a temperature z-score (gold), and flagged windows feed an
  anomaly log and webhook alerts.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can prune, push down and plan it.
"""

__version__ = "0.1.0"
