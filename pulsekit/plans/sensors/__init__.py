"""Sensor anomaly detection over the raw record table, as batch queries."""
