"""Structured Streaming jobs of the sensor pipeline.

Bronze, silver and gold run as separate queries linked through tables, each
with its own checkpoint, so any of them can be stopped and restarted alone.
"""
