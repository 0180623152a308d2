"""Column-level helpers: naming, JSON payloads, UTC time parts, text."""
