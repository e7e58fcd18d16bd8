"""Key columns shared by feature-level operators."""

SERIES_KEYS = ("series_id", "ts")
