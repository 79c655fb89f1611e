"""shoal: DataFrame operators and jobs for fish-feed streams, topic logs, text, keyed state,
link ranking and binary record files, built on Spark SQL and Structured Streaming."""

__all__ = ["session", "tables"]
