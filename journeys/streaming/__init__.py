"""Incremental and Structured Streaming jobs whose state lives below ``spark.checkpoint.dir``."""
