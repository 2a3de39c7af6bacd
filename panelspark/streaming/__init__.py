"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Per-key state lives in Spark's state store, so the cost of a micro-batch depends on its size, not on the history.
Revisions and quotes may arrive months late and must still be applied, so there are no watermarks or state expiry.
"""
