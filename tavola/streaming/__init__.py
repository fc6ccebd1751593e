"""Structured Streaming versions of the ingest jobs and running totals.

Feeds are read as file streams with their declared schemas; progress lives in
checkpoints under the session's shared checkpoint folder, so a stopped job
restarts where it left off.  Sinks are exactly-once: Parquet file sinks keep a
commit log, per-batch folders are overwritten when a batch is replayed, and
running totals come from Spark's checkpointed streaming state and are upserted
by key, so a replayed batch writes the same totals again.
"""
