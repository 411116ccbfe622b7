"""Structured Streaming jobs over the minute-bar feeds.

Each job reads an unbounded stream of minute bars, processes every
micro-batch with ``foreachBatch`` or keyed state, and keeps a Parquet
store below a shared folder. Progress lives in the stream checkpoint;
every batch write is idempotent (re-running a batch id after a failure
rewrites or skips exactly its own rows), so a stopped or failed job
restarts without loss and without counting anything twice.
"""
