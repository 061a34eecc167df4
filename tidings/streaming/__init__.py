"""Structured Streaming versions of the ingest and counting jobs.

Sources are folders that receive raw files over time; every query keeps its
progress in a checkpoint folder, so a stopped query resumes where it left
off.  Sinks are either Spark's file sink (exactly-once through its commit
log) or a ``foreachBatch`` merge keyed by batch id, which is idempotent when
a batch is replayed after a failure.
"""
