"""Structured Streaming versions of the incremental jobs.

Every job reads a landing folder of Parquet files with its declared schema,
keeps its progress in a checkpoint folder, and writes through ``foreachBatch``
merges that are idempotent per micro-batch (a replayed batch leaves the same
tables) or through Spark's exactly-once file sink.
"""
