"""Structured Streaming jobs that keep the result tables up to date.

Every job reads its stream with a declared schema, keeps its state in Spark
(watermarked aggregations, deduplication and stream-stream joins), and writes
through ``foreachBatch`` into a versioned Parquet table (see
``martpulse.sources.sinks``): each micro-batch overwrites only its own
``batch_id`` folder, so a batch replayed after a failure or a restart from the
checkpoint leaves the table unchanged.
"""
