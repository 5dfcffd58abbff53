"""Structured Streaming jobs: point ingestion, live summaries, latest versions,
request counts and pixel photometry.

Every job writes through ``foreachBatch`` into tables partitioned by
``batch_id``. A micro-batch replayed after a failure overwrites exactly its
own partition, so sinks are idempotent and restarts neither lose nor repeat
rows; progress lives in the query's checkpoint folder.
"""
