"""Structured Streaming forms of the jobs: file-log sources, checkpoints, and
``foreachBatch`` sinks that upsert versioned state tables idempotently."""
