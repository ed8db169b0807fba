"""Structured Streaming jobs over the lifecycle log and the lead feeds.

Source tables are read as file streams with their declared schemas. The
stateful jobs append what matters of each micro-batch in ``foreachBatch`` and
upsert their result from it. Only idempotent aggregates (max, distinct) are
taken: re-running a micro-batch after a failure leaves the result unchanged,
so progress recorded in the checkpoint gives exactly-once results without a
transactional table format.
"""
