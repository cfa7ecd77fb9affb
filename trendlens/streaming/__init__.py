"""Structured Streaming jobs.

Every job requires a checkpoint location: running counts live in Spark's
checkpointed state store, so a stopped and restarted query continues where it
stopped instead of resetting.  File sinks are exactly-once through their
metadata log; running results are published as whole snapshots after each
micro-batch.
"""
