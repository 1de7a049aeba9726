"""Structured Streaming jobs that keep the count, sample and archive tables up to date.

Every job reads the feed with an explicit schema, keeps its state in a checkpoint folder (one per job),
and writes through a sink that is exactly-once across restarts: the file sink's commit log, or
``foreachBatch`` writes keyed by batch id.
"""
