"""Structured Streaming jobs: continuous ingest, counts, upserts and scoring.

Every job reads files as they land in a folder, keeps its progress (and any
aggregation state) in a checkpoint folder, and writes each micro-batch to a
location named by the batch id with overwrite semantics.  Spark replays an
unfinished batch with the same id and the same files after a restart, so the
replay overwrites its own partial output: every input line counts exactly once.
"""
