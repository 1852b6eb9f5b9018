"""Structured Streaming jobs: continuous ingest of finished searches and live aggregates.

Every job reads files from a landing folder with a declared schema and a bounded
number of files per trigger, keeps its progress in a checkpoint folder, and
writes through ``foreachBatch`` in a way that a replayed batch overwrites rather
than duplicates, so a restart simply drains the backlog.
"""
