"""Structured Streaming jobs: ingest, command-driven compaction and latest-state tables.

Every job needs a checkpoint location and returns its ``StreamingQuery``;
``run_to_end`` drives one over everything available now.
"""

__all__ = []
