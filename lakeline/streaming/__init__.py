"""Structured Streaming jobs: incremental file ingestion and continuously maintained results.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it left off
without reprocessing or double counting.  Jobs run with ``availableNow`` by default (process what
has arrived, then stop), which suits scheduled runs; pass another trigger to run continuously.
"""
