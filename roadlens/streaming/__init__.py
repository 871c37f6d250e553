"""Incremental loads with Structured Streaming.

Each stream keeps its progress in a checkpoint folder, so a restart resumes
without loss or double counting, and updates its target table by merge inside
`foreachBatch`, skipping a batch id it has already committed.
"""
