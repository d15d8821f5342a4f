"""Incremental versions of the daily jobs with Structured Streaming.

Each stream reads a landing folder with an explicit schema and processes new
files in micro-batches through ``foreachBatch``, reusing the batch jobs.
Progress lives in the checkpoint folder, and every write is guarded by date,
so a batch replayed after a crash changes nothing.
"""
