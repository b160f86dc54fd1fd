"""Structured Streaming jobs that read from landing folders.

Backfills can arrive decades late and must still be accepted, so these jobs do not use watermarks. Each job
commits a micro-batch's tables together and is idempotent when a micro-batch is replayed.
"""
