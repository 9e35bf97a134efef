"""Structured Streaming jobs that update tables incrementally as files and trips arrive.

Trips can arrive months late, and some have timestamps years in the future. Those timestamps would advance a watermark
and cause late trips to be dropped, so no watermark is used. Each job stores its tables and checkpoint under one target
directory and writes idempotently, so a batch replayed after a restart is applied exactly once.
"""
