"""Structured Streaming jobs that incrementally update result tables as fixes arrive.

Uploads can arrive more than a year late and must still be included, so no job sets a watermark.
State is stored in RocksDB or in the job's own tables, and every write is keyed by the micro-batch
ID, which makes replays after a failure idempotent.
"""
