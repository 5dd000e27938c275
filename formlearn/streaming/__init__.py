"""Structured Streaming jobs that incrementally update stored tables.

None of them uses a watermark, so late data is never dropped. Each final table equals the batch
result over the same rows, regardless of micro-batch boundaries and restarts.
"""
