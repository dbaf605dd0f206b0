"""Incremental jobs on Structured Streaming.

Sources are file streams (a folder that receives new files); progress is a
Structured Streaming checkpoint, committed only after ``foreachBatch``
returns, so a batch whose write failed is delivered again.  Every batch
write is replay-safe: it either overwrites partitions keyed by the batch id
or merges with an idempotent rule.
"""
