"""Structured Streaming versions of the jobs.

No job uses a watermark, because late data must never be dropped. Each job applies micro-batches idempotently.
Combined with checkpointing, this makes the result independent of batch boundaries, arrival order and restarts.
"""
