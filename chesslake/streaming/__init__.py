"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes a streaming DataFrame and returns a :class:`~chesslake.streaming.runner.Stream`.
Archives can arrive weeks late, so no watermark is used. State that would otherwise grow unbounded
is stored in the job's target table, where each micro-batch touches only the affected months. Every
merge is associative and commutative, and batch replays are idempotent, so results do not depend on
arrival order, batch boundaries or restarts.
"""
