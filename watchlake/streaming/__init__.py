"""Tables updated incrementally by Structured Streaming as files arrive.

Each stream checkpoints its progress in the lake and resumes from that checkpoint. Spark replays
the last micro-batch after a failure, so every update here is idempotent.
"""
