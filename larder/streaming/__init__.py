"""Structured Streaming versions of the loads: checkpointed, restartable, idempotent per micro-batch."""
