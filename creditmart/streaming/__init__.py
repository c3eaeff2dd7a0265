"""Structured Streaming jobs that apply the batch pipeline's rules to incoming rows.

No stream uses a watermark, because a snapshot may be resent months later and must still be processed. Each stream
checkpoints to its target datamart. Writes are idempotent, so replaying a batch after a restart adds no duplicates.
"""
