"""Tables maintained incrementally by Structured Streaming.

Records can arrive months late and must still be counted, so there are no watermarks. Instead, each
micro-batch is merged into a stored table that records the batch ID in the same commit, which makes
replays after a restart idempotent.
"""
