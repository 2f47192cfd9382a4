"""Structured Streaming jobs whose results are independent of batch size, arrival order and restarts.

None of the jobs sets a watermark: orders can be corrected or replayed months later, so late-arriving
data must never be dropped.
"""
