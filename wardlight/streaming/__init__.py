"""Structured Streaming jobs that keep stored tables up to date.

Requests are re-fetched months after they were created, so no job uses a watermark and late rows are
never dropped. Results are independent of batch boundaries, arrival order and restarts.
"""
