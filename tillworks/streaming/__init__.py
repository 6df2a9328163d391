"""Structured Streaming jobs that incrementally update stored tables.

Records can arrive days late, and by default late data is never dropped. Results are then
independent of arrival order, batch boundaries and restarts.
"""
