"""Structured Streaming jobs that incrementally update tables as feed files arrive.

A vehicle may upload weeks late, so there are no watermarks and late data is never dropped.
Results are independent of arrival order, batch boundaries, duplicates and restarts.
"""
