"""Structured Streaming audit jobs that update tables incrementally as files arrive.

An audit must account for every record, so there are no watermarks: late data is never dropped, and
the final tables are the same regardless of arrival order, batching and restarts.
"""
