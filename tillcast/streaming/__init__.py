"""Streaming tables that are updated incrementally from the feeds.

Rows can arrive more than a year late and must not be dropped, so these streams set no watermark. Their results are
independent of arrival order, micro-batch boundaries and restarts.
"""
