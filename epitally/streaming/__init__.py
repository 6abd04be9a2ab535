"""Restartable Structured Streaming jobs that incrementally update stored results.

No job uses a watermark, because corrections can arrive arbitrarily late. Results are independent
of arrival order and micro-batch boundaries.
"""
