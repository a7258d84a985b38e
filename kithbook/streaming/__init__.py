"""Structured Streaming jobs that incrementally update tables as new files arrive.

By default a job processes the available files and stops. When rerun with the same output, it
resumes from its checkpoint. No job uses a watermark, because late data must always be included:
results are independent of arrival order and micro-batch boundaries.
"""
