"""Structured Streaming jobs that incrementally update versioned tables.

Every job takes a streaming DataFrame and an ``output`` directory, and returns the started query. The
directory holds both the job's tables and its checkpoint, so restarting a job with the same
directory resumes it without data loss or duplicates.
"""
