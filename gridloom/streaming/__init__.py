"""Structured Streaming jobs that incrementally update stored tables.

Each job consumes the unprocessed files of an input table, updates its tables in the store
directory, stops, and returns the cumulative result. Its checkpoint is kept in the same store
directory, so the next call resumes from there. Input can arrive months late and none of it may
be dropped, so no job sets a watermark.
"""
