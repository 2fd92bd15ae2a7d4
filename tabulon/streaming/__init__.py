"""Structured Streaming jobs: incremental loads and running profiles.

Every job reads a file source (new files are picked up once, tracked in the
checkpoint), so it can be stopped and restarted without losing or repeating
input.  Jobs return the started ``StreamingQuery``; results are tables in the
given output folder.
"""
