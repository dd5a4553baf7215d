"""Structured Streaming jobs: the feeds, the router, and the live views of the topics.

Every `start_*` function returns a running query. Without an `interval`, the query processes the
backlog and stops; with one, such as `"1 minute"`, it keeps running. When restarted with the same
output and checkpoint, it resumes where it left off.
"""
