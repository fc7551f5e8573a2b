"""Structured Streaming jobs over delivery feeds.

Each job takes a streaming DataFrame and a dedicated namespace, and returns the started query. By
default it processes all available data and stops; ``every="1 minute"`` keeps it running at that
trigger interval. When restarted on the same namespace, it resumes from its checkpoint.
"""
