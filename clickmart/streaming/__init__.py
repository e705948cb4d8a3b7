"""Streaming jobs that incrementally maintain tables from an event stream.

Every ``start_`` function takes a streaming DataFrame and a lakehouse, and returns the running query. The query stops
once all available input is processed, unless ``every`` sets a trigger interval. When restarted on the same
lakehouse, it resumes from its checkpoint without losing or double-counting rows.
"""
