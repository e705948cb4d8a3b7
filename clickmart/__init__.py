"""Clickstream analytics on PySpark: transforms raw e-commerce events into cleaned events, a star schema and reports."""

__version__ = "0.1.0"
