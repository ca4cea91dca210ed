"""Retail Spark pipelines: point-of-sale feeds to a star schema, web events to streaming tables."""

__version__ = "0.1.0"
