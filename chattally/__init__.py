"""Batch and streaming analytics for chat messages on Apache Spark."""

__version__ = "0.2.0"
