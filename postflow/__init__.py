"""Ingest, store, repair and analyze JSON streams of social posts with Spark."""

__version__ = "0.1.0"
