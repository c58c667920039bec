"""Starmill builds and maintains a star schema from raw marketplace extracts on Spark."""

__version__ = "0.1.0"
