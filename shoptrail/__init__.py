"""Clickstream and ad-click analytics for a web shop, on PySpark."""

__version__ = "0.2.0"
