"""Outlay: Spark jobs that analyse public-works spending by region, category, contractor and progress."""

__version__ = "0.1.0"
