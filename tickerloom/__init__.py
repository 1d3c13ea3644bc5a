"""Tickerloom transforms daily market prices and news text into model-ready tables on Apache Spark."""

__version__ = "0.1.0"
