"""Tillhouse turns messy retail order and customer files into bronze, silver and gold tables on Spark."""

__version__ = "0.1.0"
