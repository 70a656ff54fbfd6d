"""Crawl web shops, extract product data and keep a catalogue up to date with Spark."""

__version__ = "0.1.0"
