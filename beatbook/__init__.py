"""Incident analytics on Spark: ingestion, reports, association rules and category classifiers."""

__version__ = "0.1.0"
