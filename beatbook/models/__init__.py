"""Incident category classifiers and location clustering."""
