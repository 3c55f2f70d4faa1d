"""Readers and writers for warehouse tables, CSV exports, the numeric dataset and text reports."""
