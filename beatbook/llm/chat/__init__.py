"""Normalize chat records from various schemas into canonical turns, and render turns as training text.

This package uses only built-in Spark functions, so no Python runs on the executors.
"""
