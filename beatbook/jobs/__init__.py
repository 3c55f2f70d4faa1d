"""Batch jobs that read from input paths and write to an output directory.

Each job creates its output directory if needed and overwrites only its own outputs when rerun.
It writes its metrics to ``summary.json`` and returns its main result.
"""
