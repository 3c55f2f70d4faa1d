"""Timings and evaluation metrics for classifier job summaries."""

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if


class Stopwatch:
    """Records the elapsed time of named steps in ``seconds``."""

    def __init__(self):
        self.seconds: dict[str, float] = {}

    @contextmanager
    def timing(self, step: str) -> Iterator[None]:
        """Time the enclosed block and record its duration under ``step``."""
        start = time.perf_counter()
        yield
        self.seconds[step] = round(time.perf_counter() - start, 3)


def compute_metrics_by_split(
    predictions: DataFrame, label_column: str, prediction_column: str, **metrics: Column
) -> dict:
    """Compute ``cases``, ``accuracy``, ``error_rate`` and any extra metrics for ``training`` and ``held_out`` rows."""
    is_correct = col(label_column).eqNullSafe(col(prediction_column))
    metrics = {
        "cases": count("*"),
        "accuracy": count_if(is_correct) / count("*"),
        "error_rate": count_if(~is_correct) / count("*"),
        **metrics,
    }
    metrics_by_split = {
        split: dict.fromkeys(metrics) | {"cases": 0}
        for split in ("training", "held_out")
    }
    for held_out, *values in (
        predictions.groupBy("held_out").agg(*metrics.values()).collect()
    ):
        metrics_by_split["held_out" if held_out else "training"] = dict(
            zip(metrics, values)
        )
    return {
        "cases": sum(
            split_metrics["cases"] for split_metrics in metrics_by_split.values()
        ),
        **metrics_by_split,
    }
