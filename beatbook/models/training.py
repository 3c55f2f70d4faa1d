"""Shared training utilities for collecting and indexing classes and partitioning training data."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_position, col

# Models hold parameters per class and per feature value in memory, so both cardinalities must be bounded.
MAX_MODEL_VALUES_SETTING = "spark.beatbook.maxModelValues"
DEFAULT_MAX_MODEL_VALUES = 100_000

MIN_ROWS_PER_TASK = 2_500
MAX_ROWS_PER_TASK = 250_000


def collect_for_model(df: DataFrame, kind: str = "classes") -> list[Row]:
    """Collect one row per class or feature value to the driver. Raise rather than truncate if over the limit."""
    limit = int(
        df.sparkSession.conf.get(
            MAX_MODEL_VALUES_SETTING, str(DEFAULT_MAX_MODEL_VALUES)
        )
    )
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"a model cannot hold over {limit} {kind}; check the column or raise {MAX_MODEL_VALUES_SETTING}"
        )
    return rows


def class_index(classes: Column, column: str, n_classes: int) -> Column:
    """Return ``class_no``, the zero-based index of a column's value in ``classes``, with MLlib label metadata."""
    index = array_position(classes, col(column)) - 1
    return index.cast("double").alias(
        "class_no", metadata={"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )


def repartition_deterministically(
    df: DataFrame,
    num_rows: int,
    tasks: int = 1,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Hash-partition and sort by all columns, so that training is reproducible on any cluster.

    Every task returns model-sized statistics on each iteration, so the partition count exceeds ``tasks``
    only when ``max_rows_per_task`` requires it. Small inputs get fewer partitions.
    """
    tasks = max(
        min(tasks, num_rows // MIN_ROWS_PER_TASK),
        math.ceil(num_rows / max_rows_per_task),
        1,
    )
    return df.repartition(tasks, *df.columns).sortWithinPartitions(*df.columns)
