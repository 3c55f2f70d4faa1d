"""Statistical expressions shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    stddev_samp,
    struct,
    when,
)

# Probabilities are clipped to this distance from 0 and 1 so that log loss is always finite and positive.
PROBABILITY_FLOOR = 1e-15


def mode_sort_key(value_col: str, count_col: str) -> Column:
    """Return a sort key whose minimum is the mode, breaking ties by smallest value. Null values get a null key."""
    sort_key = struct((-col(count_col)).alias("rarity"), col(value_col).alias("value"))
    return when(col(value_col).isNotNull(), sort_key)


def weighted_mode(value_col: str, count_col: str = "incidents") -> Column:
    """Return an aggregate for the non-null value with the highest count. Expects one row per value."""
    return F.min(mode_sort_key(value_col, count_col))["value"]


def sum_where(condition: Column, count_col: str = "incidents") -> Column:
    """Sum ``count_col`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(count_col))), lit(0))


def sample_stddev(column: str) -> Column:
    """Return the group's sample standard deviation: null for a single value, and exactly 0 if all values are equal."""
    return stddev_samp(column) * (F.min(column) < F.max(column)).cast("int")


def log_loss(probability: Column) -> Column:
    """Return the negative natural logarithm of the clipped probability."""
    return -log(
        least(greatest(probability, lit(PROBABILITY_FLOOR)), lit(1 - PROBABILITY_FLOOR))
    )


def safe_element_at(values: Column, index: Column) -> Column:
    """Return the array element at a zero-based 64-bit ``index``, or null if it is missing or NaN."""
    return nanvl(get(values, index.try_cast("int")), lit(None))
