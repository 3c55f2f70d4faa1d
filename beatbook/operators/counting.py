"""Counting by normalized text, the first step of most reports.

Normalization is far more expensive than counting, so rows are pre-aggregated by their raw values.
Only the distinct values are normalized, and each task shuffles just a few rows for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from beatbook.core.frames import stage_to_disk, with_expensive_columns
from beatbook.core.joins import lookup_join, estimate_size_bytes, with_group_aggregates
from beatbook.functions.features import feature_columns
from beatbook.functions.text import tidy
from beatbook.sources.tables import TEXT_FIELDS

FREE_TEXT_COLUMNS = frozenset({*TEXT_FIELDS, "day", "district", "term"})


def normalize_text_columns(frame: DataFrame) -> DataFrame:
    """Normalize any free-text columns in ``frame``."""
    normalized_cols = {
        name: tidy(col(name)) for name in frame.columns if name in FREE_TEXT_COLUMNS
    }
    return (
        with_expensive_columns(frame, normalized_cols).select(frame.columns)
        if normalized_cols
        else frame
    )


def normalize_text_via_lookup(frame: DataFrame) -> DataFrame:
    """Like :func:`normalize_text_columns`, for repetitive text: normalize each distinct value once and join it back."""
    columns = frame.columns
    text_cols = [name for name in frame.columns if name in FREE_TEXT_COLUMNS]
    if not text_cols:
        return frame
    distinct_values = frame.unpivot([], text_cols, "field", "spelling").distinct()
    distinct_values = stage_to_disk(
        distinct_values.withColumn("term", tidy(col("spelling")))
    )
    bytes_by_field = dict(
        distinct_values.groupBy("field")
        .agg(estimate_size_bytes(distinct_values.drop("field")))
        .collect()
    )
    for name in text_cols:
        lookup = (
            distinct_values.filter(col("field") == name)
            .drop("field")
            .toDF(name, "_term")
        )
        frame = (
            lookup_join(frame, lookup, [name], bytes_by_field.get(name, 0))
            .withColumn(name, col("_term"))
            .select(columns)
        )
    return frame


def counted(
    frame: DataFrame, *keys: str | Column, weight: str | None = None
) -> DataFrame:
    """Group by ``keys`` and return the row count as ``incidents``.

    Null keys form their own group. If ``weight`` is given, that column is summed instead.
    """
    return frame.groupBy(*keys).agg(
        (F.sum(weight) if weight else count("*")).alias("incidents")
    )


def count_by_normalized_keys(
    frame: DataFrame, *keys: str | Column, weight: str | None = None
) -> DataFrame:
    """Like :func:`counted`, but with free-text keys normalized."""
    raw_counts = counted(frame, *keys, weight=weight)
    return summed(normalize_text_columns(raw_counts), *raw_counts.columns[:-1])


def summed(
    counts: DataFrame, *keys: str | Column, name: str = "incidents"
) -> DataFrame:
    """Roll up ``counts`` by summing ``incidents`` per combination of ``keys``."""
    return counts.groupBy(*keys).agg(F.sum("incidents").alias(name))


def term_counts(
    values: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count the normalized values of several text columns in one scan.

    Returns the ``by`` columns, ``feature``, ``term`` (null if missing) and ``incidents``.
    """
    terms = values.unpivot(
        [*by, weight] if weight else list(by), list(features), "feature", "term"
    )
    return count_by_normalized_keys(terms, *by, "feature", "term", weight=weight)


def feature_counts(
    incidents: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute :func:`term_counts` for the given features of stored incidents."""
    passthrough_cols = [*by, weight] if weight else by
    return term_counts(
        incidents.select(*passthrough_cols, *feature_columns(features)),
        features,
        by,
        weight,
    )


def with_total(
    counts: DataFrame, by: Sequence[str] = (), name: str = "total"
) -> DataFrame:
    """Add the sum of ``incidents`` per non-null group, or the grand total if ``by`` is empty."""
    if not by:
        return counts.withColumn(name, summed(counts).scalar())
    return with_group_aggregates(counts, by, {name: (F.sum, "incidents")})
