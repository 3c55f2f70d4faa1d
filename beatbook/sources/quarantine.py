"""Quarantine invalid rows so that every input row is accounted for.

Parsers assign each row an ``outcome``: accepted, a rejection reason, or a skip reason.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from beatbook.core.folders import join_path
from beatbook.core.frames import saved, stage_to_disk
from beatbook.core.session import run_concurrently
from beatbook.sources.lines import POSITION_COLUMNS, number_lines

ACCEPTED = "accepted"
HEADER = "headers"

# Rows with these outcomes are counted, but neither loaded nor quarantined.
SKIPPED_OUTCOMES = (HEADER, "blanks")

# Lineage columns that trace a line to its source. A source may provide only some of them.
LINE_COLUMNS = ("line_id", "file_name", "line_no", "line")


class IngestResult(NamedTuple):
    """The accepted ``records`` of an input, and the ``counts`` of all its rows by outcome."""

    records: DataFrame
    counts: dict[str, int]


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the accepted rows, without the ``outcome`` column."""
    return df.filter(col("outcome") == ACCEPTED).drop("outcome")


def filter_rejected(
    df: DataFrame, reasons: Sequence[str], lineage_cols: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Return the lineage columns and rejection ``reason`` of rows whose outcome is in ``reasons``."""
    available_cols = [name for name in lineage_cols if name in df.columns]
    return df.filter(col("outcome").isin(*reasons)).select(
        *available_cols, col("outcome").alias("reason")
    )


def land(
    df: DataFrame,
    fields: Sequence[str],
    reasons: Sequence[str],
    lineage_cols: Sequence[str] = LINE_COLUMNS,
    has_headers: bool = False,
    first_id: int = 1,
) -> DataFrame:
    """Materialize ``df`` once as a staging table of ``outcome``, ``fields`` and, for rejected rows only, ``lineage_cols``.

    Lines from text files are numbered starting at ``first_id``. Headers can only be identified after numbering.
    """
    is_numbered = not set(POSITION_COLUMNS) <= set(df.columns)
    required_cols = {"outcome", *fields, *(() if is_numbered else POSITION_COLUMNS)}
    is_rejected = col("outcome").isin(*reasons)
    rejected_lineage = [
        when(is_rejected, col(name)).alias(name)
        for name in lineage_cols
        if name in set(df.columns) - required_cols
    ]
    staged_df = stage_to_disk(
        df.select(
            *(name for name in df.columns if name in required_cols), *rejected_lineage
        )
    )
    if is_numbered:
        return staged_df
    is_header = (col("line_no") == 1) & lit(has_headers)
    return number_lines(staged_df, first_id).withColumn(
        "outcome", when(is_header, HEADER).otherwise(col("outcome"))
    )


def quarantine_invalid_rows(
    df: DataFrame,
    fields: Sequence[str],
    output_dir: str,
    reasons: Sequence[str],
    lineage_cols: Sequence[str] = LINE_COLUMNS,
    has_headers: bool = False,
) -> IngestResult:
    """Write rejected rows to ``quarantine`` and return the ``fields`` of accepted rows, with counts by outcome.

    The counts are observed metrics and need no extra scan: the total is collected during staging, and the few
    non-accepted rows are counted during the quarantine write. Each write task is counted once, even if retried.
    """
    input_metrics = Observation()
    excluded_metrics = Observation()
    staged_df = land(
        df.observe(input_metrics, F.count("*").alias("total")),
        fields,
        reasons,
        lineage_cols,
        has_headers,
    )
    count_exprs = [
        count_if(col("outcome") == name).alias(name)
        for name in (*reasons, *sorted(SKIPPED_OUTCOMES))
    ]
    excluded_df = staged_df.filter(col("outcome") != ACCEPTED).observe(
        excluded_metrics, *count_exprs
    )
    write_quarantine = partial(
        saved,
        filter_rejected(excluded_df, reasons, lineage_cols),
        join_path(output_dir, "quarantine"),
    )
    _, total = run_concurrently(
        df.sparkSession, [write_quarantine, lambda: input_metrics.get["total"]]
    )
    counts = {
        name: count
        for name, count in excluded_metrics.get.items()
        if count or name in reasons
    }
    return IngestResult(
        filter_accepted(staged_df).select(*fields),
        {"total": total, ACCEPTED: total - sum(counts.values()), **counts},
    )
