"""Shared ingestion helpers that read the input once, then quarantine and count invalid rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, isnull, when

from beatbook.core.frames import repartition_small_scan, stage_to_disk
from beatbook.functions.features import CODE_COLUMNS, PLACE_FEATURES, feature_columns
from beatbook.operators.counting import counted, normalize_text_via_lookup
from beatbook.operators.dictionaries import CodeBook, feature_values
from beatbook.sources import exports as export_format
from beatbook.sources import numeric as numeric_format
from beatbook.sources.lines import POSITION_COLUMNS, read_lines
from beatbook.sources.quarantine import (
    ACCEPTED,
    LINE_COLUMNS,
    IngestResult,
    quarantine_invalid_rows,
)
from beatbook.sources.tables import read_table

INCOMPLETE = "incomplete"


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse every line of the CSV exports."""
    return export_format.parse_exports(read_lines(spark, path, "incident_lines"))


def read_code_book(spark: SparkSession, path: str) -> CodeBook:
    """Load a code book from a saved table of dictionaries."""
    return CodeBook(read_table(spark, path, "code_book"))


def export_records(
    parsed_df: DataFrame, fields: Sequence[str], output: str
) -> IngestResult:
    """Select ``fields`` from the well-formed lines of parsed exports, and quarantine malformed lines."""
    return quarantine_invalid_rows(
        parsed_df, fields, output, export_format.MALFORMED_REASONS, has_headers=True
    )


def extract_examples(
    parsed_df: DataFrame, features: Sequence[str], output: str
) -> IngestResult:
    """Extract ``line_id``, category and normalized ``features``, and quarantine malformed or incomplete records."""
    required_columns = ["category", *features]
    source_columns = [
        name for name in parsed_df.columns if name in (*LINE_COLUMNS, *POSITION_COLUMNS)
    ]
    features_df = feature_values(
        parsed_df, required_columns, "outcome", *source_columns
    )
    has_null = array_contains(array(*map(isnull, required_columns)), True)
    outcome = when((col("outcome") == ACCEPTED) & has_null, INCOMPLETE).otherwise(
        col("outcome")
    )
    reasons = (*export_format.MALFORMED_REASONS, INCOMPLETE)
    return quarantine_invalid_rows(
        features_df.withColumn("outcome", outcome),
        ["line_id", *required_columns],
        output,
        reasons,
        has_headers=True,
    )


def read_numeric_records(spark: SparkSession, path: str, output: str) -> IngestResult:
    """Read ``line_id`` and the five code columns from a numeric dataset, and quarantine malformed lines."""
    parsed_df = numeric_format.parse_numeric(read_lines(spark, path, "encoded_lines"))
    return quarantine_invalid_rows(
        parsed_df, ["line_id", *CODE_COLUMNS.values()], output, numeric_format.MALFORMED
    )


def read_incident_examples(
    spark: SparkSession, path: str, features: Sequence[str]
) -> DataFrame:
    """Read ``incident_id``, category and normalized ``features`` from stored incidents, dropping rows with nulls."""
    incidents_df = repartition_small_scan(read_table(spark, path, "incidents"))
    return stage_to_disk(
        normalize_text_via_lookup(
            incidents_df.select("incident_id", "category", *feature_columns(features))
        ).dropna()
    )


def read_incident_counts(
    spark: SparkSession, path: str, features: Sequence[str], *group_by: Column
) -> DataFrame:
    """Like :func:`read_incident_examples`, but return ``incidents`` counts, for jobs with no row-level predictions."""
    incidents_df = read_table(spark, path, "incidents")
    examples = normalize_text_via_lookup(
        incidents_df.select("category", *feature_columns(features), *group_by)
    ).dropna()
    return stage_to_disk(counted(examples, *examples.columns))


def read_unlabeled_features(spark: SparkSession, path: str) -> DataFrame:
    """Read ``report_id`` and the normalized hour, weekday, district and address of every unlabeled report."""
    unlabeled_df = repartition_small_scan(
        read_table(spark, path, "unlabeled_incidents")
    )
    return feature_values(unlabeled_df, PLACE_FEATURES, "report_id")
