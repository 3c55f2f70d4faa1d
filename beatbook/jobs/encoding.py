"""Jobs that build dictionaries, encode and decode the numeric dataset, and create train/test splits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from beatbook.core.folders import join_path
from beatbook.core.frames import repartition_small_scan, checkpointed, saved
from beatbook.core.session import run_concurrently
from beatbook.functions.features import CODE_COLUMNS, CODED_FEATURES, PLACE_FEATURES
from beatbook.jobs.intake import (
    extract_examples,
    read_numeric_records,
    read_code_book,
    read_exports,
)
from beatbook.operators import splits
from beatbook.operators.counting import feature_counts, term_counts
from beatbook.operators.dictionaries import CodeBook, build_dictionaries, feature_values
from beatbook.sources.numeric import format_label_first_line, format_numeric_line
from beatbook.sources.quarantine import ACCEPTED, quarantine_invalid_rows
from beatbook.sources.reports import write_report, write_summary
from beatbook.sources.tables import read_table

MISSING_LABEL = "missing_label"
UNKNOWN_LABEL = "unknown_label"

DECODED_COLUMNS = {
    "hour": "hour_token",
    "day": "day_of_week",
    "district": "pd_district",
    "address": "address",
    "category": "category",
}


def encode_exports(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Encode CSV exports as the numeric dataset, using deterministic codes.

    Writes ``dictionaries``, "hour, day, district, address, label" lines to ``dataset``, and
    "label: hour day district address" lines to ``dataset_label_first``.
    """
    return write_dataset(read_exports(spark, exports), output)


def write_dataset(parsed_df: DataFrame, output: str) -> DataFrame:
    """Encode parsed exports and write the dataset. Line order is preserved so later splits are reproducible."""
    spark = parsed_df.sparkSession
    examples, line_counts = extract_examples(parsed_df, PLACE_FEATURES, output)
    encoder = CodeBook(
        saved(
            build_dictionaries(term_counts(examples, CODED_FEATURES)),
            join_path(output, "dictionaries"),
        )
    )
    encoded_df = encoder.with_codes(examples, CODED_FEATURES).select(
        "line_id", *CODE_COLUMNS.values()
    )
    records = checkpointed(encoded_df.orderBy("line_id"))
    formats = {
        "dataset": format_numeric_line(),
        "dataset_label_first": format_label_first_line(),
    }
    run_concurrently(
        spark,
        [
            partial(
                write_report, join_path(output, name), records.select(formats[name])
            )
            for name in formats
        ],
    )
    write_summary(spark, output, {"lines": line_counts})
    return records


def save_dictionaries(spark: SparkSession, incidents: str, output: str) -> DataFrame:
    """Write value-to-code ``dictionaries`` for the four features and the category of stored incidents."""
    counts = feature_counts(read_table(spark, incidents, "incidents"), CODED_FEATURES)
    return saved(build_dictionaries(counts), join_path(output, "dictionaries"))


def encode_incidents(
    spark: SparkSession, incidents: str, code_book: str, output: str
) -> DataFrame:
    """Encode stored incidents with existing dictionaries.

    Writes ``encoded``, where unknown feature values get the out-of-vocabulary code. Incidents whose
    category is missing or unknown go to ``quarantine``.
    """
    encoder = read_code_book(spark, code_book)
    incidents_df = repartition_small_scan(read_table(spark, incidents, "incidents"))
    features_df = feature_values(incidents_df, CODED_FEATURES, "incident_id")
    outcome = (
        when(isnull("category"), MISSING_LABEL)
        .when(isnull("label"), UNKNOWN_LABEL)
        .otherwise(ACCEPTED)
    )
    encoded_df = encoder.encode(
        encoder.with_codes(features_df, ["category"])
    ).withColumn("outcome", outcome)
    fields = ["incident_id", *CODE_COLUMNS.values()]
    source_columns = ["incident_id", "category"]
    valid_df, counts = quarantine_invalid_rows(
        encoded_df, fields, output, [MISSING_LABEL, UNKNOWN_LABEL], source_columns
    )
    result_df = saved(valid_df, join_path(output, "encoded"))
    write_summary(spark, output, {"incidents": counts})
    return result_df


def decode_dataset(
    spark: SparkSession, dataset: str, code_book: str, output: str
) -> DataFrame:
    """Map a numeric dataset's codes back to names and write ``decoded``. Unknown codes become null."""
    encoder = read_code_book(spark, code_book)
    records, line_counts = read_numeric_records(spark, dataset, output)
    for feature, output_column in DECODED_COLUMNS.items():
        records = encoder.decode(records, CODE_COLUMNS[feature], output_column, feature)
    decoded_df = saved(
        records.select("line_id", *DECODED_COLUMNS.values()),
        join_path(output, "decoded"),
    )
    write_summary(spark, output, {"lines": line_counts})
    return decoded_df


def split_at_random(
    spark: SparkSession,
    incidents: str,
    output: str,
    held_out_share: float = splits.HELD_OUT_SHARE,
    seed: int = splits.SEED,
) -> DataFrame:
    """Hold out each stored incident with a fixed probability, and write the split assignments to ``sides``."""
    ids = read_table(spark, incidents, "incidents").select("incident_id")
    return _save_splits(
        splits.random_split(ids, "incident_id", held_out_share, seed), output
    )


def split_exactly(
    spark: SparkSession,
    incidents: str,
    output: str,
    training_share: float = splits.EXACT_TRAINING_SHARE,
    seed: int = splits.SEED,
) -> DataFrame:
    """Sample an exact fraction of stored incidents for training, and write the split assignments to ``sides``."""
    ids = read_table(spark, incidents, "incidents").select("incident_id")
    return _save_splits(
        splits.exact_split(ids, "incident_id", training_share, seed), output
    )


def _save_splits(split_df: DataFrame, output: str) -> DataFrame:
    assignments = saved(split_df, join_path(output, "sides"))
    write_summary(split_df.sparkSession, output, splits.split_sizes(assignments))
    return assignments
