"""Schemas and batch and streaming readers for the incident warehouse's Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from beatbook.core.folders import join_path, is_file

TEXT_FIELDS = (
    "category",
    "descript",
    "day_of_week",
    "pd_district",
    "resolution",
    "address",
)
INCIDENT_FIELDS = ("ts", *TEXT_FIELDS, "x", "y")
COUNTED_FIELDS = (
    "ts",
    "category",
    "day_of_week",
    "pd_district",
    "resolution",
    "address",
)
INCIDENT_SCHEMA = (
    "ts timestamp_ntz, category string, descript string, day_of_week string, pd_district string, "
    "resolution string, address string, x double, y double"
)

SCHEMAS = {
    "incidents": f"incident_id bigint, {INCIDENT_SCHEMA}",
    "incident_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "encoded_lines": "line_id bigint, line string",
    "code_book": "feature string, code bigint, term string",
    "incident_feed": f"message_id bigint, incident_id bigint, kind string, sent_at timestamp_ntz, {INCIDENT_SCHEMA}",
    "unlabeled_incidents": (
        "report_id bigint, ts timestamp_ntz, day_of_week string, pd_district string, address string, "
        "x double, y double"
    ),
    "prediction_log": (
        "case_id bigint, model_name string, scored_at timestamp_ntz, label bigint, prediction bigint, "
        "probabilities array<double>"
    ),
}

# Streams process a backlog in micro-batches of this size, so only one batch is reprocessed after a failure.
BYTES_PER_BATCH = 256 << 30


def get_schema(table: str, columns: Sequence[str]) -> str:
    """Return the DDL schema for the given ``columns`` of ``table``."""
    return ", ".join(
        field for field in SCHEMAS[table].split(", ") if field.split()[0] in columns
    )


def table_path(warehouse: str, table: str) -> str:
    """Return the path of ``table`` in the warehouse, which may be a single file or a directory."""
    return join_path(warehouse, f"{table}.parquet")


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read Parquet files using the schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(location)


def load(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Read ``table`` from a warehouse directory."""
    return read_table(spark, table_path(warehouse, table), table)


def stream_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Stream Parquet files as they arrive, using the schema of ``table``."""
    return stream_files(
        spark, spark.readStream.format("parquet").schema(SCHEMAS[table]), location
    )


def stream_files(
    spark: SparkSession, reader: DataStreamReader, location: str
) -> DataFrame:
    """Stream from a directory, glob pattern or single file. Spark only accepts a single file expressed as a glob."""
    if is_file(spark, location):
        parent_dir, separator, file_name = location.rpartition("/")
        location = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).load(location)
