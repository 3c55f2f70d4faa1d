"""Ingestion, auditing and normalization of incident records."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.core.folders import create_scratch_dir
from beatbook.core.frames import repartition_small_scan
from beatbook.jobs import describe, study
from beatbook.operators import timelines
from beatbook.operators.counting import normalize_text_columns
from beatbook.plans.running import run_job
from beatbook.sources.exports import audit_exports
from beatbook.sources.tables import TEXT_FIELDS, load, table_path


def ingest_incident_csv(spark: SparkSession, warehouse: str) -> DataFrame:
    """Parse the CSV exports into typed, normalized records and quarantine malformed lines."""
    return run_job(describe.ingest, spark, warehouse, "incident_lines")


def ingest_line_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the lines of every export by status: header, blank, malformed (by reason) or accepted."""
    return audit_exports(
        repartition_small_scan(load(spark, warehouse, "incident_lines"))
    )


def tidy_incident_text(spark: SparkSession, warehouse: str) -> DataFrame:
    """Normalize the six text fields of each stored incident to title case."""
    return normalize_text_columns(
        repartition_small_scan(load(spark, warehouse, "incidents")).select(
            "incident_id", *TEXT_FIELDS
        )
    )


def timestamp_parts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Extract each incident's date and time parts and check its recorded weekday against the timestamp."""
    return timelines.timestamp_parts(load(spark, warehouse, "incidents"))


def resumable_study_run(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the study pipeline through the rules stage, then resume it to completion in a second run."""
    exports_path = table_path(warehouse, "incident_lines")
    output_dir = create_scratch_dir(spark)
    study.run_study(spark, exports_path, output_dir, last_stage="rules")
    return study.run_study(spark, exports_path, output_dir)
