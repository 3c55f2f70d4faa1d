"""Queries that run the streaming jobs on all available warehouse data and return their saved output."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans.running import run_stream
from beatbook.streaming import counts, ingest, models


def stream_csv_ingest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count loaded and quarantined lines per export file."""
    return run_stream(ingest.stream_ingest, spark, warehouse, "incident_lines")


def stream_hour_bin_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count new reports and late arrivals per district, day and three-hour bin."""
    return run_stream(counts.stream_hour_bins, spark, warehouse, "incident_feed")


def stream_top_addresses(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the 25 address points with the most new reports."""
    return run_stream(counts.stream_top_points, spark, warehouse, "incident_feed")


def stream_resolution_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the feed's active incidents by district and resolution."""
    return run_stream(counts.stream_resolutions, spark, warehouse, "incident_feed")


def stream_model_error_monitor(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each classifier's daily error rate and failures."""
    return run_stream(counts.stream_model_errors, spark, warehouse, "prediction_log")


def stream_rule_confidence(spark: SparkSession, warehouse: str) -> DataFrame:
    """Evaluate the association rules mined from stored incidents against new reports."""
    return run_stream(
        models.stream_rules, spark, warehouse, "incidents", "incident_feed"
    )


def stream_score_incidents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict each new report's category and flag whether it matches the reported category."""
    return run_stream(
        models.stream_scores,
        spark,
        warehouse,
        "incident_feed",
        "encoded_lines",
        "code_book",
    )


def stream_gaussian_refit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Refit the Gaussian naive Bayes model on all numeric records received so far."""
    return run_stream(models.stream_refit, spark, warehouse, "encoded_lines")
