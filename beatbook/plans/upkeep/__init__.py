"""Incremental updates to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.jobs import upkeep
from beatbook.plans.running import run_job


def merge_feed_into_incidents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the incidents table after merging the feed's new, amended and withdrawn reports."""
    return run_job(upkeep.merge_feed, spark, warehouse, "incidents", "incident_feed")


def refresh_frequency_reports(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the frequency counts before and after applying the change feed."""
    return run_job(
        upkeep.refresh_counts, spark, warehouse, "incidents", "incident_feed"
    )


def refresh_association_rules(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the association rules before and after applying the change feed."""
    return run_job(upkeep.refresh_rules, spark, warehouse, "incidents", "incident_feed")


def extend_code_book(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the code book with new entries for previously unseen values."""
    return run_job(upkeep.extend_code_book, spark, warehouse, "code_book", "incidents")
