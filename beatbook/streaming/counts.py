"""Streaming aggregations over the incident feed and the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    make_dt_interval,
    try_divide,
)

from beatbook.core.folders import join_path
from beatbook.core.frames import deduplicate_stream
from beatbook.functions.clock import bin_start
from beatbook.functions.places import has_finite_point
from beatbook.operators.counting import count_by_normalized_keys, normalize_text_columns
from beatbook.operators.feed import STATE_TABLE_PARTITIONS, FeedCounts, new_reports
from beatbook.operators.frequency import TOP_POINTS, top_points
from beatbook.sources.keyed import KeyedTable
from beatbook.sources.tables import get_schema, stream_table
from beatbook.streaming.runner import StreamJob


def stream_hour_bins(
    spark: SparkSession,
    feed: str,
    output: str,
    bin_hours: int = 3,
    late_hours: int = 24,
) -> StreamJob:
    """Maintain a ``counts`` table of new and late reports per district and time bin of each day."""
    is_late = col("sent_at") > col("ts") + make_dt_interval(hours=lit(late_hours))
    reports = new_reports(
        stream_table(spark, feed, "incident_feed"),
        "pd_district",
        bin_start(col("ts"), bin_hours).alias("bin_start"),
        is_late.alias("is_late"),
    )
    keys = ["pd_district", "bin_start"]
    grouped = normalize_text_columns(reports).dropna(subset=keys).groupBy(*keys)
    counts = grouped.agg(
        count("*").alias("incidents"), count_if("is_late").alias("late_reports")
    )
    return _build_upsert_job(counts, keys, output)


def stream_model_errors(
    spark: SparkSession, prediction_log: str, output: str
) -> StreamJob:
    """Maintain a ``counts`` table of cases, failed predictions and errors per classifier and day."""
    log = stream_table(spark, prediction_log, "prediction_log")
    cases = deduplicate_stream(log.drop("probabilities"), ["case_id", "model_name"])
    is_misclassified = col("label") != col("prediction")
    daily_counts = cases.groupBy(
        "model_name", col("scored_at").cast("date").alias("score_date")
    ).agg(
        count("*").alias("cases"),
        count_if(isnull("prediction")).alias("failed"),
        count(is_misclassified).alias("judged"),
        count_if(is_misclassified).alias("wrong"),
    )
    error_rates = daily_counts.withColumn("error_rate", try_divide("wrong", "judged"))
    return _build_upsert_job(error_rates, ["model_name", "score_date"], output)


def stream_top_points(
    spark: SparkSession, feed: str, output: str, limit: int = TOP_POINTS
) -> StreamJob:
    """Maintain a ``top_points`` table of the address points with the most new reports.

    The streaming state holds a count for every point. Counts never decrease, so only the previous
    top points and the points updated in the current batch need to be ranked.
    """
    keys = ["address", "x", "y"]
    reports = new_reports(
        stream_table(spark, feed, "incident_feed").filter(has_finite_point()), *keys
    )
    counts = (
        normalize_text_columns(reports)
        .dropna()
        .groupBy(*keys)
        .agg(count("*").alias("incidents"))
    )
    schema = "point_no int, address string, x double, y double, incidents bigint"
    top_table = KeyedTable(spark, join_path(output, "top_points"), schema, ["point_no"])

    def save_batch(updated_counts: DataFrame, version: int) -> None:
        candidates = updated_counts.unionByName(top_table.read().drop("point_no"))
        latest_counts = candidates.groupBy(*keys).agg(
            F.max("incidents").alias("incidents")
        )
        top_table.upsert(top_points(latest_counts, limit), version)

    return StreamJob(counts, output, save_batch, top_table.read)


def stream_resolutions(
    spark: SparkSession, feed: str, output: str, parts: int = STATE_TABLE_PARTITIONS
) -> StreamJob:
    """Maintain ``counts`` of active incidents by district and resolution, applying amendments and withdrawals.

    The ``states`` table is split into ``parts`` partitions by incident id. Each batch reads only the
    affected partitions.
    """
    keys = ["pd_district", "resolution"]

    def count_incidents(incidents: DataFrame) -> DataFrame:
        return count_by_normalized_keys(incidents, *keys, weight="weight")

    tracker = FeedCounts(
        spark, output, keys, get_schema("incident_feed", keys), count_incidents, parts
    )
    messages = stream_table(spark, feed, "incident_feed")
    return StreamJob(
        messages,
        output,
        lambda batch, _: tracker.apply(batch),
        tracker.counts.read,
        stateful=False,
    )


def _build_upsert_job(
    aggregated_df: DataFrame, keys: list[str], output: str
) -> StreamJob:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in aggregated_df.dtypes
    )
    table = KeyedTable(
        aggregated_df.sparkSession, join_path(output, "counts"), schema, keys
    )
    return StreamJob(aggregated_df, output, table.upsert, table.read)
