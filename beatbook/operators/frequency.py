"""Frequency reports: incident counts by category, weekday, hour, address and other dimensions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    format_string,
    hour,
    inline,
    lit,
    struct,
)

from beatbook.core.frames import checkpointed, create_local_df
from beatbook.core.ranking import top_n_per_group, top_n_overall, with_global_row_number
from beatbook.functions.clock import WEEKDAYS, bin_label, first_hour_of_bin
from beatbook.functions.places import has_finite_point
from beatbook.operators.counting import (
    counted,
    feature_counts,
    summed,
    count_by_normalized_keys,
)

TOP_POINTS = 25
HOUR_BIN_WIDTHS = (1, 2, 3)


def frequency(incidents: DataFrame, field: str) -> DataFrame:
    """Count incidents per non-null value of ``field``, most frequent first."""
    return (
        count_by_normalized_keys(incidents, field)
        .dropna()
        .orderBy(desc("incidents"), field)
    )


def weekday_frequency(incidents: DataFrame) -> DataFrame:
    """Count incidents by ``day_of_week``, returning exactly one row per day from Monday (``day_no`` 1) to Sunday."""
    return _fill_missing_weekdays(count_by_normalized_keys(incidents, "day_of_week"))


def _fill_missing_weekdays(day_counts: DataFrame) -> DataFrame:
    weekdays = create_local_df(
        day_counts.sparkSession,
        enumerate(WEEKDAYS, 1),
        "day_no int, day_of_week string",
    )
    valid_counts = day_counts.filter(col("day_of_week").isin(*WEEKDAYS))
    return weekdays.join(broadcast(valid_counts), "day_of_week", "left").select(
        *weekdays.columns, coalesce("incidents", lit(0)).alias("incidents")
    )


def hour_bin_frequency(
    incidents: DataFrame, widths: Sequence[int] = HOUR_BIN_WIDTHS
) -> DataFrame:
    """Count incidents per non-empty hour bin for each bin ``width`` in hours, from a single hourly aggregation."""
    return _aggregate_hour_bins(
        counted(incidents, hour("ts").alias("hour")).dropna(), widths
    )


def _aggregate_hour_bins(hourly_counts: DataFrame, widths: Sequence[int]) -> DataFrame:
    bins = []
    for width in widths:
        start = first_hour_of_bin(col("hour"), width)
        label = bin_label(start, width)
        bins.append(
            struct(
                lit(width).alias("width"),
                start.alias("first_hour"),
                label.alias("hour_bin"),
            )
        )
    return summed(
        hourly_counts.select(inline(array(*bins)), "incidents"),
        "width",
        "first_hour",
        "hour_bin",
    )


def point_counts(incidents: DataFrame, *by: str) -> DataFrame:
    """Count incidents per address point. An address reported at several coordinates has one point for each."""
    return count_by_normalized_keys(
        incidents.filter(has_finite_point()), *by, "address", "x", "y"
    ).dropna()


def point_sort_order() -> list[Column]:
    """Return the ascending sort keys shared by all address point rankings."""
    return [-col("incidents"), col("address"), col("x"), col("y")]


def ranked_points(incidents: DataFrame) -> DataFrame:
    """Return every address point with its count and its rank as ``point_no``."""
    return with_global_row_number(
        point_counts(incidents), point_sort_order(), "point_no", first=1
    )


def top_points(points: DataFrame, limit: int = TOP_POINTS) -> DataFrame:
    """Return the top ``limit`` points by incident count, with their rank as ``point_no``."""
    return top_n_overall(points, point_sort_order(), limit, "point_no").select(
        "point_no", *points.columns
    )


def top_points_per_category(incidents: DataFrame, limit: int = TOP_POINTS) -> DataFrame:
    """Return each category's top points, with their cumulative share of the category as ``covered``."""
    points = point_counts(incidents, "category")
    top_n = top_n_per_group(points, ["category"], point_sort_order(), limit, "point_no")
    running_total = F.sum("incidents").over(
        Window.partitionBy("category").orderBy("point_no")
    )
    return top_n.join(summed(points, "category", name="total"), "category").select(
        "category",
        "point_no",
        "address",
        "x",
        "y",
        "incidents",
        (running_total / col("total")).alias("covered"),
    )


def frequency_reports(incidents: DataFrame, points: DataFrame) -> DataFrame:
    """Build the eight standard reports as ``report``, ``entry_no``, ``entry`` and ``incidents``.

    ``points`` must be the :func:`point_counts` of the same incidents. The other reports share one additional scan.
    """
    ranked_features = {
        "categories": "category",
        "districts": "district",
        "resolutions": "resolution",
    }
    terms = checkpointed(
        feature_counts(incidents, [*ranked_features.values(), "day", "hour"]).dropna()
    )

    def get_counts(feature: str) -> DataFrame:
        return terms.filter(col("feature") == feature).select("term", "incidents")

    def to_report_entries(
        counts: DataFrame, report: Column, entry_col: str, sort_key: str | Column
    ) -> DataFrame:
        return counts.select(report, entry_col, "incidents", sort_key).toDF(
            "report", "entry", "incidents", "position"
        )

    hour_bins = _aggregate_hour_bins(
        get_counts("hour").withColumn("hour", col("term").cast("int")), HOUR_BIN_WIDTHS
    )
    reports = [
        to_report_entries(get_counts(feature), lit(report), "term", -col("incidents"))
        for report, feature in ranked_features.items()
    ]
    reports += [
        to_report_entries(
            _fill_missing_weekdays(get_counts("day").toDF("day_of_week", "incidents")),
            lit("days"),
            "day_of_week",
            "day_no",
        ),
        to_report_entries(top_points(points), lit("addresses"), "address", "point_no"),
        to_report_entries(
            hour_bins, format_string("hours_%d", "width"), "hour_bin", "first_hour"
        ),
    ]
    numbered_entries = with_global_row_number(
        reduce(DataFrame.union, reports),
        ["position", "entry"],
        "entry_no",
        first=1,
        section="report",
    )
    return numbered_entries.select(
        "report", col("entry_no").cast("int"), "entry", "incidents"
    )
