"""Multi-dimensional incident counts. Each report is derived from a single aggregation of the incidents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    grouping_id,
    hour,
    lit,
    nullif,
    sequence,
)

from beatbook.core.frames import repartition_small_scan, checkpointed
from beatbook.core.ranking import with_global_row_number
from beatbook.functions.clock import (
    HOURS_PER_DAY,
    WEEKDAYS,
    bin_label,
    first_hour_of_bin,
)
from beatbook.functions.measures import weighted_mode, sum_where
from beatbook.operators.counting import summed, count_by_normalized_keys

UNRESOLVED = "None"


def count_cube(incidents: DataFrame, bin_width: int = 3) -> DataFrame:
    """Count incidents by every subset of category, district, weekday, resolution and hour bin.

    ``rolled_up`` is the grouping ID: one bit is set per rolled-up dimension, with category as the most
    significant. It distinguishes subtotals from null values. The cube expands pre-aggregated counts
    rather than raw incidents.
    """
    hour_bin = bin_label(first_hour_of_bin(hour("ts"), bin_width), bin_width).alias(
        "hour_bin"
    )
    base_counts = checkpointed(
        count_by_normalized_keys(
            incidents, "category", "pd_district", "day_of_week", "resolution", hour_bin
        )
    )
    dimensions = base_counts.columns[:-1]
    cube = repartition_small_scan(base_counts, *dimensions).cube(*dimensions)
    return cube.agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("incidents").alias("incidents"),
    ).select("rolled_up", *dimensions, "incidents")


def weekday_hour_profile(incidents: DataFrame) -> DataFrame:
    """Return all 168 weekday-hour slots per district, with each slot's district ``share`` and citywide share."""
    slot_keys = ["day_of_week", "ts_hour"]
    counts = count_by_normalized_keys(
        incidents, "pd_district", "day_of_week", hour("ts").alias("ts_hour")
    )
    counts = counts.dropna().filter(col("day_of_week").isin(*WEEKDAYS))
    slot_grid = (
        summed(counts, "pd_district", name="district_total")
        .withColumn("day_of_week", explode(lit(list(WEEKDAYS))))
        .withColumn("ts_hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
    )
    slot_counts = slot_grid.join(counts, ["pd_district", *slot_keys], "left").fillna(
        {"incidents": 0}
    )
    slot_window = Window.partitionBy(*slot_keys)
    return slot_counts.select(
        "pd_district",
        *slot_keys,
        "incidents",
        (col("incidents") / col("district_total")).alias("share"),
        (
            F.sum("incidents").over(slot_window)
            / F.sum("district_total").over(slot_window)
        ).alias("city_share"),
    )


def district_category_interest(incidents: DataFrame) -> DataFrame:
    """Compute each category's share of each district minus its citywide share.

    Pairs with no incidents are included. They are generated by numbering the categories and joining
    each district to those numbers, so neither side has to fit in memory.
    """
    pair_counts = checkpointed(
        count_by_normalized_keys(incidents, "pd_district", "category").dropna()
    )
    total, num_categories = pair_counts.agg(
        F.sum("incidents"), count_distinct("category")
    ).first()
    categories = with_global_row_number(
        summed(pair_counts, "category", name="category_total"),
        ["category"],
        "category_no",
        first=1,
    )
    districts = summed(pair_counts, "pd_district", name="district_total")
    matrix = (
        districts.withColumn(
            "category_no", explode(sequence(lit(1), lit(num_categories)))
        )
        .join(categories, "category_no")
        .join(pair_counts, ["pd_district", "category"], "left")
        .fillna({"incidents": 0})
    )
    confidence = col("incidents") / col("district_total")
    interest = confidence - col("category_total") / lit(total)
    return matrix.select(
        *pair_counts.columns, confidence.alias("confidence"), interest.alias("interest")
    )


def resolution_rates(incidents: DataFrame) -> DataFrame:
    """Compute the resolution rate and most common resolution per category and district, with the citywide rate."""
    counts = count_by_normalized_keys(
        incidents, "category", "pd_district", "resolution"
    ).dropna()
    resolution_stats = (
        counts.withColumn("resolution", nullif("resolution", lit(UNRESOLVED)))
        .groupBy("category", "pd_district")
        .agg(
            F.sum("incidents").alias("incidents"),
            sum_where(col("resolution").isNotNull()).alias("resolved"),
            weighted_mode("resolution").alias("top_resolution"),
        )
    )
    category_window = Window.partitionBy("category")
    return resolution_stats.select(
        "category",
        "pd_district",
        "incidents",
        "resolved",
        (col("resolved") / col("incidents")).alias("resolved_rate"),
        (
            F.sum("resolved").over(category_window)
            / F.sum("incidents").over(category_window)
        ).alias("city_rate"),
        "top_resolution",
    )
