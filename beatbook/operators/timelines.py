"""Incident time series. Windows run over daily or monthly counts, so the date range bounds their size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    datediff,
    dayofmonth,
    explode,
    expr,
    floor,
    hour,
    lag,
    lit,
    minute,
    month,
    pmod,
    second,
    sequence,
    trunc,
    try_divide,
    unix_date,
    year,
)

from beatbook.core.frames import checkpointed, stage_to_disk
from beatbook.core.joins import find_skewed_keys, salted_join
from beatbook.functions.clock import (
    MICROS_PER_SECOND,
    wall_clock_micros,
    format_hour,
    weekday_name,
)
from beatbook.functions.text import tidy
from beatbook.operators.counting import (
    counted,
    count_by_normalized_keys,
    normalize_text_columns,
)

WEEK_MICROS = 168 * 3600 * MICROS_PER_SECOND


def timestamp_parts(incidents: DataFrame) -> DataFrame:
    """Extract each incident's date and time parts and check its recorded weekday against the timestamp."""
    ts, date = col("ts"), col("ts").cast("date")
    weekday = weekday_name(ts)
    return incidents.select(
        "incident_id",
        year(date).alias("ts_year"),
        month(date).alias("ts_month"),
        dayofmonth(date).alias("ts_day"),
        hour(ts).alias("ts_hour"),
        minute(ts).alias("ts_minute"),
        second(ts).alias("ts_second"),
        format_hour(ts).alias("hour_token"),
        weekday.alias("weekday_name"),
        (tidy(col("day_of_week")) == weekday).alias("weekday_agrees"),
    )


def monthly_trend(incidents: DataFrame) -> DataFrame:
    """Return zero-filled monthly counts per category, with the trailing 12-month total and year-over-year change."""
    month_start = trunc(col("ts").cast("date"), "month").alias("month_start")
    counts = checkpointed(
        count_by_normalized_keys(incidents, "category", month_start).dropna()
    )
    month_range = counts.agg(
        sequence(F.min("month_start"), F.max("month_start"), expr("INTERVAL 1 MONTH"))
    )
    month_spine = (
        counts.select("category")
        .distinct()
        .withColumn("month_start", explode(month_range.scalar()))
    )
    window = Window.partitionBy("category").orderBy("month_start")
    return (
        month_spine.join(counts, ["category", "month_start"], "left")
        .fillna({"incidents": 0})
        .withColumn(
            "trailing_year", F.sum("incidents").over(window.rowsBetween(-11, 0))
        )
        .withColumn("year_change", col("incidents") - lag("incidents", 12).over(window))
    )


def daily_spikes(
    incidents: DataFrame,
    lookback_days: int = 28,
    factor: int = 3,
    min_incidents: int = 3,
) -> DataFrame:
    """Find dates when a district's count was at least ``factor`` times its mean over the previous ``lookback_days``.

    The first ``lookback_days`` of the data have incomplete history and are never flagged.
    """
    counts = checkpointed(
        count_by_normalized_keys(
            incidents, "pd_district", col("ts").cast("date").alias("spike_date")
        ).dropna()
    )
    first_date = counts.agg(F.min("spike_date")).scalar()
    lookback_window = (
        Window.partitionBy("pd_district")
        .orderBy(unix_date("spike_date"))
        .rangeBetween(-lookback_days, -1)
    )
    scaled_count = lookback_days * col("incidents")
    return (
        counts.withColumn(
            "previous", coalesce(F.sum("incidents").over(lookback_window), lit(0))
        )
        .filter(
            (col("incidents") >= min_incidents)
            & (scaled_count >= factor * col("previous"))
        )
        .filter(datediff("spike_date", first_date) >= lookback_days)
        .withColumn("ratio", try_divide(scaled_count, "previous"))
    )


def repeat_intervals(incidents: DataFrame) -> DataFrame:
    """Compute, per incident, the seconds since the previous one at its address and the count there in the prior week.

    Non-skewed addresses use a single window over their incidents. For skewed addresses, incidents
    are pre-aggregated by timestamp, and the metrics are computed per week and joined back.
    """
    timestamped = incidents.select(
        "incident_id", "address", wall_clock_micros(col("ts")).alias("at")
    )
    events = stage_to_disk(normalize_text_columns(timestamped).dropna())
    skewed_keys = broadcast(find_skewed_keys(events, ["address"]))
    non_skewed, skewed = (
        events.join(skewed_keys, "address", how) for how in ("left_anti", "left_semi")
    )

    event_counts = checkpointed(counted(skewed, "address", "at"))
    metrics = _with_lookback_metrics(
        non_skewed.withColumn("incidents", lit(1)), "address"
    ).unionByName(
        salted_join(skewed, _lookback_by_week(event_counts), ["address", "at"])
    )
    return metrics.select("incident_id", "gap_seconds", "prior_week")


def _lookback_by_week(event_counts: DataFrame) -> DataFrame:
    """Compute lookback metrics partitioned by address and week, spreading a skewed address across many tasks.

    Each week's partition gets copies of the earlier data it needs: the previous week's rows, and
    the address's latest earlier timestamp, regardless of age.
    """
    event_time = col("at")
    week_start = event_time - pmod(event_time, lit(WEEK_MICROS))
    replicated = event_counts.withColumn(
        "week", explode(array(week_start, week_start + WEEK_MICROS))
    )
    previous_event = (
        event_counts.groupBy("address", week_start.alias("week"))
        .agg(F.max(event_time).alias("at"))
        .withColumns(
            {
                "at": lag(event_time).over(
                    Window.partitionBy("address").orderBy("week")
                ),
                "incidents": lit(0),
            }
        )
        .filter(event_time < col("week") - WEEK_MICROS)
    )
    metrics = _with_lookback_metrics(
        replicated.unionByName(previous_event), "address", "week"
    )
    return metrics.filter(col("week") == week_start).drop("week")


def _with_lookback_metrics(event_counts: DataFrame, *partition_cols: str) -> DataFrame:
    """Add lookback metrics in linear time using two cumulative frames; a sliding frame would be re-summed per row."""
    window = Window.partitionBy(*partition_cols).orderBy("at")
    prior_frame = window.rangeBetween(Window.unboundedPreceding, -1)
    expired_frame = window.rangeBetween(Window.unboundedPreceding, -WEEK_MICROS - 1)
    prior_count, expired_count = (
        coalesce(F.sum("incidents").over(frame), lit(0))
        for frame in (prior_frame, expired_frame)
    )
    gap_seconds = floor((col("at") - F.max("at").over(prior_frame)) / MICROS_PER_SECOND)
    return event_counts.withColumns(
        {"gap_seconds": gap_seconds, "prior_week": prior_count - expired_count}
    )
