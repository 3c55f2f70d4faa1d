"""Approximate aggregations with documented error bounds, for when exact counts would shuffle too much data.

Sketches are merged in two stages: first within batches of a few hundred tasks, then across batches.
A scan can therefore have any number of tasks without a single task having to merge every sketch.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    year,
)

from beatbook.core.frames import checkpointed, stage_to_disk
from beatbook.core.joins import lookup_join
from beatbook.functions.places import has_finite_point
from beatbook.operators.counting import counted, normalize_text_columns, with_total
from beatbook.operators.itemsets import (
    BASKET_FIELDS,
    MIN_SUPPORT,
    frequent_itemsets,
    is_frequent,
    weighted_baskets,
)
from beatbook.operators.splits import uniform_from_id
from beatbook.sources.tables import COUNTED_FIELDS

PERCENTILES = (1, 25, 50, 75, 99)

TASKS_PER_MERGE = 512

HEAVY_SHARE = 0.002
# This many counters per potential heavy hitter keeps the sketch error below half a heavy hitter's count.
COUNTERS_PER_HEAVY_ADDRESS = 8


def distinct_addresses(incidents: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct ``addresses`` per category and year. A null category or year marks a subtotal.

    A theta sketch keeps the 2 ** ``sketch_bits`` smallest hashes. It is exact up to that many
    addresses, has a standard error of 0.8% above that by default, and does not depend on row order.
    Subtotals merge the sketches instead of rescanning the incidents.
    """
    sketch_input = _prepare_sketch_input(
        incidents.select("category", year("ts").alias("ts_year"), "address")
    )
    sketches = sketch_input.groupBy("category", "ts_year", "batch").agg(
        count("*").alias("incidents"),
        theta_sketch_agg(xxhash64("address"), sketch_bits).alias("sketch"),
    )
    sketches = checkpointed(sketches)
    agg_exprs = (
        coalesce(F.sum("incidents"), lit(0)).alias("incidents"),
        theta_sketch_estimate(theta_union_agg("sketch", sketch_bits)).alias(
            "addresses"
        ),
    )
    grouped = sketches.groupingSets(
        [["category", "ts_year"], ["category"], ["ts_year"]], "category", "ts_year"
    )
    return grouped.agg(*agg_exprs).unionByName(
        sketches.agg(*agg_exprs), allowMissingColumns=True
    )


def approx_heavy_hitter_addresses(
    incidents: DataFrame, min_share: float = HEAVY_SHARE
) -> DataFrame:
    """Find the addresses whose ``estimate`` is at least ``min_share`` of ``total``, in one scan.

    ``total`` counts the incidents that have an address. A fixed-size Misra-Gries sketch never misses
    a heavy hitter and avoids shuffling addresses. Its estimates depend on row order, but they never
    undercount, and they overcount by less than half the threshold.
    """
    max_items_tracked = math.ceil(COUNTERS_PER_HEAVY_ADDRESS / min_share)
    sketch = expr(f"approx_top_k_accumulate(address, {max_items_tracked})").alias(
        "sketch"
    )
    sketches = (
        _prepare_sketch_input(incidents.select("address"))
        .groupBy("batch")
        .agg(sketch, count("*").alias("incidents"))
    )
    # Group by a constant: Spark cannot combine zero sketches, which a global aggregation would attempt on empty partitions.
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_items_tracked})"
    )
    summary = sketches.groupBy(lit("all")).agg(
        top_k.alias("top"), F.sum("incidents").alias("total")
    )
    counts = summary.select(inline("top").alias("address", "estimate"), "total")
    return counts.filter(is_frequent(col("estimate"), col("total"), min_share))


def heavy_hitter_addresses(
    incidents: DataFrame, min_share: float = HEAVY_SHARE
) -> DataFrame:
    """Like :func:`approx_heavy_hitter_addresses`, but exact in any row order: a second scan counts only the candidates."""
    candidates = checkpointed(
        approx_heavy_hitter_addresses(incidents, min_share).select("address")
    )
    addresses = normalize_text_columns(incidents.select("address")).dropna()
    joined = lookup_join(
        addresses, candidates.withColumn("candidate", col("address")), ["address"]
    )
    counts = with_total(checkpointed(counted(joined, "candidate"))).dropna()
    return counts.filter(is_frequent(col("incidents"), col("total"), min_share)).toDF(
        "address", "estimate", "total"
    )


def estimate_frequent_itemsets(
    incidents: DataFrame,
    min_support: float = MIN_SUPPORT,
    error_margin: float = 0.003,
    failure_prob: float = 1e-9,
) -> DataFrame:
    """Estimate frequent itemsets from a uniform sample of the whole table.

    With probability at least 1 - ``failure_prob``, all ``support`` values are within ``error_margin``
    of their true values. The sample size is independent of the table size: 1.5 million rows by
    default (Riondato and Upfal, 2014). Smaller tables are used in full.
    """
    sample_size = (len(BASKET_FIELDS) - math.log(failure_prob)) / (2 * error_margin**2)
    sample_fraction = sample_size / max(incidents.count(), 1)
    sample = stage_to_disk(
        incidents.filter(uniform_from_id("incident_id") < sample_fraction).select(
            *COUNTED_FIELDS
        )
    )
    itemsets = frequent_itemsets(weighted_baskets(sample, min_support), min_support)
    return itemsets.select("items", (col("freq") / col("total")).alias("support"))


def coordinate_quantiles(
    incidents: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    sketch_size: int = 16_384,
) -> DataFrame:
    """Estimate percentiles of x and y per district, without interpolation.

    A KLL sketch is exact up to ``sketch_size`` values. Above that, the default rank error is about 0.02%.
    """
    points = _prepare_sketch_input(
        incidents.filter(has_finite_point()).select("pd_district", "x", "y")
    )
    sketches = points.groupBy("pd_district", "batch").agg(
        count("*").alias("incidents"),
        *(kll_sketch_agg_double(axis, sketch_size).alias(axis) for axis in "xy"),
    )
    probabilities = lit([pct / 100 for pct in percentiles])
    district_quantiles = sketches.groupBy("pd_district").agg(
        F.sum("incidents").alias("incidents"),
        *(
            kll_sketch_get_quantile_double(
                kll_merge_agg_double(axis), probabilities
            ).alias(axis)
            for axis in "xy"
        ),
    )
    axis_quantiles = district_quantiles.unpivot(
        ["pd_district", "incidents"], ["x", "y"], "axis", "coordinates"
    )
    percentile_cols = explode(
        map_from_arrays(lit(list(percentiles)), "coordinates")
    ).alias("pct", "coordinate")
    return axis_quantiles.select("*", percentile_cols).select(
        "pd_district", "axis", "pct", "incidents", "coordinate"
    )


def _prepare_sketch_input(rows: DataFrame) -> DataFrame:
    return (
        normalize_text_columns(rows)
        .dropna()
        .withColumn("batch", floor(spark_partition_id() / TASKS_PER_MERGE))
    )
