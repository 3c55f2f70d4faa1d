"""Feature profiling before model training. Each profile requires a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    log2,
    try_divide,
    when,
)

from beatbook.core.frames import checkpointed, create_local_df
from beatbook.functions.features import PLACE_FEATURES
from beatbook.functions.measures import weighted_mode, sum_where
from beatbook.operators.counting import feature_counts

CANDIDATE_FEATURES = ("hour", "month", "year", "day", "district", "address")
PROFILED_FEATURES = (*CANDIDATE_FEATURES, "category", "resolution")


def cardinality(
    incidents: DataFrame, features: Sequence[str] = PROFILED_FEATURES
) -> DataFrame:
    """Return each feature's null, distinct and singleton value counts, and its most common value."""
    is_not_null = col("term").isNotNull()
    counts = feature_counts(incidents, features)
    profile = counts.groupBy("feature").agg(
        sum_where(~is_not_null).alias("missing"),
        F.count("term").alias("distinct_terms"),
        count_if(is_not_null & (col("incidents") == 1)).alias("single_terms"),
        weighted_mode("term").alias("top_term"),
        F.max(when(is_not_null, col("incidents"))).alias("top_incidents"),
    )
    return _fill_missing_features(
        features,
        profile,
        ["missing", "distinct_terms", "single_terms", "top_incidents"],
    )


def split_gain(
    incidents: DataFrame, features: Sequence[str] = CANDIDATE_FEATURES
) -> DataFrame:
    """Compute the reduction in category Gini impurity and entropy from splitting on all values of each feature."""
    counts = feature_counts(incidents, features, by=["category"]).dropna()
    # Rows with a null term represent the parent node: the feature's incidents before the split.
    parent_keys = ["feature", "category"]
    grouped = counts.groupingSets(
        [parent_keys, [*parent_keys, "term"]], *parent_keys, "term"
    )
    count, size = col("count"), F.sum("count")
    nodes = (
        grouped.agg(F.sum("incidents").alias("count"))
        .groupBy("feature", "term")
        .agg(
            size.alias("size"),
            (size - F.sum(F.pow(count, 2)) / size).alias("gini"),
            (size * log2(size) - F.sum(count * log2(count))).alias("entropy"),
        )
    )
    sign = when(col("term").isNull(), 1).otherwise(-1)
    gains = nodes.groupBy("feature").agg(
        F.max("size").alias("incidents"),
        F.count("term").alias("distinct_terms"),
        *(
            greatest(F.sum(sign * col(impurity)) / F.max("size"), lit(0.0)).alias(
                f"{impurity}_gain"
            )
            for impurity in ("gini", "entropy")
        ),
    )
    return _fill_missing_features(features, gains, ["incidents", "distinct_terms"])


def drift(
    incidents: DataFrame, reports: DataFrame, features: Sequence[str] = PLACE_FEATURES
) -> DataFrame:
    """Count each feature's values seen only in new ``reports`` and compute the total variation ``distance``."""
    combined = incidents.withColumn("is_new", lit(False)).unionByName(
        reports.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    counts = feature_counts(combined, features, by=["is_new"]).dropna()
    count_aggs = sum_where(~col("is_new")).alias("old"), sum_where(col("is_new")).alias(
        "new"
    )
    term_counts = checkpointed(counts.groupBy("feature", "term").agg(*count_aggs))
    totals = term_counts.groupBy("feature").agg(
        F.sum("old").alias("old_total"), F.sum("new").alias("new_total")
    )
    is_unseen = col("old") == 0
    difference = F.abs(try_divide("old", "old_total") - try_divide("new", "new_total"))
    with_totals = term_counts.join(broadcast(totals), "feature")
    profile = with_totals.groupBy("feature").agg(
        count_if(is_unseen).alias("unseen_terms"),
        sum_where(is_unseen, "new").alias("unseen_reports"),
        (F.sum(difference) / 2).alias("distance"),
    )
    clamped_distance = when(col("distance") > 1, 1.0).otherwise(col("distance"))
    return _fill_missing_features(
        features,
        profile.withColumn("distance", clamped_distance),
        ["unseen_terms", "unseen_reports"],
    )


def _fill_missing_features(
    features: Sequence[str], profile: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Add a row for each feature that has no values, with ``count_cols`` set to zero."""
    feature_names = create_local_df(
        profile.sparkSession, zip(features), "feature string"
    )
    return feature_names.join(broadcast(profile), "feature", "left").fillna(
        dict.fromkeys(count_cols, 0)
    )
