"""Categorical naive Bayes on raw feature values, with Laplace (add-one) smoothing."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_distinct,
    element_at,
    get,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    transform,
    try_divide,
    try_element_at,
    zip_with,
)

from beatbook.core.frames import checkpointed, with_expensive_columns
from beatbook.core.joins import lookup_join, estimate_size_bytes
from beatbook.functions.constants import typed_literal
from beatbook.functions.features import PLACE_FEATURES
from beatbook.functions.measures import sum_where
from beatbook.models.training import collect_for_model
from beatbook.operators.counting import feature_counts
from beatbook.operators.dictionaries import feature_values

# Scores within this relative tolerance of the maximum count as ties, to allow for floating-point error.
TIE_TOLERANCE = 1e-14


def classify_reports(
    incidents: DataFrame, reports: DataFrame, features: Sequence[str] = PLACE_FEATURES
) -> DataFrame:
    """Return the most likely category (``predicted``) and its ``probability`` for each report.

    The model has one row per feature value, holding its likelihood under every category. Rare addresses
    therefore need no bucketing, and scoring takes one lookup per feature. Unseen values are ignored.
    """
    counts = checkpointed(
        feature_counts(incidents, features, by=["category"]).dropna(subset="category")
    )
    classes = _compute_class_counts(counts, features)
    model = checkpointed(_compute_likelihoods(counts, classes, features))

    df = feature_values(reports, features, "report_id")
    scores = typed_literal([row.prior for row in classes], "array<double>")
    neutral_factors = array_repeat(lit(1.0), len(classes))
    bytes_by_feature = dict(
        model.groupBy("feature").agg(estimate_size_bytes(model)).collect()
    )
    for feature in features:
        lookup_df = (
            model.filter(col("feature") == feature)
            .drop("feature")
            .toDF(feature, f"given_{feature}")
        )
        df = lookup_join(df, lookup_df, [feature], bytes_by_feature.get(feature, 0))
        scores = zip_with(
            scores, coalesce(f"given_{feature}", neutral_factors), lambda x, y: x * y
        )

    scored = with_expensive_columns(
        df.withColumn("scores", scores), {"best": array_max("scores")}
    )
    is_best = transform(
        "scores", lambda score: score >= col("best") * (1 - TIE_TOLERANCE)
    )
    return scored.select(
        "report_id",
        get(_class_names_literal(classes), array_position(is_best, True) - 1).alias(
            "predicted"
        ),
        try_divide("best", aggregate("scores", lit(0.0), lambda acc, x: acc + x)).alias(
            "probability"
        ),
    )


def _compute_class_counts(counts: DataFrame, features: Sequence[str]) -> list[Row]:
    """Collect each category's incident count (``prior``) and non-null count per feature, sorted by category."""
    non_null = [
        sum_where(isnotnull("term") & (col("feature") == feature)).alias(feature)
        for feature in features
    ]
    prior = sum_where(col("feature") == features[0]).alias("prior")
    return collect_for_model(
        counts.groupBy("category").agg(prior, *non_null).orderBy("category")
    )


def _compute_likelihoods(
    counts: DataFrame, classes: Sequence[Row], features: Sequence[str]
) -> DataFrame:
    """Compute the smoothed likelihood of each (``feature``, ``term``) pair under every category."""
    cardinalities = Counter(
        dict(counts.groupBy("feature").agg(count_distinct("term")).collect())
    )
    denominators = {
        feature: [row[feature] + cardinalities[feature] for row in classes]
        for feature in features
    }
    category_counts = map_from_entries(
        collect_list(struct("category", "incidents"))
    ).alias("seen")
    likelihoods = zip_with(
        _class_names_literal(classes),
        element_at(
            typed_literal(denominators, "map<string, array<bigint>>"), col("feature")
        ),
        lambda category, denominator: (
            coalesce(try_element_at("seen", category), lit(0)) + 1
        )
        / denominator,
    )
    term_counts = counts.dropna().groupBy("feature", "term").agg(category_counts)
    return term_counts.select("feature", "term", likelihoods.alias("likelihoods"))


def _class_names_literal(classes: Sequence[Row]) -> Column:
    return typed_literal([row.category for row in classes], "array<string>")
