"""Gaussian naive Bayes on the four encoded features, without class priors.

MLlib's implementation always uses priors and the population variance, so it is not equivalent.
The model is a DataFrame with one row per label: its ``records`` count and each feature's mean and standard deviation.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    exp,
    get,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from beatbook.core.frames import with_expensive_columns
from beatbook.functions.constants import typed_literal
from beatbook.functions.features import FEATURE_CODES, PLACE_FEATURES
from beatbook.functions.measures import log_loss, sample_stddev
from beatbook.models.training import collect_for_model

MODEL_SCHEMA = "label bigint, records bigint, " + ", ".join(
    f"{feature}_mean double, {feature}_stdev double" for feature in PLACE_FEATURES
)
DENSITIES_TYPE = (
    "array<struct<peak: double, means: array<double>, scales: array<double>>>"
)


def fit_gaussian(records: DataFrame) -> DataFrame:
    """Fit the model on encoded records in a single aggregation."""
    moments = []
    for feature, code_col in zip(PLACE_FEATURES, FEATURE_CODES):
        mean = when(sample_stddev(code_col) == 0, F.min(code_col)).otherwise(
            avg(code_col)
        )
        moments += [
            mean.alias(f"{feature}_mean"),
            sample_stddev(code_col).alias(f"{feature}_stdev"),
        ]
    return records.groupBy("label").agg(count("*").alias("records"), *moments)


def update_gaussian(model: DataFrame, records: DataFrame) -> DataFrame:
    """Return new or updated model rows for the labels in ``records``, without rereading the original training data."""
    joined_df = (
        fit_gaussian(records).alias("new").join(model.alias("old"), "label", "left")
    )
    old_count = coalesce("old.records", lit(0))
    new_count = col("new.records")
    total_count = old_count + new_count
    moments = []
    for feature in PLACE_FEATURES:
        mean_col = f"{feature}_mean"
        stdev_col = f"{feature}_stdev"
        mean_delta = coalesce(col(f"old.{mean_col}") - col(f"new.{mean_col}"), lit(0.0))
        sum_of_squares = mean_delta * mean_delta * old_count * new_count / total_count
        for side in ("old", "new"):
            sum_of_squares += coalesce(
                F.pow(f"{side}.{stdev_col}", 2) * (col(f"{side}.records") - 1), lit(0.0)
            )
        moments += [
            (col(f"new.{mean_col}") + mean_delta * old_count / total_count).alias(
                mean_col
            ),
            sqrt(try_divide(sum_of_squares, total_count - 1)).alias(stdev_col),
        ]
    return joined_df.select("label", total_count.alias("records"), *moments)


def has_valid_density() -> Column:
    """Check whether a label's density is defined: at least two records and no zero-variance feature."""
    all_stdevs_positive = reduce(
        and_, (col(f"{feature}_stdev") > 0 for feature in PLACE_FEATURES)
    )
    return coalesce(all_stdevs_positive, lit(False))


def unpivot_model(model: DataFrame) -> DataFrame:
    """Unpivot the model to one row per label and feature."""
    moments = [
        struct(
            lit(feature).alias("feature"),
            "records",
            col(f"{feature}_mean").alias("code_mean"),
            col(f"{feature}_stdev").alias("code_stdev"),
        )
        for feature in PLACE_FEATURES
    ]
    return model.select(
        "label", inline(array(*moments)), has_valid_density().alias("usable")
    )


def predict_gaussian(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the most likely usable label as ``prediction``, with its ``log_density``. Ties go to the lowest label."""
    scored_df, _ = _with_log_densities(df, model)
    return scored_df.select(*df.columns, "prediction", col("_top").alias("log_density"))


def evaluate_gaussian(records: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``prediction``, plus the ``log_density`` and log ``loss`` of each record's true label.

    The maximum log density is subtracted before exponentiating so the sum of likelihoods does not underflow.
    """
    scored_df, labels = _with_log_densities(records, model)
    true_score = get("_scores", array_position(labels, col("label")) - 1)
    max_score = col("_top")
    normalizer = aggregate(
        "_scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    prob = coalesce(try_divide(exp(true_score - max_score), normalizer), lit(0.0))
    return scored_df.select(
        *records.columns,
        "prediction",
        true_score.alias("log_density"),
        log_loss(prob).alias("loss"),
    )


def _with_log_densities(df: DataFrame, model: DataFrame) -> tuple[DataFrame, Column]:
    """Add the log density of each usable label, the maximum log density and the predicted label.

    Return the scored DataFrame and the array of usable labels. The model is collected with a size check
    and embedded in the query plan as a literal, so scoring takes a single pass with no join.
    """
    usable_rows = collect_for_model(model.filter(has_valid_density()).orderBy("label"))
    labels = typed_literal([row.label for row in usable_rows], "array<bigint>")
    densities = typed_literal(list(map(_density_params, usable_rows)), DENSITIES_TYPE)

    def log_density(density: Column) -> Column:
        score = density["peak"]
        for i, code_col in enumerate(FEATURE_CODES):
            score -= (
                F.pow((col(code_col) - density["means"][i]) * density["scales"][i], 2)
                * 0.5
            )
        return score

    scored_df = with_expensive_columns(
        df, {"_scores": transform(densities, log_density)}
    )
    scored_df = with_expensive_columns(scored_df, {"_top": array_max("_scores")})
    return (
        scored_df.withColumn(
            "prediction", get(labels, array_position("_scores", col("_top")) - 1)
        ),
        labels,
    )


def _density_params(label: Row) -> dict:
    """Return a label's ``peak`` log density and each feature's mean and inverse standard deviation."""
    inv_stdevs = [1 / label[f"{feature}_stdev"] for feature in PLACE_FEATURES]
    peak = sum(math.log(inv_stdev / math.sqrt(math.tau)) for inv_stdev in inv_stdevs)
    return {
        "peak": peak,
        "means": [label[f"{feature}_mean"] for feature in PLACE_FEATURES],
        "scales": inv_stdevs,
    }
