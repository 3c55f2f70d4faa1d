"""Classification jobs on categorical features: decision trees, random forests and one-hot logistic regression."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from beatbook.core.folders import join_path
from beatbook.core.frames import saved
from beatbook.functions.features import CALENDAR_FEATURES, PLACE_FEATURES
from beatbook.functions.measures import log_loss
from beatbook.jobs.figures import Stopwatch, compute_metrics_by_split
from beatbook.jobs.intake import (
    extract_examples,
    read_incident_counts,
    read_incident_examples,
    read_exports,
)
from beatbook.models import logistic, trees
from beatbook.models.categorical import RARE_SHARE, Classifier, TrainingCells
from beatbook.operators.splits import random_split
from beatbook.sources import reports


def decision_tree(
    spark: SparkSession, exports: str, output: str, max_depth: int = trees.TREE_DEPTH
) -> DataFrame:
    """Train and evaluate a decision tree on a 60/40 split of CSV exports, using calendar features and district.

    Writes ``predictions`` for all records and a match ``report`` for the held-out set.
    """
    examples, line_counts = extract_examples(
        read_exports(spark, exports), CALENDAR_FEATURES, output
    )
    split_df = random_split(examples, "line_id")
    stopwatch = Stopwatch()
    with stopwatch.timing("training"):
        tree = trees.fit_tree(
            TrainingCells(_get_training_rows(split_df), CALENDAR_FEATURES), max_depth
        )
    with stopwatch.timing("prediction"):
        scored_df = tree.predict(split_df).select(
            "line_id", "category", "held_out", "predicted"
        )
        predictions = saved(scored_df, join_path(output, "predictions"))
    metrics = compute_metrics_by_split(predictions, "category", "predicted")
    _write_prediction_report(
        predictions.filter("held_out"), metrics["held_out"]["error_rate"], output
    )
    reports.write_summary(
        spark, output, {"lines": line_counts, **metrics, "seconds": stopwatch.seconds}
    )
    return predictions


def random_forest(
    spark: SparkSession,
    exports: str,
    output: str,
    tree_count: int = trees.FOREST_TREES,
    max_depth: int = trees.FOREST_DEPTH,
    rare_share: float = RARE_SHARE,
) -> DataFrame:
    """Train a random forest on all CSV exports using hour, weekday, district and address, and score the same records.

    Writes ``predictions`` and a match ``report``. Accuracy is measured on the training set and is
    therefore optimistic; use :func:`validate_forest` to evaluate on held-out incidents.
    """
    examples, line_counts = extract_examples(
        read_exports(spark, exports), PLACE_FEATURES, output
    )
    stopwatch = Stopwatch()
    with stopwatch.timing("training"):
        forest = trees.fit_forest(
            TrainingCells(examples, PLACE_FEATURES, rare_share=rare_share),
            tree_count,
            max_depth,
        )
    with stopwatch.timing("prediction"):
        scored_df = forest.predict(examples).select(
            "line_id",
            "category",
            "predicted",
            _is_correct_prediction().alias("matched"),
        )
        predictions = saved(scored_df, join_path(output, "predictions"))
    metrics = compute_metrics_by_split(
        predictions.withColumn("held_out", lit(False)), "category", "predicted"
    )["training"]
    _write_prediction_report(predictions, metrics["error_rate"], output)
    reports.write_summary(
        spark,
        output,
        {"lines": line_counts, "training": metrics, "seconds": stopwatch.seconds},
    )
    return predictions


def validate_tree(
    spark: SparkSession,
    incidents: str,
    output: str,
    max_depth: int = trees.TREE_DEPTH,
    rare_share: float = RARE_SHARE,
) -> DataFrame:
    """Train and evaluate a tree on a 60/40 split of stored incidents, using hour, weekday, district and address."""
    split_df, training = _split_incidents(spark, incidents, rare_share)
    tree = trees.fit_tree(training, max_depth)
    scored_df = tree.predict(split_df).select(
        "incident_id", "category", "held_out", "predicted"
    )
    predictions = saved(scored_df, join_path(output, "predictions"))
    reports.write_summary(
        spark, output, compute_metrics_by_split(predictions, "category", "predicted")
    )
    return predictions


def validate_forest(
    spark: SparkSession,
    incidents: str,
    output: str,
    tree_count: int = trees.FOREST_TREES,
    max_depth: int = trees.FOREST_DEPTH,
    rare_share: float = RARE_SHARE,
) -> DataFrame:
    """Train a random forest on 60% of stored incidents and report accuracy and log loss on the rest."""
    split_df, training = _split_incidents(spark, incidents, rare_share)
    return _save_evaluation(
        trees.fit_forest(training, tree_count, max_depth), split_df, output
    )


def validate_one_hot_logistic(
    spark: SparkSession, incidents: str, output: str, rare_share: float = RARE_SHARE
) -> DataFrame:
    """Train one-hot logistic regression on 60% of stored incidents and report accuracy and log loss on the rest."""
    split_df, training = _split_incidents(spark, incidents, rare_share)
    return _save_evaluation(logistic.fit_one_hot_logistic(training), split_df, output)


def rank_features(
    spark: SparkSession, incidents: str, output: str, rare_share: float = RARE_SHARE
) -> DataFrame:
    """Rank hour, weekday, district and address by feature importance in a forest trained on all stored incidents."""
    training = TrainingCells(
        read_incident_counts(spark, incidents, PLACE_FEATURES),
        PLACE_FEATURES,
        "incidents",
        rare_share,
    )
    importance = trees.feature_importance(spark, trees.fit_forest(training))
    return saved(importance, join_path(output, "importance"))


def _get_training_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(~col("held_out"))


def _is_correct_prediction() -> Column:
    return col("category") == col("predicted")


def _split_incidents(
    spark: SparkSession, incidents: str, rare_share: float
) -> tuple[DataFrame, TrainingCells]:
    split_df = random_split(
        read_incident_examples(spark, incidents, PLACE_FEATURES), "incident_id"
    )
    return split_df, TrainingCells(
        _get_training_rows(split_df), PLACE_FEATURES, rare_share=rare_share
    )


def _save_evaluation(
    classifier: Classifier, split_df: DataFrame, output: str
) -> DataFrame:
    scored_df = classifier.assess(split_df).select(
        "incident_id", "category", "held_out", "predicted", "p_category"
    )
    predictions = saved(scored_df, join_path(output, "predictions"))
    metrics = compute_metrics_by_split(
        predictions, "category", "predicted", log_loss=avg(log_loss(col("p_category")))
    )
    reports.write_summary(split_df.sparkSession, output, metrics)
    return predictions


def _write_prediction_report(
    predictions: DataFrame, error_rate: float | None, output: str
) -> None:
    reports.write_report(
        join_path(output, "report"),
        reports.build_static_section(
            predictions.sparkSession,
            reports.PREDICTION_HEADER,
            f"{reports.ERROR_RATE_PREFIX}{error_rate}",
        ),
        predictions.select(
            reports.format_match_line(
                _is_correct_prediction(), col("category"), col("predicted")
            )
        ),
    )
