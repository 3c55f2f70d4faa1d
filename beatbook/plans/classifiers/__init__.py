"""Training and scoring queries for the incident category classifiers."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.core.folders import join_path, create_scratch_dir
from beatbook.core.frames import repartition_small_scan
from beatbook.jobs import (
    classifiers,
    comparison,
    numeric_models,
    saved_models,
    tree_tools,
)
from beatbook.models import gaussian
from beatbook.models.categorical_bayes import classify_reports
from beatbook.plans.running import run_job
from beatbook.sources.tables import load, table_path


def logistic_regression_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Train logistic regression on 60% of the encoded dataset and return predictions for every record."""
    return run_job(
        numeric_models.logistic_regression,
        spark,
        warehouse,
        "encoded_lines",
        "code_book",
    )


def logistic_sweep_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the validation error of 22 logistic regression hyperparameter settings and flag the best."""
    return run_job(numeric_models.logistic_sweep, spark, warehouse, "encoded_lines")


def saved_sweep_winner(spark: SparkSession, warehouse: str) -> DataFrame:
    """Save and reload the best model from the hyperparameter sweep, then score every record."""
    dataset_path = table_path(warehouse, "encoded_lines")
    sweep_dir = create_scratch_dir(spark)
    numeric_models.logistic_sweep(spark, dataset_path, sweep_dir)
    return numeric_models.score_with_winner(
        spark, join_path(sweep_dir, "model"), dataset_path, create_scratch_dir(spark)
    )


def logistic_coefficients(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the coefficients of a logistic regression trained to convergence on the full encoded dataset."""
    return run_job(numeric_models.logistic_weights, spark, warehouse, "encoded_lines")


def one_hot_logistic_regression(spark: SparkSession, warehouse: str) -> DataFrame:
    """Train logistic regression with one-hot features on 60% of the incidents and return its predictions."""
    return run_job(classifiers.validate_one_hot_logistic, spark, warehouse, "incidents")


def naive_bayes_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Train Gaussian naive Bayes on 70% of the encoded dataset and return per-record predictions and log loss."""
    return run_job(numeric_models.naive_bayes, spark, warehouse, "encoded_lines")


def gaussian_class_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the mean and standard deviation per label and feature over the full encoded dataset."""
    return gaussian.unpivot_model(
        run_job(numeric_models.train_gaussian, spark, warehouse, "encoded_lines")
    )


def gaussian_class_scoring(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict the category of each unlabeled report with Gaussian naive Bayes."""
    return run_job(
        numeric_models.score_gaussian,
        spark,
        warehouse,
        "encoded_lines",
        "code_book",
        "unlabeled_incidents",
    )


def categorical_naive_bayes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict the category of each unlabeled report with categorical naive Bayes on unencoded values."""
    reports = repartition_small_scan(load(spark, warehouse, "unlabeled_incidents"))
    return classify_reports(load(spark, warehouse, "incidents"), reports)


def decision_tree_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return predictions from a tree on calendar features and district, trained on 60% of the CSV exports."""
    return run_job(classifiers.decision_tree, spark, warehouse, "incident_lines")


def address_decision_tree(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return predictions from a tree on hour, weekday, district and address, trained on 60% of the incidents."""
    return run_job(classifiers.validate_tree, spark, warehouse, "incidents")


def tree_depth_cross_validation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the three-fold cross-validation error of the calendar-feature tree at five depths and flag the best."""
    return run_job(tree_tools.tune_tree_depth, spark, warehouse, "incidents")


def tree_model_dump(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export the calendar-feature tree's nodes as a table for inspection and reproducing predictions."""
    return run_job(tree_tools.dump_tree, spark, warehouse, "incidents")


def saved_model_scoring(spark: SparkSession, warehouse: str) -> DataFrame:
    """Train, save and reload a decision tree, then predict the category of each unlabeled report."""
    return _score_with_saved_model(spark, warehouse, "tree").drop("probability")


def retrain_and_promote_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score the latest month with the saved tree and one retrained with the feed, and report which is now current."""
    return run_job(
        saved_models.retrain_and_promote, spark, warehouse, "incidents", "incident_feed"
    )


def random_forest_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Train a 50-tree random forest on the CSV exports and return its predictions on the training data."""
    return run_job(classifiers.random_forest, spark, warehouse, "incident_lines")


def random_forest_holdout(spark: SparkSession, warehouse: str) -> DataFrame:
    """Train a random forest on 60% of the incidents and return a prediction and probability per incident."""
    return run_job(classifiers.validate_forest, spark, warehouse, "incidents")


def saved_forest_scoring(spark: SparkSession, warehouse: str) -> DataFrame:
    """Train, save and reload a random forest, then return a category and probability per unlabeled report."""
    return _score_with_saved_model(spark, warehouse, "forest")


def forest_model_dump(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export the nodes of every tree in the forest as a table from which predictions can be reproduced."""
    return run_job(tree_tools.dump_forest, spark, warehouse, "incidents")


def forest_feature_importance(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank hour, weekday, district and address by random forest feature importance."""
    return run_job(classifiers.rank_features, spark, warehouse, "incidents")


def classifier_comparison(spark: SparkSession, warehouse: str) -> DataFrame:
    """Train all four classifiers on earlier years and return their predictions for the latest year."""
    return run_job(comparison.compare_classifiers, spark, warehouse, "incidents")


def _score_with_saved_model(
    spark: SparkSession, warehouse: str, kind: str
) -> DataFrame:
    model_dir = create_scratch_dir(spark)
    saved_models.train_model(spark, table_path(warehouse, "incidents"), model_dir, kind)
    return saved_models.score_reports(
        spark,
        model_dir,
        table_path(warehouse, "unlabeled_incidents"),
        create_scratch_dir(spark),
    )
