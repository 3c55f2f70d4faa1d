"""Classifier evaluation from logged predictions, with baselines for comparison."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.jobs.match_reports import report_matches
from beatbook.operators import evaluation
from beatbook.operators.dictionaries import CodeBook
from beatbook.plans.running import run_job
from beatbook.sources.tables import load


def prediction_match_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Format each logged prediction as a readable line, with category codes decoded to names."""
    return run_job(report_matches, spark, warehouse, "prediction_log", "code_book")


def prediction_error_rates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each classifier's accuracy and error rate alongside the majority-class baseline error."""
    return evaluation.error_rates(load(spark, warehouse, "prediction_log"))


def prediction_log_loss(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each classifier's clipped multiclass log loss."""
    return evaluation.log_losses(load(spark, warehouse, "prediction_log"))


def confusion_matrix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each classifier's confusion matrix of actual versus predicted categories."""
    code_book = CodeBook(load(spark, warehouse, "code_book"))
    return evaluation.confusion_matrix(
        load(spark, warehouse, "prediction_log"), code_book
    )


def per_category_precision_recall(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return precision, recall and F1 per classifier and category, exposing errors that overall accuracy masks."""
    return evaluation.precision_recall(load(spark, warehouse, "prediction_log"))


def probability_calibration(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare each classifier's predicted probabilities with its observed accuracy."""
    return evaluation.calibration(load(spark, warehouse, "prediction_log"))


def model_pair_comparison(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare classifiers pairwise on the records that both scored."""
    return evaluation.compare_model_pairs(load(spark, warehouse, "prediction_log"))


def yearly_baseline_backtest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backtest the majority-class baseline from prior years on each year, citywide and per address."""
    return evaluation.baseline_backtest(load(spark, warehouse, "incidents"))
