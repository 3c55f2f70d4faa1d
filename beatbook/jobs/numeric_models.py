"""Classifier jobs for the numeric dataset: logistic regression and Gaussian naive Bayes."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, concat_ws, count, count_if, lit

from beatbook.core.folders import join_path, read_file, write_file
from beatbook.core.frames import saved
from beatbook.jobs.figures import Stopwatch, compute_metrics_by_split
from beatbook.jobs.intake import (
    read_numeric_records,
    read_code_book,
    read_unlabeled_features,
)
from beatbook.models import gaussian, logistic
from beatbook.operators.dictionaries import CodeBook
from beatbook.operators.evaluation import with_category_names
from beatbook.operators.splits import exact_split, random_split
from beatbook.sources import reports


def logistic_regression(
    spark: SparkSession,
    dataset: str,
    code_book: str,
    output: str,
    penalty: float = logistic.REG_PARAM,
) -> DataFrame:
    """Fit a logistic model on 60% of a numeric dataset and evaluate it on the rest.

    Writes ``predictions`` for all records, and a ``report`` of the held-out "true: predicted"
    lines, followed by the timings and the error rate.
    """
    encoder = read_code_book(spark, code_book)
    stopwatch = Stopwatch()
    records, line_counts = read_numeric_records(spark, dataset, output)
    split_df = random_split(records, "line_id")
    with stopwatch.timing("training"):
        model = logistic.fit_logistic(
            logistic.ScaledTrainingSet(split_df.filter(~col("held_out"))), penalty
        )
    with stopwatch.timing("prediction"):
        scored_df = model.assess(encoder.decode(split_df, "label", "category"))
        columns = ("line_id", "label", "category", "held_out", "prediction", "p_label")
        predictions = saved(
            scored_df.select(*columns), join_path(output, "predictions")
        )

    metrics = compute_metrics_by_split(predictions, "label", "prediction")
    error_rate = metrics["held_out"]["error_rate"]
    decoded_df = with_category_names(predictions.filter("held_out"), encoder)
    reports.write_report(
        join_path(output, "report"),
        reports.build_static_section(spark, reports.PREDICTION_HEADER),
        decoded_df.select(concat_ws(": ", "true_category", "predicted_category")),
        reports.build_static_section(
            spark,
            reports.TRAINING_TIME_TEMPLATE.format(stopwatch.seconds["training"]),
            reports.PREDICTION_TIME_TEMPLATE.format(stopwatch.seconds["prediction"]),
            reports.TEST_ERROR_TEMPLATE.format(
                error_rate and round(error_rate, reports.DECIMALS)
            ),
        ),
    )
    reports.write_summary(
        spark, output, {"lines": line_counts, **metrics, "seconds": stopwatch.seconds}
    )
    return predictions


def logistic_sweep(spark: SparkSession, dataset: str, output: str) -> DataFrame:
    """Grid-search eleven regularization strengths, with and without intercepts, on a numeric dataset.

    Writes all ``trials``, and the one with the lowest validation error to ``best_setting.txt``. That
    trial's ``model`` is saved without refitting, along with its hyperparameters and error rate.
    """
    records, line_counts = read_numeric_records(spark, dataset, output)
    trials, best_model = logistic.grid_search(random_split(records, "line_id"))
    best_trial = trials.filter("is_best").first().asDict()
    best_model.save(spark, join_path(output, "model"))
    write_file(spark, join_path(output, "model", "trial.json"), json.dumps(best_trial))
    write_file(
        spark,
        join_path(output, "best_setting.txt"),
        reports.BEST_PARAMS_TEMPLATE.format(**best_trial),
    )
    reports.write_summary(spark, output, {"lines": line_counts, "best": best_trial})
    return saved(trials.coalesce(1), join_path(output, "trials"))


def score_with_winner(
    spark: SparkSession, model: str, dataset: str, output: str
) -> DataFrame:
    """Score a numeric dataset with the best ``model`` saved by a sweep, without refitting.

    Writes ``predictions``. Each row includes the best trial's hyperparameters and error count (``wrong``).
    """
    trial = json.loads(read_file(spark, join_path(model, "trial.json")))
    records, line_counts = read_numeric_records(spark, dataset, output)
    scored_df = logistic.LogisticModel.load(spark, model).assess(
        random_split(records, "line_id")
    )
    column_types = {
        "trial_no": "int",
        "reg_param": "double",
        "intercept": "boolean",
        "wrong": "bigint",
    }
    trial_columns = [
        lit(trial[name]).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    ]
    result_df = scored_df.select(
        "line_id", "label", "held_out", "prediction", "p_label", *trial_columns
    )
    predictions = saved(result_df, join_path(output, "predictions"))
    reports.write_summary(
        spark,
        output,
        {
            "lines": line_counts,
            **compute_metrics_by_split(predictions, "label", "prediction"),
        },
    )
    return predictions


def logistic_weights(
    spark: SparkSession, dataset: str, output: str, penalty: float = logistic.REG_PARAM
) -> DataFrame:
    """Fit a logistic model to convergence on a whole numeric dataset.

    Writes its weights, intercepts and scaling to ``coefficients``.
    """
    records, line_counts = read_numeric_records(spark, dataset, output)
    model = logistic.fit_logistic(
        logistic.ScaledTrainingSet(records),
        penalty,
        tolerance=1e-10,
        max_iterations=1000,
    )
    coefficients = saved(
        model.coefficients(spark).coalesce(1), join_path(output, "coefficients")
    )
    fit_stats = {
        "converged": model.converged,
        "iterations": model.iterations,
        "objective": model.objective,
    }
    reports.write_summary(spark, output, {"lines": line_counts, **fit_stats})
    objective = lit(model.objective).cast("double").alias("objective")
    return coefficients.select("label", "feature", "weight", "records", objective)


def naive_bayes(spark: SparkSession, dataset: str, output: str) -> DataFrame:
    """Fit Gaussian naive Bayes on exactly 70% of a numeric dataset and evaluate it on the rest.

    Writes ``model``, ``dropped_labels`` and ``predictions``.
    """
    records, line_counts = read_numeric_records(spark, dataset, output)
    split_df = exact_split(records, "line_id")
    model, dropped_count = _save_gaussian(
        split_df.filter(~col("held_out")), records, output
    )
    columns = ("line_id", "label", "held_out", "prediction", "log_density", "loss")
    predictions = saved(
        gaussian.evaluate_gaussian(split_df, model).select(*columns),
        join_path(output, "predictions"),
    )
    metrics = compute_metrics_by_split(
        predictions,
        "label",
        "prediction",
        accuracy_percent=100 * count_if(col("label") == col("prediction")) / count("*"),
        total_loss=F.sum("loss"),
        mean_loss=avg("loss"),
        mean_log_density=avg("log_density"),
    )
    reports.write_summary(
        spark,
        output,
        {"lines": line_counts, "dropped_labels": dropped_count, **metrics},
    )
    return predictions


def train_gaussian(spark: SparkSession, dataset: str, output: str) -> DataFrame:
    """Fit Gaussian naive Bayes on a whole numeric dataset. Writes ``model`` and ``dropped_labels``."""
    records, line_counts = read_numeric_records(spark, dataset, output)
    model, dropped_count = _save_gaussian(records, records, output)
    reports.write_summary(
        spark, output, {"lines": line_counts, "dropped_labels": dropped_count}
    )
    return model


def score_gaussian(
    spark: SparkSession, dataset: str, code_book: str, unlabeled: str, output: str
) -> DataFrame:
    """Fit Gaussian naive Bayes on a numeric dataset and predict the category of each unlabeled report."""
    model = train_gaussian(spark, dataset, output)
    features_df = read_unlabeled_features(spark, unlabeled)
    scored_df = predict_gaussian_categories(
        features_df, model, read_code_book(spark, code_book)
    )
    return saved(
        scored_df.select("report_id", "prediction", "predicted", "log_density"),
        join_path(output, "predictions"),
    )


def predict_gaussian_categories(
    features_df: DataFrame, model: DataFrame, encoder: CodeBook
) -> DataFrame:
    """Encode and score normalized feature values, then decode the most likely label into ``predicted``."""
    return encoder.decode(
        gaussian.predict_gaussian(encoder.encode(features_df), model),
        "prediction",
        "predicted",
    )


def _save_gaussian(
    training_df: DataFrame, records: DataFrame, output: str
) -> tuple[DataFrame, int]:
    """Fit and save the model, write the labels in ``records`` it cannot predict, and return it with their count."""
    model = saved(gaussian.fit_gaussian(training_df), join_path(output, "model"))
    dropped_labels = (
        records.select("label")
        .distinct()
        .join(model, "label", "left")
        .filter(~gaussian.has_valid_density())
    )
    dropped_summary = dropped_labels.select(
        "label", coalesce("records", lit(0)).alias("training_records")
    )
    return model, saved(dropped_summary, join_path(output, "dropped_labels")).count()
