"""Tests for logistic regression and Gaussian naive Bayes on the numeric dataset, using NumPy as a reference."""

import math
import random
import re
from pathlib import Path

import numpy as np
import pytest

from beatbook.jobs import numeric_models
from beatbook.models import gaussian
from beatbook.sources.tables import table_path
from tests.helpers import (
    query_warehouse,
    read_report_lines,
    to_sorted_rows,
    summary,
    write_warehouse,
)

FEATURE_COLUMNS = ["hour", "day", "district", "address"]


def load_numeric_records(warehouse):
    return (
        query_warehouse(warehouse, "SELECT * FROM numeric_records")
        .to_pandas()
        .set_index("line_id")
        .sort_index()
    )


def write_numeric_dataset(directory, records):
    lines = [
        {"line_id": line_id, "line": ", ".join(map(str, record))}
        for line_id, record in enumerate(records)
    ]
    return write_warehouse(directory, encoded_lines=lines)


def softmax(scores):
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_reference_logistic(records, reg_param=1.0):
    """Fit by Newton's method; return per-label weights and intercepts, the objective and true-label probabilities."""
    labels, label_indices = np.unique(records.label, return_inverse=True)
    design = np.c_[
        (
            (records[FEATURE_COLUMNS] - records[FEATURE_COLUMNS].mean())
            / records[FEATURE_COLUMNS].std()
        ).fillna(0),
        np.ones(len(records)),
    ]
    l2_penalties = reg_param * np.tile([1.0, 1, 1, 1, 0], len(labels))
    coefs = np.c_[
        np.zeros((len(labels), 4)), np.log(np.bincount(label_indices))
    ].ravel()
    for _ in range(12):
        p = softmax(design @ coefs.reshape(-1, 5).T)
        gradient = ((p - np.eye(len(labels))[label_indices]).T @ design).ravel() / len(
            design
        ) + l2_penalties * coefs
        weighted = (p[:, :, None] * design[:, None, :]).reshape(len(design), -1)
        block_diagonal = np.kron(np.eye(len(labels)), np.ones((5, 5))) * (
            weighted.T @ np.tile(design, len(labels))
        )
        hessian = (block_diagonal - weighted.T @ weighted) / len(design) + np.diag(
            l2_penalties
        )
        coefs -= np.linalg.lstsq(hessian, gradient, rcond=1e-12)[0]
    objective = (
        -np.log(p[np.arange(len(design)), label_indices]).mean()
        + (l2_penalties * coefs**2).sum() / 2
    )
    return (
        dict(zip(labels, coefs.reshape(-1, 5))),
        objective,
        p[np.arange(len(design)), label_indices],
    )


def check_naive_bayes(spark, warehouse, output):
    result = numeric_models.naive_bayes(
        spark, table_path(warehouse, "encoded_lines"), output
    )
    result = result.toPandas().set_index("line_id").sort_index()
    records = load_numeric_records(warehouse)
    assert list(result.index) == list(records.index)
    assert (~result.held_out).sum() == len(records) * 7 // 10

    by_label = records[~result.held_out].groupby("label")[FEATURE_COLUMNS]
    stdevs = by_label.std()[(by_label.nunique() > 1).all(axis=1)]
    z = (
        records[FEATURE_COLUMNS].to_numpy()[:, None]
        - by_label.mean().loc[stdevs.index].to_numpy()
    ) / stdevs.to_numpy()
    scores = (-z * z / 2 - np.log(stdevs.to_numpy() * math.sqrt(math.tau))).sum(axis=2)
    is_true_label = records.label.to_numpy()[:, None] == stdevs.index.to_numpy()
    true_label_score = np.where(
        is_true_label.any(axis=1), (scores * is_true_label).sum(axis=1), np.nan
    )
    loss = -np.log((softmax(scores) * is_true_label).sum(axis=1).clip(1e-15, 1 - 1e-15))
    assert list(result.prediction) == list(stdevs.index[scores.argmax(axis=1)])
    np.testing.assert_allclose(result.log_density, true_label_score, rtol=1e-9)
    np.testing.assert_allclose(result.loss, loss, atol=1e-9)

    metrics = summary(output)
    held_out = result[result.held_out]
    dropped = [
        label
        for label, _ in to_sorted_rows(spark.read.parquet(f"{output}/dropped_labels"))
    ]
    assert dropped == sorted(set(records.label) - set(stdevs.index)) and metrics[
        "dropped_labels"
    ] == len(dropped)
    assert (metrics["cases"], metrics["held_out"]["cases"]) == (
        len(records),
        len(held_out),
    )
    assert metrics["held_out"]["total_loss"] == pytest.approx(held_out.loss.sum())
    accuracy = (held_out.label == held_out.prediction).mean()
    assert metrics["held_out"]["accuracy_percent"] == pytest.approx(100 * accuracy)
    return result


@pytest.mark.parametrize("data", ["small_warehouse", "awkward_warehouse"])
def test_naive_bayes(spark, request, data, output):
    check_naive_bayes(spark, request.getfixturevalue(data), output)


def test_naive_bayes_with_hundreds_of_labels(spark, tmp_path, output):
    rng = random.Random(4)
    labels = range(200)
    records = [
        [label + rng.randrange(9) for _ in FEATURE_COLUMNS] + [label]
        for label in labels
        for _ in range(9)
    ]
    outliers = [[999_999_999 - label, 0, 0, 0, 1000 + label] for label in range(3)]
    result = check_naive_bayes(
        spark, write_numeric_dataset(tmp_path / "in", records + outliers), output
    )
    assert result.prediction.nunique() > 100


def test_predict_gaussian_breaks_ties_by_lowest_label_without_staging_rows(
    spark, tmp_path, output
):
    records = [[code] * 4 + [label] for label in range(5, 205) for code in (1, 3)]
    dataset_path = table_path(
        write_numeric_dataset(tmp_path / "in", records), "encoded_lines"
    )
    model = numeric_models.train_gaussian(spark, dataset_path, output)
    features_df = spark.sql(
        "SELECT 2 AS hour_code, 2 AS day_code, 2 AS district_code, 9 AS address_code"
    )
    predictions_df = gaussian.predict_gaussian(features_df, model)
    assert predictions_df.first().prediction == 5 and not predictions_df.inputFiles()


@pytest.mark.parametrize("data", ["small_warehouse", "awkward_warehouse"])
def test_logistic_weights_converge_to_optimum(spark, request, data, output):
    warehouse = request.getfixturevalue(data)
    records = load_numeric_records(warehouse)
    expected_weights, expected_objective, p_label = fit_reference_logistic(records)
    result = to_sorted_rows(
        numeric_models.logistic_weights(
            spark, table_path(warehouse, "encoded_lines"), output
        )
    )
    assert len(result) == 4 * len(expected_weights)
    for label, feature, weight, count, objective in result:
        assert weight == pytest.approx(
            expected_weights[label][FEATURE_COLUMNS.index(feature)], abs=1e-5
        )
        assert (count, objective) == (
            (records.label == label).sum(),
            pytest.approx(expected_objective, rel=1e-9),
        )
    assert summary(output)["converged"]

    coefs = (
        spark.read.parquet(f"{output}/coefficients")
        .toPandas()
        .pivot(index="label", columns="feature")
    )
    weight, mean, scale = (
        coefs[name][FEATURE_COLUMNS].to_numpy()
        for name in ("weight", "code_mean", "code_scale")
    )
    terms = (records[FEATURE_COLUMNS].to_numpy()[:, None] - mean) * scale * weight
    probs = softmax(coefs["intercept", "hour"].to_numpy() + terms.sum(axis=2))
    np.testing.assert_allclose(
        probs[records.label.to_numpy()[:, None] == coefs.index.to_numpy()],
        p_label,
        atol=1e-5,
    )


def test_logistic_regression_fits_on_training_records_only(spark, warehouse, output):
    inputs = table_path(warehouse, "encoded_lines"), table_path(warehouse, "code_book")
    result = (
        numeric_models.logistic_regression(spark, *inputs, output)
        .toPandas()
        .set_index("line_id")
        .sort_index()
    )
    training = result[~result.held_out]
    held_out = result[result.held_out]
    *_, p_label = fit_reference_logistic(
        load_numeric_records(warehouse).loc[training.index]
    )
    np.testing.assert_allclose(training.p_label, p_label, atol=1e-3)

    priors = training.label.value_counts(normalize=True)
    error_rate = (held_out.label != held_out.prediction).mean()
    assert -np.log(training.p_label).mean() < -(priors * np.log(priors)).sum()
    assert error_rate <= (held_out.label != priors.idxmax()).mean() + 0.02

    header, *prediction_lines, train_time_line, predict_time_line, error_line = (
        read_report_lines(output, "report")
    )
    assert (header, error_line) == (
        "True Label,  Predicted Label",
        f"Test error is {round(error_rate, 4)}",
    )
    assert re.fullmatch(r"Classifier trained in [\d.]+ seconds", train_time_line)
    assert re.fullmatch(r"Prediction made in [\d.]+ seconds", predict_time_line)
    names = dict(zip(result.label, result.category.fillna(result.label.astype(str))))
    assert sorted(prediction_lines) == sorted(
        f"{names[row.label]}: {names[row.prediction]}" for row in held_out.itertuples()
    )


@pytest.mark.parametrize("labels", [[7], [7, 900]])
def test_logistic_regression_with_constant_features_and_few_labels(
    spark, tmp_path, output, labels
):
    warehouse = write_numeric_dataset(
        tmp_path / "in", [[label, 5, 5, 0, label] for label in labels] * 20
    )
    inputs = table_path(warehouse, "encoded_lines"), table_path(warehouse, "code_book")
    result = numeric_models.logistic_regression(spark, *inputs, output).toPandas()
    assert (result.label == result.prediction).all() and result.p_label.between(
        0.5, 1
    ).all()

    weights = numeric_models.logistic_weights(spark, inputs[0], output).toPandas()
    assert (weights.weight[weights.feature != "hour"] == 0).all()
    assert weights.objective[0] == pytest.approx(
        fit_reference_logistic(load_numeric_records(warehouse))[1]
    )


def test_logistic_sweep(spark, warehouse, output):
    trials = numeric_models.logistic_sweep(
        spark, table_path(warehouse, "encoded_lines"), output
    )
    trials = trials.toPandas().set_index("trial_no").sort_index()
    records = load_numeric_records(warehouse)
    assert list(trials.index) == list(range(1, 23))
    assert list(trials.reg_param) == pytest.approx(
        np.repeat(10.0 ** np.arange(-5, 6), 2)
    )
    assert list(trials.intercept) == [True, False] * 11
    assert (
        set(trials.records) == {len(records)}
        and (trials.error_rate == trials.wrong / trials.validated).all()
    )
    assert list(trials.index[trials.is_best]) == [trials.error_rate.idxmin()]

    assert trials.error_rate[21] == pytest.approx(
        1 - records.label.value_counts(normalize=True).max(), abs=0.04
    )
    assert trials.error_rate.min() <= trials.error_rate[21] - 0.01
    best = trials.loc[trials.error_rate.idxmin()]
    assert Path(output, "best_setting.txt").read_text().splitlines() == [
        f"Best Error Rate = {best.error_rate}",
        f"Best RegParam = {best.reg_param:g}",
        f"Best Intercept = {best.intercept}",
    ]

    dataset_path = table_path(warehouse, "encoded_lines")
    scored = numeric_models.score_with_winner(
        spark, f"{output}/model", dataset_path, f"{output}/scored"
    ).toPandas()
    scored = scored.set_index("line_id").sort_index()
    trial_metadata = scored[
        ["trial_no", "reg_param", "intercept", "wrong"]
    ].drop_duplicates()
    assert trial_metadata.to_numpy().tolist() == [
        [best.name, best.reg_param, best.intercept, best.wrong]
    ]
    assert (scored.held_out & (scored.prediction != records.label)).sum() == best.wrong
    *_, p_label = fit_reference_logistic(records[~scored.held_out], best.reg_param)
    assert np.log(scored.p_label[~scored.held_out]).mean() == pytest.approx(
        np.log(p_label).mean(), abs=0.002
    )
