"""Test training and job outputs for decision trees, random forests and one-hot logistic regression."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from beatbook.core.frames import create_local_df
from beatbook.core.session import configured
from beatbook.functions.features import PLACE_FEATURES
from beatbook.jobs import classifiers, comparison, saved_models
from beatbook.models import training, trees
from beatbook.models.categorical import TrainingCells
from beatbook.operators.dictionaries import feature_values
from beatbook.operators.splits import random_split
from beatbook.plans.catalog import queries
from beatbook.sources.tables import load, table_path
from tests.helpers import (
    query_warehouse,
    assert_results_equal,
    crash_before_commit,
    read_report_lines,
    to_sorted_rows,
    summary,
    write_warehouse,
)

PLACE_COLUMNS = list(PLACE_FEATURES)
CALENDAR_COLUMNS = ["hour", "day", "month", "year", "district"]


def load_examples(warehouse, features, view="tidy_incidents", key="incident_id"):
    calendar_sql = "hour, day_of_week AS day, strftime(ts, '%m') AS month, year(ts)::VARCHAR AS year"
    table = query_warehouse(
        warehouse,
        f"SELECT {key}, category, pd_district AS district, address, {calendar_sql} FROM {view}",
    )
    return (
        table.to_pandas().set_index(key).sort_index()[["category", *features]].dropna()
    )


def join_and_check_predictions(result_df, examples, *prediction_cols):
    """Join predictions to features, asserting one row per example and identical predictions for identical features."""
    predictions = result_df.toPandas().set_index(examples.index.name).sort_index()
    assert predictions.category.equals(examples.category)
    predictions = predictions.join(examples.drop(columns="category"))
    for prediction_col in prediction_cols or ["predicted"]:
        assert (
            predictions.groupby(list(examples.columns[1:]))[prediction_col].nunique()
            == 1
        ).all()
    return predictions


def accuracy(predictions, prediction_col="predicted"):
    return (predictions.category == predictions[prediction_col]).mean()


def max_achievable_accuracy(examples, features):
    """Return the accuracy of predicting the majority class for each feature combination."""
    return examples.groupby([*features, "category"]).size().groupby(
        features
    ).max().sum() / len(examples)


def majority_class_share(examples):
    return examples.category.value_counts(normalize=True).max()


def match_lines(predictions):
    return sorted(
        f"{row.category == row.predicted}: {row.category}, {row.predicted}"
        for row in predictions.itertuples()
    )


def replay_tree(nodes, examples, path="T"):
    """Route examples through the tree, validate each node, and return counts of nodes and correct predictions."""
    node = nodes[path]
    class_counts = examples.category.value_counts()
    assert node.incidents == len(examples) > 0
    assert node.impurity == pytest.approx(
        1 - ((class_counts / len(examples)) ** 2).sum()
    )
    assert class_counts[node.predicted] == class_counts.max()
    if node.feature is None:
        assert node.left_terms is None
        return np.array([1, class_counts.max()])
    left_mask = examples[node.feature].isin(node.left_terms)
    return (
        [1, 0]
        + replay_tree(nodes, examples[left_mask], path + "L")
        + replay_tree(nodes, examples[~left_mask], path + "R")
    )


def make_incident(number, category, address, year=2020):
    features = {"day_of_week": "Monday", "pd_district": "NORTH", "address": address}
    return {
        "incident_id": number,
        "ts": datetime(year, 1, 1),
        "category": category,
        **features,
    }


def test_decision_tree_on_calendar_features_from_exports(spark, warehouse, output):
    result_df = classifiers.decision_tree(
        spark, table_path(warehouse, "incident_lines"), output
    )
    predictions = join_and_check_predictions(
        result_df,
        load_examples(warehouse, CALENDAR_COLUMNS, "export_records", "line_id"),
    )
    train = predictions[~predictions.held_out]
    holdout = predictions[predictions.held_out]
    assert accuracy(train) >= 0.95 * max_achievable_accuracy(train, CALENDAR_COLUMNS)
    assert 0.15 < accuracy(holdout) < 0.5

    header, error_rate_line, *case_lines = read_report_lines(output, "report")
    assert header == "True Label,  Predicted Label"
    assert float(error_rate_line.removeprefix("Test Rate = ")) == pytest.approx(
        1 - accuracy(holdout)
    )
    assert sorted(case_lines) == match_lines(holdout)
    metrics = summary(output)
    assert (
        metrics["held_out"]["accuracy"] == pytest.approx(accuracy(holdout))
        and metrics["seconds"]["training"] > 0
    )
    assert (
        metrics["lines"]["accepted"] == len(predictions)
        and metrics["lines"]["incomplete"] > 0
    )


def test_random_forest_from_exports(spark, warehouse, output):
    result_df = classifiers.random_forest(
        spark, table_path(warehouse, "incident_lines"), output
    )
    predictions = join_and_check_predictions(
        result_df, load_examples(warehouse, PLACE_COLUMNS, "export_records", "line_id")
    )
    assert (
        predictions.matched.mean()
        == accuracy(predictions)
        >= majority_class_share(predictions) + 0.1
    )
    assert summary(output)["training"]["accuracy"] == pytest.approx(
        accuracy(predictions)
    )
    assert sorted(read_report_lines(output, "report")[2:]) == match_lines(predictions)


def test_comparison_is_empty_without_an_earlier_year(spark, tmp_path, output):
    warehouse = write_warehouse(
        tmp_path / "in",
        incidents=[
            make_incident(incident_id, "THEFT", "A ST") for incident_id in range(5)
        ],
    )
    assert comparison.compare_classifiers(
        spark, table_path(warehouse, "incidents"), output
    ).isEmpty()


def test_vocabulary_pools_only_addresses_below_min_frequency(spark):
    rows = [("Hot", "T")] * 1997 + [("Just", "T")] * 2 + [("Rare", "B")]
    vocabulary = TrainingCells(
        create_local_df(spark, rows, "address string, category string"), ["address"]
    ).vocabulary
    assert (vocabulary.terms, vocabulary.categories) == (
        {"address": ["Hot", "Just"]},
        ["T", "B"],
    )


@pytest.mark.parametrize("feature, values", [("address", 100), ("district", 1400)])
def test_tree_retains_frequent_addresses_and_all_districts(spark, feature, values):
    examples_df = spark.range(40 * values).selectExpr(
        f"string(id % {values}) AS {feature}",
        f"string(id div {values} % 2) AS hour",
        f"string(hash({feature}) > 0 AND hour = '1' OR pmod(hash({feature}), 5) = 0) AS category",
    )
    tree = trees.fit_tree(TrainingCells(examples_df, [feature, "hour"]))
    assert len(tree.vocabulary.terms[feature]) == values
    assert tree.predict(examples_df).where("predicted != category").isEmpty()


def test_bootstrap_samples_individual_incidents(spark):
    cells_df = spark.range(100, numPartitions=4).withColumn(
        "incidents", expr("if(id < 50, 1000000L, 1L)")
    )
    sample_counts = np.array(
        [row[2] for row in to_sorted_rows(trees.bootstrap(cells_df, 400, seed=1))]
    )
    assert set(sample_counts.sum(axis=0)) == {50_000_050}
    assert (sample_counts[:50].mean(), sample_counts[:50].var()) == (
        pytest.approx(1e6, rel=1e-5),
        pytest.approx(1e6, rel=0.06),
    )
    assert (sample_counts[50:].mean(), sample_counts[50:].var()) == pytest.approx(
        (1, 1), rel=0.06
    )


def test_better_model_is_promoted_only_after_it_is_saved(spark, tmp_path, output):
    def make_open_message(incident_id, month):
        metadata = {
            "message_id": incident_id,
            "kind": "open",
            "sent_at": datetime(2025, 3, 1),
        }
        return {
            **make_incident(incident_id, "BRAWL", "B ST"),
            "ts": datetime(2025, month, 1),
            **metadata,
        }

    # The last message updates a stored incident, so it goes into the training set despite being the latest.
    feed = [
        make_open_message(10, 1),
        make_open_message(11, 2),
        {**make_open_message(12, 2), "category": "SECRET"},
        make_open_message(0, 3),
    ]
    stored_incidents = [
        make_incident(incident_id, "THEFT", "A ST") for incident_id in range(5)
    ]
    reports = [{"report_id": 1, **feed[0]}]
    warehouse = write_warehouse(
        tmp_path / "in",
        incidents=stored_incidents,
        incident_feed=feed,
        unlabeled_incidents=reports,
    )
    input_paths = table_path(warehouse, "incidents"), table_path(
        warehouse, "incident_feed"
    )

    def predict_with_current_model():
        unlabeled_path = table_path(warehouse, "unlabeled_incidents")
        return (
            saved_models.score_reports(
                spark, output, unlabeled_path, str(tmp_path / "scored")
            )
            .first()
            .predicted
        )

    with crash_before_commit("version-2"):
        saved_models.retrain_and_promote(spark, *input_paths, output)
    assert predict_with_current_model() == "Theft"
    assert to_sorted_rows(
        saved_models.retrain_and_promote(spark, *input_paths, output)
    ) == [
        (11, "Brawl", "Theft", "Brawl", True, "Brawl"),
        (12, "Secret", "Theft", "Brawl", True, "Brawl"),
    ]
    assert summary(output) == {
        "held_out": 2,
        "old_error_rate": 1.0,
        "new_error_rate": 0.5,
        "promoted": True,
    }
    assert predict_with_current_model() == "Brawl"
    assert (
        not saved_models.retrain_and_promote(spark, *input_paths, output)
        .first()
        .promoted
    )


def majority_prediction_share(predictions, warehouse):
    """Return the fraction of predictions that match a majority class for their feature combination.

    Only counts reports at the ten most frequent addresses whose four feature values occur together in training.
    """
    examples = load_examples(warehouse, PLACE_COLUMNS)
    top_address_examples = examples[
        examples.address.isin(examples.address.value_counts().index[:10])
    ]
    predictions_with_modes = predictions.join(
        top_address_examples.groupby(PLACE_COLUMNS).category.agg(
            lambda labels: set(labels.mode())
        ),
        on=PLACE_COLUMNS,
        how="inner",
    )
    return np.mean(
        [row.predicted in row.category for row in predictions_with_modes.itertuples()]
    )


def test_forest_assigns_all_importance_to_the_predictive_feature(
    spark, tmp_path, output
):
    rows = [
        make_incident(
            incident_id,
            "THEFT" if incident_id % 8 < 4 else "BRAWL",
            f"{incident_id % 8} ST",
        )
        for incident_id in range(200)
    ]
    warehouse = write_warehouse(tmp_path / "in", incidents=rows)
    ranking = to_sorted_rows(
        classifiers.rank_features(spark, table_path(warehouse, "incidents"), output)
    )
    assert ranking == [
        (1, "address", pytest.approx(1)),
        (2, "day", 0),
        (3, "district", 0),
        (4, "hour", 0),
    ]


def test_feature_importance_reflects_information_gain(spark):
    """Address carries two bits of information about the category, hour one, and weekday and district none."""
    examples_df = spark.range(20_000).selectExpr(
        *(
            f"string(pmod(xxhash64(id, '{feature}'), 4)) AS {feature}"
            for feature in PLACE_COLUMNS
        ),
        "concat(address, hour < '2') AS category",
    )
    forest = trees.fit_forest(TrainingCells(examples_df, PLACE_COLUMNS), trees=16)
    _, features, importances = zip(
        *to_sorted_rows(trees.feature_importance(spark, forest))
    )
    assert features[:2] == ("address", "hour") and sum(importances) == pytest.approx(1)
    assert importances == pytest.approx([2 / 3, 1 / 3, 0, 0], abs=0.1)


def test_forest_has_expected_tree_count_and_is_independent_of_partitioning(
    spark, awkward_warehouse
):
    examples_df = feature_values(
        load(spark, awkward_warehouse, "incidents"),
        ["category", *PLACE_COLUMNS],
        "incident_id",
    ).dropna()
    forest, repartitioned_forest = (
        trees.fit_forest(TrainingCells(df, PLACE_COLUMNS))
        for df in (examples_df, examples_df.repartition(7))
    )
    assert sum(member.getNumTrees for member in forest.members) == 50
    assert len({member.totalNumNodes for member in forest.members}) > 1
    assert_results_equal(
        forest.assess(examples_df), repartitioned_forest.assess(examples_df)
    )


@pytest.mark.parametrize(
    "name",
    ["address_decision_tree", "random_forest_holdout", "one_hot_logistic_regression"],
)
def test_holdout_incidents_are_excluded_from_training(spark, tmp_path, name):
    held_out_by_id = dict(to_sorted_rows(random_split(spark.range(12), "id")))
    rows = [
        make_incident(
            incident_id, "SECRET" if held_out else "THEFT", f"{incident_id} ST"
        )
        for incident_id, held_out in held_out_by_id.items()
    ]
    result_df = queries()[name](spark, write_warehouse(tmp_path, incidents=rows))
    assert {(row.category, row.predicted) for row in result_df.collect()} == {
        ("Secret", "Theft"),
        ("Theft", "Theft"),
    }


@pytest.mark.parametrize(
    "name",
    [
        "decision_tree_job",
        "random_forest_job",
        "one_hot_logistic_regression",
        "tree_depth_cross_validation",
        "logistic_sweep_job",
    ],
)
def test_edge_case_data_produces_non_null_results(spark, awkward_warehouse, name):
    rows = to_sorted_rows(queries()[name](spark, awkward_warehouse))
    assert rows and not any(None in row for row in rows)


def test_exceeding_max_model_values_raises_instead_of_dropping_values(spark):
    examples_df = spark.range(20).selectExpr(
        "string(id) AS district", "'Theft' AS category"
    )
    with configured(spark, {training.MAX_MODEL_VALUES_SETTING: "20"}), pytest.raises(
        ValueError, match="cannot hold over 20"
    ):
        TrainingCells(examples_df, ["district"])
