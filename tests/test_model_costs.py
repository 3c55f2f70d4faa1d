"""Tests that training and scoring optimizations for large tables apply and do not change results."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import udf

from beatbook.functions.features import FEATURE_CODES, PLACE_FEATURES
from beatbook.functions.text import tidy
from beatbook.jobs import classifiers, intake
from beatbook.models import categorical, logistic, trees
from beatbook.models.categorical import Classifier, TrainingCells
from beatbook.operators import counting
from beatbook.sources.tables import table_path
from tests.helpers import to_sorted_rows, write_warehouse
from tests.test_classifiers import make_incident


def spy_on(cls, method_name):
    """Patch a method to record its calls while still running the original implementation."""
    return patch.object(
        cls, method_name, autospec=True, side_effect=getattr(cls, method_name)
    )


def make_place_examples(spark, num_rows):
    feature_exprs = (
        f"string(pmod(xxhash64(id, '{feature}'), 20)) AS {feature}"
        for feature in PLACE_FEATURES
    )
    return spark.range(num_rows).selectExpr(
        "id", *feature_exprs, "string((int(address) + id % 2) % 5) AS category"
    )


def make_encoded_split(spark, num_rows):
    """Build an encoded train/holdout split with imbalanced labels that depend on the hour."""
    feature_exprs = (
        f"pmod(xxhash64(id, '{code}'), 3) AS {code}" for code in FEATURE_CODES
    )
    label_expr = "bigint(log2(1 + pmod(xxhash64(id), 200) + 40 * hour_code)) AS label"
    return spark.range(num_rows).selectExpr(
        *feature_exprs, label_expr, "id % 5 < 2 AS held_out"
    )


def write_incidents(directory):
    """Write 200 incidents at two addresses (three spellings) and 100 with no address; return the table path."""
    addresses = ["A ST", " a  st", "B ST", "B ST", None, " "]
    rows = [make_incident(i, "THEFT", addresses[i % 6]) for i in range(300)]
    return table_path(write_warehouse(directory, incidents=rows), "incidents")


def track_tidy_calls(call_counter):
    """Patch ``tidy`` to increment the ``call_counter`` accumulator for each value it normalizes."""
    counting_udf = udf(lambda text: call_counter.add(1) or text, "string")
    return patch.object(counting, "tidy", lambda text: tidy(counting_udf(text)))


def test_forest_tree_uses_few_partitions_and_is_independent_of_partition_count(spark):
    training = TrainingCells(make_place_examples(spark, 70_000), PLACE_FEATURES)
    with spy_on(RandomForestClassifier, "fit") as fit_spy:
        forest = trees.fit_forest(training, trees=1, max_depth=3)
        assert fit_spy.call_args.args[1].rdd.getNumPartitions() == 1
        with patch.object(trees, "CELLS_PER_TASK", 10_000):
            partitioned_forest = trees.fit_forest(training, trees=1, max_depth=3)
        assert fit_spy.call_args.args[1].rdd.getNumPartitions() > 1
    expected, actual = (
        model.members[0].toDebugString.splitlines()[1:]
        for model in (forest, partitioned_forest)
    )
    assert expected == actual


def test_large_forest_scores_trees_in_batches(spark):
    examples_df = make_place_examples(spark, 500)
    forest = trees.fit_forest(
        TrainingCells(examples_df, PLACE_FEATURES), trees=5, max_depth=3
    )
    unbatched = to_sorted_rows(
        forest.assess(examples_df).select("id", "predicted", "p_category")
    )
    num_nodes = sum(tree.totalNumNodes for tree in forest.members)
    with patch.object(categorical, "NODES_PER_PANEL", num_nodes // 3 + 1), spy_on(
        Classifier, "_voted_by"
    ) as vote_spy:
        batched = to_sorted_rows(
            forest.assess(examples_df).select("id", "predicted", "p_category")
        )
    assert sorted(len(call.args[1]) for call in vote_spy.call_args_list) == [1, 2, 2]
    assert batched == [
        (row_id, predicted, pytest.approx(prob, abs=1e-12))
        for row_id, predicted, prob in unbatched
    ]


def test_feature_ranking_uses_aggregated_incident_counts(spark, tmp_path, output):
    with spy_on(TrainingCells, "__init__") as init_spy:
        classifiers.rank_features(spark, write_incidents(tmp_path / "in"), output)
    training, examples_df = init_spy.call_args.args[:2]
    assert (examples_df.count(), training.incidents) == (2, 200)


def test_read_incident_examples_normalizes_each_distinct_value_once(spark, tmp_path):
    with track_tidy_calls(call_counter := spark.sparkContext.accumulator(0)):
        examples_df = intake.read_incident_examples(
            spark, write_incidents(tmp_path), ["address"]
        )
    assert to_sorted_rows(examples_df) == [
        (n, "Theft", "A St" if n % 6 < 2 else "B St") for n in range(300) if n % 6 < 4
    ]
    assert call_counter.value == 6


def test_read_incident_counts_normalizes_each_distinct_value_once(spark, tmp_path):
    with track_tidy_calls(call_counter := spark.sparkContext.accumulator(0)):
        counts_df = intake.read_incident_counts(
            spark, write_incidents(tmp_path), ["address"]
        )
    assert to_sorted_rows(counts_df) == [("Theft", "A St", 100), ("Theft", "B St", 100)]
    assert call_counter.value == 6


def test_large_grid_search_warm_starts_trials_at_optimum(spark):
    split_df = make_encoded_split(spark, 3000)
    training = logistic.ScaledTrainingSet(split_df.filter("NOT held_out"))
    param_grid = [(0.01, True), (0.01, False), (1e5, True)]
    warm_starts = logistic.compute_initial_weights(
        training.rows, param_grid, logistic.TOLERANCE / 10
    )
    for params, warm_start in zip(param_grid, warm_starts):
        warm, cold = (
            logistic.fit_logistic(training, *params, start=weights)
            for weights in (warm_start, None)
        )
        assert (
            warm.iterations <= 1
            and cold.objective - 1e-5 < warm.objective <= cold.objective + 1e-10
        )
        matrices = (model.fitted.coefficientMatrix.toArray() for model in (warm, cold))
        np.testing.assert_allclose(*matrices, atol=5e-3)
    with patch.object(logistic, "COLD_START_RECORDS", 100):
        assert logistic.grid_search(split_df, [0.01])[1].iterations <= 1


def test_grid_search_scores_distinct_records_but_counts_duplicates(spark):
    split_df = make_encoded_split(spark, 3000)
    held_out_df = split_df.filter("held_out")
    with spy_on(logistic.LogisticModel, "predict") as predict_spy:
        trials_df, best_model = logistic.grid_search(split_df, [1.0])
    assert (
        predict_spy.call_args.args[1].count() == held_out_df.distinct().count() < 1200
    )
    num_errors = best_model.predict(held_out_df).filter("prediction != label").count()
    assert to_sorted_rows(
        trials_df.filter("is_best").select("records", "validated", "wrong")
    ) == [(3000, 1200, num_errors)]
