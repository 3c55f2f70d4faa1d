"""Decision trees and random forests on categorical features."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    col,
    count_if,
    explode,
    lit,
    spark_partition_id,
)

from beatbook.core.frames import checkpointed, create_local_df, stage_to_disk
from beatbook.core.session import run_concurrently
from beatbook.functions.measures import sum_where
from beatbook.models.categorical import Classifier, TrainingCells
from beatbook.models.training import repartition_deterministically
from beatbook.operators.splits import SEED

TREE_DEPTH = 30
FOREST_TREES = 50
FOREST_DEPTH = 15
FEATURES_PER_SPLIT = 2
CANDIDATE_DEPTHS = (2, 5, 10, 15, 30)

# Parallelize a single tree across up to this many tasks, even if its rows would fit in one partition.
SPLIT_SEARCH_TASKS = 8

# Histogram memory budget per task and fit; several fits can share an executor.
HISTOGRAM_MB = 32

# Rows per bootstrap task. Each task holds the sample counts of all trees for its rows.
CELLS_PER_DRAW = 25_000

# Rows per task for each tree in a forest. Regardless of its row count, a task sends all
# histograms on every pass, which costs more than scanning the rows.
CELLS_PER_TASK = 500_000


def fit_tree(
    training: TrainingCells,
    max_depth: int = TREE_DEPTH,
    tasks: int = SPLIT_SEARCH_TASKS,
) -> Classifier:
    """Fit an unpruned tree using Gini impurity. Weighted rows yield exactly the same tree as individual incidents."""
    if not training.count:
        return Classifier(training.vocabulary, [])
    padded_df = _pad_training_rows(training, training.cells, training.count)
    train_df = training.vocabulary.with_vectors(
        repartition_deterministically(padded_df, training.count, tasks)
    )
    estimator = DecisionTreeClassifier(
        impurity="gini", maxDepth=max_depth, seed=SEED, **_tree_params(training)
    )
    return Classifier(training.vocabulary, [estimator.fit(train_df)])


def fit_forest(
    training: TrainingCells,
    trees: int = FOREST_TREES,
    max_depth: int = FOREST_DEPTH,
    features_per_split: int = FEATURES_PER_SPLIT,
    seed: int = SEED,
) -> Classifier:
    """Fit a random forest using entropy impurity, with a separate bootstrap sample for each tree.

    Trees are independent, so they are fitted as concurrent jobs, up to one per core. This saturates
    the cluster without duplicating histograms, as adding tasks to a single fit would.
    """
    if not training.count:
        return Classifier(training.vocabulary, [])
    samples = bootstrap(
        repartition_deterministically(
            training.cells, training.count, max_rows_per_task=CELLS_PER_DRAW
        ),
        trees,
        seed,
    )
    # Store one column per tree, so column pruning lets each fit read only its own sample counts.
    weight_cols = {f"draws_{tree}": col("draws")[tree] for tree in range(trees)}
    vectors = training.vocabulary.with_vectors(samples).withColumns(weight_cols)
    vectors = stage_to_disk(vectors.select("features", "class_no", *weight_cols))
    rows_per_tree = vectors.agg(
        *(count_if(col(name) > 0) for name in weight_cols)
    ).first()

    def fit_single_tree(tree: int) -> RandomForestClassificationModel:
        sample = vectors.select(
            "features", "class_no", col(f"draws_{tree}").alias("incidents")
        ).filter("incidents > 0")
        sample = sample.coalesce(math.ceil(rows_per_tree[tree] / CELLS_PER_TASK))
        estimator = RandomForestClassifier(
            numTrees=1,
            bootstrap=False,
            impurity="entropy",
            maxDepth=max_depth,
            featureSubsetStrategy=str(features_per_split),
            seed=seed + (tree << 32),
            **_tree_params(training),
        )
        return estimator.fit(_pad_training_rows(training, sample, rows_per_tree[tree]))

    models = run_concurrently(
        samples.sparkSession, [partial(fit_single_tree, tree) for tree in range(trees)]
    )
    return Classifier(training.vocabulary, models)


def bootstrap(df: DataFrame, num_samples: int, seed: int) -> DataFrame:
    """Add ``draws``: how many times each row's ``incidents`` are drawn in each of ``num_samples`` bootstrap samples.

    Each sample draws as many incidents as the input contains, with replacement. This is a multinomial
    distribution over the rows, sampled in two stages: across partitions, then within each partition.
    """
    tagged_df = checkpointed(df.withColumn("part", spark_partition_id()))
    partition_ids, sizes = zip(
        *sorted(tagged_df.groupBy("part").agg(F.sum("incidents")).collect())
    )
    partition_draws = np.random.default_rng(seed).multinomial(
        sum(sizes), np.divide(sizes, sum(sizes)), num_samples
    )
    quotas = dict(zip(partition_ids, partition_draws.T))

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            batch = pa.concat_batches(batch_list)
            part_id = batch["part"][0].as_py()
            weights = batch["incidents"].to_numpy()
            draws = np.random.default_rng([seed, 1 + part_id]).multinomial(
                quotas[part_id], weights / weights.sum()
            )
            draws_col = pa.FixedSizeListArray.from_arrays(
                draws.T.ravel(), num_samples
            ).cast(pa.list_(pa.int64()))
            yield batch.drop_columns("part").append_column("draws", draws_col)

    schema = df.withColumn("draws", lit(None).cast("array<bigint>")).schema
    return checkpointed(tagged_df.mapInArrow(sample_partition, schema))


def feature_importance(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Rank features by their normalized impurity decrease, averaged across trees."""
    tree_importances = [
        model.featureImportances.toArray() for model in classifier.members
    ]
    tree_importances = [scores for scores in tree_importances if scores.any()]
    importance = {
        feature: float(sum(scores[index] for scores in tree_importances))
        / max(len(tree_importances), 1)
        for index, feature in enumerate(classifier.vocabulary.terms)
    }
    ranked = sorted(importance, key=lambda feature: (-importance[feature], feature))
    rows = [
        (rank, feature, importance[feature]) for rank, feature in enumerate(ranked, 1)
    ]
    return create_local_df(spark, rows, "rank int, feature string, importance double")


def cross_validate_depth(
    counts: DataFrame,
    features: Sequence[str],
    num_folds: int,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
) -> DataFrame:
    """Compute validation and training error per depth from ``incidents`` counts by features, category and ``fold``."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    spark = counts.sparkSession

    def evaluate(training: TrainingCells, fold: int, depth: int) -> tuple[int, float]:
        predictions = fit_tree(
            training, depth, tasks=SPLIT_SEARCH_TASKS // num_folds
        ).predict(counts)
        is_error = ~col("predicted").eqNullSafe(col("category"))
        is_val = col("fold") == fold
        val_errors, train_errors = predictions.agg(
            sum_where(is_error & is_val), sum_where(is_error & ~is_val)
        ).first()
        return val_errors, train_errors / (training.incidents or 1)

    train_dfs = [counts.filter(col("fold") != fold) for fold in range(num_folds)]
    train_sets = run_concurrently(
        spark,
        [partial(TrainingCells, df, features, weight="incidents") for df in train_dfs],
    )
    trials = [
        (fold, depth)
        for depth in sorted(depths, reverse=True)
        for fold in range(num_folds)
    ]
    results = run_concurrently(
        spark,
        [partial(evaluate, train_sets[fold], fold, depth) for fold, depth in trials],
    )

    total = sum(training.incidents or 0 for training in train_sets) // (num_folds - 1)
    errors = dict.fromkeys(depths, 0)
    train_error_rates = dict.fromkeys(depths, 0.0)
    for (_, depth), (val_errors, train_error_rate) in zip(trials, results):
        errors[depth] += val_errors
        train_error_rates[depth] += train_error_rate / num_folds
    best = min(depths, key=lambda depth: (errors[depth], depth))
    return create_local_df(
        spark,
        [
            (
                d,
                total,
                errors[d],
                errors[d] / total if total else None,
                train_error_rates[d],
                d == best,
            )
            for d in depths
        ],
        "max_depth int, cases bigint, wrong bigint, error_rate double, training_error double, is_best boolean",
    )


def _tree_params(training: TrainingCells) -> dict:
    return {
        "labelCol": "class_no",
        "weightCol": "incidents",
        "maxBins": max(_max_feature_cardinality(training), 32),
        "maxMemoryInMB": HISTOGRAM_MB,
        # Cache node IDs to avoid sending the large partial tree to every task; MLlib checkpoints this cache.
        "cacheNodeIds": True,
    }


def _max_feature_cardinality(training: TrainingCells) -> int:
    return max(map(len, training.vocabulary.terms.values())) + 1


def _pad_training_rows(
    training: TrainingCells, df: DataFrame, num_rows: int
) -> DataFrame:
    """Pad with zero-weight duplicates if needed: MLlib requires at least as many rows as any feature's cardinality."""
    extra_copies = math.ceil(_max_feature_cardinality(training) / num_rows) - 1
    if not extra_copies:
        return df
    zero_weights = array_repeat(lit(0).cast("bigint"), extra_copies)
    return df.withColumn(
        "incidents", explode(array_append(zero_weights, col("incidents")))
    )
