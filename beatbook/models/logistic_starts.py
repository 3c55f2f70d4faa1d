"""Warm-start weights for multiple logistic regression fits on one large training set.

From a cold start, each fit scans all rows up to a hundred times, mostly because rare classes converge slowly.
Here all fits share a few scans, in which every class takes a Newton step using its own Hessian block. The loss
depends on labels only through per-class feature sums, so these scans read each distinct
feature vector once, regardless of its labels.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col

from beatbook.core.frames import checkpointed, stage_to_disk, with_expensive_columns
from beatbook.models.training import repartition_deterministically
from beatbook.operators.counting import summed

MAX_SCANS = 40
SCAN_TASKS = 24
SCORES_PER_STEP = 1 << 16
# Increases in the objective below this threshold are treated as rounding error.
NUMERICAL_EPSILON = 1e-12


def compute_initial_weights(
    df: DataFrame, grid: Sequence[tuple[float, bool]], tolerance: float
) -> np.ndarray:
    """Compute a matrix for each (penalty, fit_intercept) pair, with one row per class: weights, then intercept.

    ``df`` must have ``features``, ``class_no`` and ``incidents``. Each trial is updated until its gradient norm is
    below ``tolerance``. A trial that does not converge keeps its best weights, and the full fit continues from them.
    """
    points, class_sums = _aggregate_features(df)
    weights = np.zeros((len(grid), *class_sums.shape))
    objectives = np.full(len(grid), np.inf)
    weights[[fit_intercept for _, fit_intercept in grid], :, -1] = np.log(
        class_sums[:, -1]
    )
    steps = np.zeros_like(weights)
    pending = list(range(len(grid)))
    for _ in range(MAX_SCANS):
        if not pending:
            break
        candidates = weights[pending] + steps[pending]
        for trial, candidate, log_sum_exp, moments in zip(
            list(pending), candidates, *_scan(points, candidates)
        ):
            penalty, fit_intercept = grid[trial]
            penalties = np.append(np.full(class_sums.shape[1] - 1, penalty), 0)
            objective = (
                log_sum_exp
                + (candidate * (penalties * candidate / 2 - class_sums)).sum()
            )
            if not objective <= objectives[trial] + NUMERICAL_EPSILON:
                steps[trial] /= 3
                continue
            weights[trial], objectives[trial] = candidate, objective
            free_dims = slice(None if fit_intercept else -1)
            grad = (moments[:, -1] - class_sums + penalties * candidate)[:, free_dims]
            if np.linalg.norm(grad) < tolerance:
                pending.remove(trial)
            else:
                steps[trial, :, free_dims] = _newton_step(
                    moments[:, free_dims, free_dims], penalties[free_dims], grad
                )
    return weights


def _aggregate_features(df: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return distinct feature vectors (plus a bias term) with their incident ``share``, and normalized class sums."""
    names = [f"feature_{index}" for index in range(len(df.first().features) + 1)]
    with_bias = with_expensive_columns(
        df, {"values": array_append(vector_to_array("features"), 1.0)}
    )
    columns = [col("values")[index].alias(name) for index, name in enumerate(names)]
    flattened = stage_to_disk(with_bias.select(*columns, "class_no", "incidents"))

    by_class = flattened.groupBy("class_no").agg(
        *(F.sum(col(name) * col("incidents")) for name in names)
    )
    class_sums = np.array(sorted(by_class.collect()))[:, 1:]
    total = float(class_sums[:, -1].sum())
    points = stage_to_disk(
        summed(flattened, *names).select(
            *names, (col("incidents") / total).alias("share")
        )
    )
    return (
        checkpointed(repartition_deterministically(points, points.count(), SCAN_TASKS)),
        class_sums / total,
    )


def _scan(points: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each trial's mean log-sum-exp of the logits and its per-class expected feature outer products."""
    n_trials, n_classes, n_features = weights.shape
    chunk_size = max(SCORES_PER_STEP // n_classes, 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_trials, 1 + n_classes * n_features**2))
        for chunk in (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            features = np.array(chunk.columns[:-1])
            sample_weights = chunk["share"].to_numpy()
            outer_products = (features[:, None] * features * sample_weights).reshape(
                n_features**2, -1
            )
            for trial_sums, trial_weights in zip(sums, weights):
                scores = trial_weights @ features
                max_scores = scores.max(axis=0)
                scores -= max_scores
                exp_sums = np.exp(scores, out=scores).sum(axis=0)
                trial_sums[0] += sample_weights @ (max_scores + np.log(exp_sums))
                trial_sums[1:] += (scores @ (outer_products * (1 / exp_sums)).T).ravel()
        yield pa.record_batch([pa.array([sums.tobytes()])], ["sums"])

    sums = sum(
        np.frombuffer(row.sums)
        for row in points.mapInArrow(aggregate_partition, "sums binary").collect()
    )
    sums = sums.reshape(n_trials, -1)
    return sums[:, 0], sums[:, 1:].reshape(n_trials, n_classes, n_features, n_features)


def _newton_step(
    moments: np.ndarray, penalties: np.ndarray, grad: np.ndarray
) -> np.ndarray:
    """Compute a Newton step per class, plus a shift common to all classes, which affects only the penalty term."""
    inv_hessians = np.linalg.pinv(moments + np.diag(penalties), hermitian=True)
    shrinkage = moments @ inv_hessians
    grad_vectors = grad[..., None]
    shift = np.linalg.pinv(shrinkage.sum(axis=0) * penalties) @ (
        shrinkage @ grad_vectors
    ).sum(axis=0)
    return -(inv_hessians @ (grad_vectors + moments @ shift))[..., 0]
