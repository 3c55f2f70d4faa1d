"""Multinomial logistic regression on numeric feature codes or one-hot encoded features."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    get,
    lit,
    struct,
)

from beatbook.core.folders import join_path, read_file, create_scratch_dir, write_file
from beatbook.core.frames import checkpointed, create_local_df
from beatbook.core.session import run_concurrently
from beatbook.functions.constants import typed_literal
from beatbook.functions.features import FEATURE_CODES, PLACE_FEATURES
from beatbook.functions.measures import sample_stddev, sum_where
from beatbook.models.categorical import Classifier, TrainingCells
from beatbook.models.logistic_starts import compute_initial_weights
from beatbook.models.training import (
    class_index,
    collect_for_model,
    repartition_deterministically,
)
from beatbook.operators.counting import counted

REG_PARAM = 1.0
REG_PARAM_GRID = tuple(float(f"1e{power}") for power in range(-5, 6))
TOLERANCE = 1e-6

# MLlib initializes each intercept to log(1 + class weight). Unless sample weights are large, that is a poor
# estimate for rare classes, which then converge slowly. Scaling sample weights does not change the optimum.
WEIGHT_PER_INCIDENT = 2.0**30

# Parallelize a fit across up to this many tasks, even if its rows would fit in one partition.
GRADIENT_TASKS = 5

# Up to this many training records, scans are cheap enough to run grid search trials without a warm start.
COLD_START_RECORDS = 250_000


@dataclass(frozen=True)
class Scaling:
    """Training set statistics: the ``labels``, their ``counts``, and each feature's mean and scale factor."""

    labels: list[int]
    counts: list[int]
    means: list[float]
    scales: list[float]

    @classmethod
    def of(cls, records: DataFrame) -> "Scaling":
        """Compute all statistics in a single rollup. The grand total row has a null label and sorts first."""
        moments = [struct(avg(code), sample_stddev(code)) for code in FEATURE_CODES]
        rows = collect_for_model(
            records.rollup("label").agg(F.count("*"), *moments).orderBy("label")
        )
        means, stdevs = zip(*rows[0][2:]) if rows else ([], [])
        scales = [1 / stdev if stdev else 0.0 for stdev in stdevs]
        return cls(
            [row[0] for row in rows[1:]],
            [row[1] for row in rows[1:]],
            list(means),
            scales,
        )

    def vector(self) -> Column:
        """Build the scaled ``features`` vector for MLlib. Zero-variance features become 0."""
        scaled = array(
            *(col(code) * scale for code, scale in zip(FEATURE_CODES, self.scales))
        )
        return array_to_vector(scaled).alias("features")

    def label_list(self) -> Column:
        """Return the labels as an array literal, ordered by class index."""
        return typed_literal(self.labels, "array<bigint>")


class ScaledTrainingSet:
    """Reusable training data, with duplicates merged into weighted rows and features scaled to unit variance."""

    def __init__(self, records: DataFrame):
        self.scaling = Scaling.of(records)
        if self.scaling.labels:
            class_no = class_index(
                self.scaling.label_list(), "label", len(self.scaling.labels)
            )
            rows = _prepare_training_rows(
                counted(records, *FEATURE_CODES, "label"), sum(self.scaling.counts)
            )
            self.rows = checkpointed(
                rows.select(self.scaling.vector(), class_no, "incidents")
            )


@dataclass(frozen=True)
class LogisticModel:
    """A model fitted on a :class:`ScaledTrainingSet`. ``fitted`` is None if the training set was empty."""

    scaling: Scaling
    fitted: LogisticRegressionModel | None = None
    converged: bool = False
    iterations: int = 0
    objective: float | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LogisticModel":
        """Load a model written by :meth:`save`."""
        scaling = Scaling(
            **json.loads(read_file(spark, join_path(folder, "scaling.json")))
        )
        return cls(
            scaling,
            (
                LogisticRegressionModel.load(join_path(folder, "weights"))
                if scaling.labels
                else None
            ),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the weights and scaling statistics, overwriting existing ones."""
        if self.fitted is not None:
            self.fitted.write().overwrite().save(join_path(folder, "weights"))
        write_file(
            spark, join_path(folder, "scaling.json"), json.dumps(asdict(self.scaling))
        )

    def predict(self, records: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the most likely label as column ``name``."""
        if self.fitted is None:
            return records.withColumn(name, lit(None).cast("bigint"))
        scored = self._transformed(records, predictionCol=name)
        return scored.withColumn(
            name, get(self.scaling.label_list(), col(name).cast("int"))
        )

    def assess(self, records: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``p_label``, the probability of the true label (0 if unseen in training)."""
        if self.fitted is None:
            return self.predict(records).withColumn("p_label", lit(0.0))
        labels = self.scaling.label_list()
        probs = col("chances")
        scored = self._transformed(records, probabilityCol="chances").withColumn(
            "chances", vector_to_array(probs)
        )
        prediction = get(labels, array_position(probs, array_max(probs)) - 1)
        true_label_prob = coalesce(
            get(probs, array_position(labels, col("label")) - 1), lit(0.0)
        )
        return scored.withColumns(
            {"prediction": prediction, "p_label": true_label_prob}
        ).drop("chances")

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as one row per label and feature.

        A label's score is its ``intercept`` plus the sum of ``weight * (code - code_mean) * code_scale``.
        """
        scaling, rows = self.scaling, []
        if self.fitted is not None:
            matrix = self.fitted.coefficientMatrix.toArray().tolist()
            intercepts = self.fitted.interceptVector
            for label, count, weights, intercept in zip(
                scaling.labels, scaling.counts, matrix, intercepts
            ):
                terms = list(
                    zip(PLACE_FEATURES, weights, scaling.means, scaling.scales)
                )
                adjusted_intercept = float(intercept) + sum(
                    weight * mean * scale for _, weight, mean, scale in terms
                )
                rows += [(label, *term, adjusted_intercept, count) for term in terms]
        return create_local_df(
            spark,
            rows,
            "label bigint, feature string, weight double, code_mean double, code_scale double, "
            "intercept double, records bigint",
        )

    def _transformed(self, records: DataFrame, **requested_cols: str) -> DataFrame:
        output_cols = {
            "predictionCol": "",
            "probabilityCol": "",
            "rawPredictionCol": "",
        } | requested_cols
        params = {
            self.fitted.getParam(param): column for param, column in output_cols.items()
        }
        return self.fitted.transform(
            records.select("*", self.scaling.vector()), params
        ).drop("features")


def fit_logistic(
    codes: ScaledTrainingSet,
    penalty: float = REG_PARAM,
    intercept: bool = True,
    tolerance: float = TOLERANCE,
    max_iterations: int = 100,
    start: np.ndarray | None = None,
) -> LogisticModel:
    """Fit with L-BFGS, minimizing the mean log loss plus the L2 term ``penalty * sum(weights ** 2) / 2``.

    ``start`` is an optional warm start: one row per class, holding its weights followed by its intercept.
    """
    if not codes.scaling.labels:
        return LogisticModel(codes.scaling)
    estimator = _build_estimator(
        regParam=penalty, fitIntercept=intercept, tol=tolerance, maxIter=max_iterations
    )
    if start is not None:
        _set_initial_model(estimator, start)
    model = estimator.fit(codes.rows)
    iterations = model.summary.totalIterations
    objective = model.summary.objectiveHistory[-1]
    converged = iterations < max_iterations
    return LogisticModel(
        codes.scaling,
        _strip_training_summary(model, codes.rows),
        converged,
        iterations,
        objective,
    )


def grid_search(
    split_df: DataFrame, penalties: Sequence[float] = REG_PARAM_GRID
) -> tuple[DataFrame, LogisticModel]:
    """Fit every penalty with and without intercepts, and count each trial's errors on the held-out records.

    Trials share one prepared training set, run concurrently, and are validated in a single scan.
    On a large training set they are also warm-started from weights computed in shared scans.
    Returns the trial results and the best model.
    """
    train_set = ScaledTrainingSet(split_df.filter(~col("held_out")))
    grid = list(product(penalties, (True, False)))
    use_warm_start = sum(train_set.scaling.counts) > COLD_START_RECORDS
    warm_starts = (
        compute_initial_weights(train_set.rows, grid, TOLERANCE / 10)
        if use_warm_start
        else [None] * len(grid)
    )
    fit_jobs = [
        partial(fit_logistic, train_set, *params, start=start)
        for params, start in zip(grid, warm_starts)
    ]
    models = run_concurrently(split_df.sparkSession, fit_jobs)

    validation_df = counted(split_df.filter("held_out"), *FEATURE_CODES, "label")
    error_exprs = []
    for trial, model in enumerate(models):
        validation_df = model.predict(validation_df, f"trial_{trial}")
        error_exprs.append(sum_where(~col(f"trial_{trial}").eqNullSafe(col("label"))))
    val_size, *error_counts = validation_df.agg(
        sum_where(lit(True)), *error_exprs
    ).first()

    num_records = val_size + sum(train_set.scaling.counts)
    best = error_counts.index(min(error_counts))
    trials_df = create_local_df(
        split_df.sparkSession,
        [
            (
                trial + 1,
                *params,
                num_records,
                val_size,
                errors,
                errors / val_size if val_size else None,
                trial == best,
            )
            for trial, (params, errors) in enumerate(zip(grid, error_counts))
        ],
        "trial_no int, reg_param double, intercept boolean, records bigint, validated bigint, wrong bigint, "
        "error_rate double, is_best boolean",
    )
    return trials_df, models[best]


def fit_one_hot_logistic(
    training: TrainingCells, prior_variance: float = 0.2
) -> Classifier:
    """Fit on one-hot encoded features, learning one weight per feature value and category.

    The L2 penalty corresponds to a Gaussian prior on each weight. It shrinks the weights of rare
    values, and weakens as the number of incidents grows.
    """
    if not training.count:
        return Classifier(training.vocabulary, [])
    weighted_df = _prepare_training_rows(training.cells, training.count)
    train_df = training.vocabulary.with_vectors(weighted_df, one_hot=True)
    estimator = _build_estimator(
        regParam=1 / (prior_variance * training.incidents), tol=TOLERANCE
    )
    return Classifier(
        training.vocabulary,
        [_strip_training_summary(estimator.fit(train_df), train_df)],
    )


def _build_estimator(**params) -> LogisticRegression:
    """Build an estimator with standardization disabled, so MLlib penalizes weights on the input feature scale."""
    return LogisticRegression(
        family="multinomial",
        labelCol="class_no",
        weightCol="incidents",
        standardization=False,
        **params,
    )


def _set_initial_model(estimator: LogisticRegression, start: np.ndarray) -> None:
    """Warm-start the estimator. MLlib exposes ``setInitialModel`` only through its JVM API."""
    n_classes = len(start)
    n_features = start.shape[1] - 1
    coefs = DenseMatrix(n_classes, n_features, start[:, :-1].ravel("F"))
    intercepts = DenseVector(start[:, -1].copy())
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    model = estimator._new_java_obj(
        java_class, estimator.uid, coefs, intercepts, n_classes, True
    )
    model.set(model.fitIntercept().w(estimator.getFitIntercept()))
    estimator._java_obj.setInitialModel(model)


def _strip_training_summary(
    model: LogisticRegressionModel, rows: DataFrame
) -> LogisticRegressionModel:
    """Save and reload a binary model to drop its training summary, whose session cannot be serialized to tasks."""
    if model.numClasses > 2:
        return model
    path = join_path(create_scratch_dir(rows.sparkSession), "model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def _prepare_training_rows(df: DataFrame, num_rows: int) -> DataFrame:
    return repartition_deterministically(df, num_rows, GRADIENT_TASKS).withColumn(
        "incidents", col("incidents") * WEIGHT_PER_INCIDENT
    )
