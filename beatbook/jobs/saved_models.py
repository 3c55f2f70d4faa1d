"""Jobs that train and save a classifier, score new reports with it, and promote a better model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    month,
    when,
    year,
)

from beatbook.core.folders import join_path, glob_paths, write_file
from beatbook.core.frames import saved, stage_to_disk
from beatbook.core.session import run_concurrently
from beatbook.functions.features import CODED_FEATURES, FEATURE_CODES, PLACE_FEATURES
from beatbook.jobs.intake import (
    read_incident_counts,
    read_code_book,
    read_unlabeled_features,
)
from beatbook.models import logistic, trees
from beatbook.models.categorical import RARE_SHARE, Classifier, TrainingCells
from beatbook.operators.counting import term_counts
from beatbook.operators.dictionaries import build_dictionaries, feature_values
from beatbook.operators.feed import merge_feed
from beatbook.sources.reports import write_summary
from beatbook.sources.tables import read_table

MODEL_TRAINERS = {
    "tree": trees.fit_tree,
    "forest": trees.fit_forest,
    "logistic": logistic.fit_one_hot_logistic,
}

# A registry is a directory of model versions. The current model is the highest version with this marker file.
PROMOTION_MARKER = "_PROMOTED"


def train_model(
    spark: SparkSession,
    incidents: str,
    model: str,
    kind: str = "tree",
    rare_share: float = RARE_SHARE,
) -> Classifier:
    """Train on hour, weekday, district and address of all stored incidents, and save the model and dictionaries.

    ``kind`` must be "tree", "forest" or "logistic".
    """
    if kind not in MODEL_TRAINERS:
        raise ValueError(
            f"the kinds of model are {', '.join(MODEL_TRAINERS)}; there is no {kind!r}"
        )
    return _train(
        read_incident_counts(spark, incidents, PLACE_FEATURES),
        model,
        kind,
        rare_share,
        "incidents",
    )


def score_reports(
    spark: SparkSession, model: str, unlabeled: str, output: str
) -> DataFrame:
    """Classify unlabeled reports with a saved model, or with the current model in a registry.

    Writes ``predictions`` with their ``probability``. ``unknown_features`` counts each report's
    feature values that are missing or were never seen in training.
    """
    if current_version := _get_current_version(spark, model):
        model = _version_folder(model, current_version)
    encoder = read_code_book(spark, join_path(model, "dictionaries"))
    encoded_df = encoder.with_codes(
        read_unlabeled_features(spark, unlabeled), PLACE_FEATURES
    )
    unknown_count = sum(isnull(column).cast("int") for column in FEATURE_CODES).alias(
        "unknown_features"
    )
    predictions = Classifier.load(spark, model).suggest(
        stage_to_disk(encoded_df.select("report_id", *PLACE_FEATURES, unknown_count))
    )
    columns = ("report_id", "predicted", "probability", "unknown_features")
    return saved(predictions.select(*columns), join_path(output, "predictions"))


def retrain_and_promote(
    spark: SparkSession, incidents: str, feed: str, registry: str
) -> DataFrame:
    """Train a new tree on the incidents merged with the feed, and promote it if it outperforms the current model.

    Both models are evaluated on the latest month of the feed's new incidents, which is held out from
    training. An empty registry is first initialized with a tree trained on the stored incidents. A
    model is promoted only once it is fully saved, so an interrupted run leaves the old one usable.
    Writes ``comparison``, and a summary with the error rates and the promotion decision.
    """
    if not _get_current_version(spark, registry):
        train_model(spark, incidents, _version_folder(registry, 1))
        _promote(spark, registry, 1)
    current_version = _get_current_version(spark, registry)

    training_df, held_out_df = _hold_out_latest_month(spark, incidents, feed)
    load_old_model = partial(
        Classifier.load, spark, _version_folder(registry, current_version)
    )
    old_model, new_model = run_concurrently(
        spark,
        [
            load_old_model,
            partial(
                _train, training_df, _version_folder(registry, current_version + 1)
            ),
        ],
    )
    eval_df = (
        held_out_df if old_model.members and new_model.members else held_out_df.limit(0)
    )
    predictions = stage_to_disk(
        new_model.predict(old_model.predict(eval_df, "by_old"), "by_new")
    )
    error_counts = (
        count_if(col(name) != col("category")) for name in ("by_old", "by_new")
    )
    eval_count, old_errors, new_errors = predictions.agg(
        count("*"), *error_counts
    ).first()

    promoted = new_errors < old_errors
    error_rates = (
        {
            "old_error_rate": old_errors / eval_count,
            "new_error_rate": new_errors / eval_count,
        }
        if eval_count
        else {}
    )
    write_summary(
        spark, registry, {"held_out": eval_count, **error_rates, "promoted": promoted}
    )
    if promoted:
        _promote(spark, registry, current_version + 1)

    active_model = Classifier.load(
        spark, _version_folder(registry, _get_current_version(spark, registry))
    )
    predictions = active_model.predict(
        predictions.withColumn("promoted", lit(promoted)), "by_current"
    )
    columns = ("incident_id", "category", "by_old", "by_new", "promoted", "by_current")
    return saved(predictions.select(*columns), join_path(registry, "comparison"))


def _train(
    examples: DataFrame,
    folder: str,
    kind: str = "tree",
    rare_share: float = RARE_SHARE,
    weight: str | None = None,
) -> Classifier:
    classifier = MODEL_TRAINERS[kind](
        TrainingCells(examples, PLACE_FEATURES, weight, rare_share)
    )
    saved(
        build_dictionaries(term_counts(examples, CODED_FEATURES, weight=weight)),
        join_path(folder, "dictionaries"),
    )
    classifier.save(examples.sparkSession, folder)
    return classifier


def _hold_out_latest_month(
    spark: SparkSession, incidents: str, feed: str
) -> tuple[DataFrame, DataFrame]:
    """Merge the feed and split complete rows into (training, held-out), holding out new incidents' latest month."""
    merged_df = merge_feed(
        read_table(spark, incidents, "incidents"),
        read_table(spark, feed, "incident_feed"),
    )
    merged_df = merged_df.withColumn(
        "new_in", when(col("is_new"), year("ts") * 12 + month("ts"))
    )
    examples = stage_to_disk(
        feature_values(merged_df, CODED_FEATURES, "incident_id", "new_in").dropna(
            subset=CODED_FEATURES
        )
    )
    is_held_out = coalesce(
        col("new_in") == examples.agg(F.max("new_in")).first()[0], lit(False)
    )
    return examples.filter(~is_held_out), examples.filter(is_held_out)


def _get_current_version(spark: SparkSession, registry: str) -> int:
    markers = glob_paths(spark, registry, f"version-*/{PROMOTION_MARKER}")
    return max(
        (int(marker.split("/")[-2].removeprefix("version-")) for marker in markers),
        default=0,
    )


def _promote(spark: SparkSession, registry: str, version: int) -> None:
    write_file(spark, join_path(_version_folder(registry, version), PROMOTION_MARKER))


def _version_folder(registry: str, version: int) -> str:
    return join_path(registry, f"version-{version}")
