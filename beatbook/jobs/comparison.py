"""Compare all four classifiers on a time-based split: train on earlier years and evaluate on the latest."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, struct

from beatbook.core.folders import join_path
from beatbook.core.frames import saved, stage_to_disk
from beatbook.core.session import run_concurrently
from beatbook.functions.features import CODED_FEATURES, PLACE_FEATURES
from beatbook.jobs.intake import read_incident_examples
from beatbook.models import gaussian, logistic, trees
from beatbook.models.categorical import RARE_SHARE, TrainingCells
from beatbook.operators.counting import term_counts
from beatbook.operators.dictionaries import CodeBook, build_dictionaries
from beatbook.sources.reports import write_summary

PREDICTION_COLUMNS = ("by_logistic", "by_tree", "by_forest", "by_bayes")


def compare_classifiers(
    spark: SparkSession, incidents: str, output: str, rare_share: float = RARE_SHARE
) -> DataFrame:
    """Train all four classifiers on earlier years and compare their predictions for the latest year.

    Writes ``predictions``. The summary reports each model's accuracy alongside a majority-class
    baseline. The latest year is excluded from both the encoding dictionaries and model training.
    """
    examples = read_incident_examples(spark, incidents, [*PLACE_FEATURES, "year"])
    year = F.col("year").cast("int")
    first_year, last_year = examples.agg(F.min(year), F.max(year)).first()
    training = examples.filter(year < lit(last_year))
    held_out = examples.filter((year == lit(last_year)) & (year > lit(first_year)))

    training_cells = TrainingCells(training, PLACE_FEATURES, rare_share=rare_share)
    fit_fns = [
        partial(trees.fit_forest, training_cells),
        partial(trees.fit_tree, training_cells, tasks=2),
    ]
    forest, tree, scored_df = run_concurrently(
        spark, [*fit_fns, partial(_add_numeric_predictions, training, held_out)]
    )
    scored_df = forest.predict(tree.predict(scored_df, "by_tree"), "by_forest")
    predictions = saved(
        scored_df.select("incident_id", "category", *PREDICTION_COLUMNS),
        join_path(output, "predictions"),
    )

    majority_class = next(iter(training_cells.vocabulary.categories), None)
    prediction_cols = {name: F.col(name) for name in PREDICTION_COLUMNS} | {
        "baseline": lit(majority_class)
    }
    metrics = predictions.agg(
        *(_accuracy_metrics(col).alias(name) for name, col in prediction_cols.items())
    ).first()
    write_summary(
        spark, output, {"held_out_year": last_year, **metrics.asDict(recursive=True)}
    )
    return predictions


def _add_numeric_predictions(training: DataFrame, held_out: DataFrame) -> DataFrame:
    """Add ``by_logistic`` and ``by_bayes``, the predictions of the models that treat encoded features as numeric."""
    encoder = CodeBook(
        stage_to_disk(build_dictionaries(term_counts(training, CODED_FEATURES)))
    )
    encoded_df = stage_to_disk(
        encoder.with_codes(training, CODED_FEATURES).drop(*training.columns)
    )
    scored_df = logistic.fit_logistic(logistic.ScaledTrainingSet(encoded_df)).predict(
        encoder.encode(held_out), "logistic_label"
    )
    scored_df = gaussian.predict_gaussian(scored_df, gaussian.fit_gaussian(encoded_df))
    decoded_df = encoder.decode(
        encoder.decode(scored_df, "logistic_label", "by_logistic"),
        "prediction",
        "by_bayes",
    )
    return stage_to_disk(
        decoded_df.select(*held_out.columns, "by_logistic", "by_bayes")
    )


def _accuracy_metrics(prediction: Column) -> Column:
    accuracy = avg(F.col("category").eqNullSafe(prediction).cast("int"))
    return struct(accuracy.alias("accuracy"), (1 - accuracy).alias("error_rate"))
