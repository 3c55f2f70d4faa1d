"""Jobs that tune decision tree depth and export trees and forests for inspection."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.core.folders import join_path
from beatbook.core.frames import saved
from beatbook.functions.features import CALENDAR_FEATURES, PLACE_FEATURES
from beatbook.jobs.intake import read_incident_counts
from beatbook.models import trees
from beatbook.models.categorical import RARE_SHARE, TrainingCells
from beatbook.models.tree_export import read_tree_nodes, format_trees
from beatbook.operators.splits import assign_fold
from beatbook.sources.reports import write_report, write_reports_by, write_summary


def tune_tree_depth(
    spark: SparkSession, incidents: str, output: str, folds: int = 3
) -> DataFrame:
    """Cross-validate the depth of the calendar-feature tree. Writes ``depths``; the summary reports the best one.

    Incidents are read once and aggregated into per-fold counts, reused to train and evaluate every depth.
    """
    counts = read_incident_counts(
        spark,
        incidents,
        CALENDAR_FEATURES,
        assign_fold("incident_id", folds).alias("fold"),
    )
    cv_results = trees.cross_validate_depth(counts, CALENDAR_FEATURES, folds)
    best_trial = cv_results.filter("is_best").first()
    write_summary(
        spark,
        output,
        {"best_depth": best_trial.max_depth, "error_rate": best_trial.error_rate},
    )
    return saved(cv_results, join_path(output, "depths"))


def dump_tree(
    spark: SparkSession, incidents: str, output: str, max_depth: int = trees.TREE_DEPTH
) -> DataFrame:
    """Fit the calendar-feature tree on all stored incidents, and export it as ``nodes`` and as if/else ``text``."""
    counts = read_incident_counts(spark, incidents, CALENDAR_FEATURES)
    training_set = TrainingCells(counts, CALENDAR_FEATURES, weight="incidents")
    trees.fit_tree(training_set, max_depth).save(spark, join_path(output, "model"))
    nodes = saved(
        read_tree_nodes(spark, join_path(output, "model")), join_path(output, "nodes")
    )
    write_report(join_path(output, "text"), format_trees(nodes).select("line"))
    return nodes.drop("tree_no", "draws")


def dump_forest(
    spark: SparkSession, incidents: str, output: str, rare_share: float = RARE_SHARE
) -> DataFrame:
    """Fit the forest on all stored incidents, and export one ``nodes`` table plus if/else ``text`` for each tree."""
    training_set = TrainingCells(
        read_incident_counts(spark, incidents, PLACE_FEATURES),
        PLACE_FEATURES,
        "incidents",
        rare_share,
    )
    trees.fit_forest(training_set).save(spark, join_path(output, "model"))
    nodes = saved(
        read_tree_nodes(spark, join_path(output, "model")), join_path(output, "nodes")
    )
    write_reports_by(format_trees(nodes), "tree_no", join_path(output, "text"))
    return nodes.drop("incidents", "impurity")
