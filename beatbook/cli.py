"""Command-line interface for the batch jobs, streaming jobs and named queries."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from beatbook.core.commands import CommandLine, run_command
from beatbook.core.folders import join_path
from beatbook.core.frames import saved
from beatbook.jobs import (
    classifiers,
    comparison,
    describe,
    encoding,
    match_reports,
    numeric_models,
    saved_models,
    study,
    tree_tools,
    upkeep,
)
from beatbook.plans.catalog import queries
from beatbook.streaming import counts, ingest, models
from beatbook.streaming.runner import STATE_PARTITIONS

JOBS = {
    "ingest": describe.ingest,
    "report-frequencies": describe.report_frequencies,
    "report-rules": describe.report_rules,
    "encode-exports": encoding.encode_exports,
    "save-dictionaries": encoding.save_dictionaries,
    "encode-incidents": encoding.encode_incidents,
    "decode-dataset": encoding.decode_dataset,
    "split-at-random": encoding.split_at_random,
    "split-exactly": encoding.split_exactly,
    "logistic-regression": numeric_models.logistic_regression,
    "logistic-sweep": numeric_models.logistic_sweep,
    "score-with-winner": numeric_models.score_with_winner,
    "logistic-weights": numeric_models.logistic_weights,
    "naive-bayes": numeric_models.naive_bayes,
    "train-gaussian": numeric_models.train_gaussian,
    "score-gaussian": numeric_models.score_gaussian,
    "decision-tree": classifiers.decision_tree,
    "random-forest": classifiers.random_forest,
    "validate-tree": classifiers.validate_tree,
    "validate-forest": classifiers.validate_forest,
    "validate-one-hot-logistic": classifiers.validate_one_hot_logistic,
    "rank-features": classifiers.rank_features,
    "compare-classifiers": comparison.compare_classifiers,
    "tune-tree-depth": tree_tools.tune_tree_depth,
    "dump-tree": tree_tools.dump_tree,
    "dump-forest": tree_tools.dump_forest,
    "train-model": saved_models.train_model,
    "score-reports": saved_models.score_reports,
    "retrain-and-promote": saved_models.retrain_and_promote,
    "report-matches": match_reports.report_matches,
    "merge-feed": upkeep.merge_feed,
    "refresh-counts": upkeep.refresh_counts,
    "refresh-rules": upkeep.refresh_rules,
    "extend-code-book": upkeep.extend_code_book,
    "run-study": study.run_study,
}

STREAMS = {
    "stream-ingest": ingest.stream_ingest,
    "stream-hour-bins": counts.stream_hour_bins,
    "stream-top-points": counts.stream_top_points,
    "stream-resolutions": counts.stream_resolutions,
    "stream-model-errors": counts.stream_model_errors,
    "stream-rules": models.stream_rules,
    "stream-scores": models.stream_scores,
    "stream-refit": models.stream_refit,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a batch job, streaming job or named query."""
    run_command(build_parser(), argv, _execute_command)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each job and stream, plus ``query`` for the named queries."""
    cli = CommandLine("beatbook", "Incident analytics on Spark.")
    for name, job in (JOBS | STREAMS).items():
        subparser = cli.add_job(name, job)
        if name in STREAMS:
            subparser.add_argument(
                "--every",
                help='keep running, looking for input at an interval such as "1 minute"',
            )
            subparser.add_argument(
                "--state-partitions",
                type=int,
                default=STATE_PARTITIONS,
                help="fixed at first start",
            )

    query_help = "\n".join(
        f"  {name}: {inspect.getdoc(query)}" for name, query in queries().items()
    )
    subparser = cli.add_command(
        "query",
        f"Run a named query on a warehouse folder.\n\n{query_help}",
        rows_to_show=20,
    )
    subparser.add_argument("name", choices=queries(), metavar="NAME")
    subparser.add_argument("--warehouse", required=True)
    subparser.add_argument(
        "--output", help="save the result in this folder, under the query's name"
    )
    return cli.parser


def _execute_command(spark: SparkSession, command: str, options: dict) -> object:
    if command in JOBS:
        return JOBS[command](spark, **options)
    if command in STREAMS:
        trigger_interval = options.pop("every")
        state_partitions = options.pop("state_partitions")
        stream = STREAMS[command](spark, **options)
        stream.start(trigger_interval, state_partitions).awaitTermination()
        return stream.read()
    result_df = queries()[options["name"]](spark, options["warehouse"])
    return (
        saved(result_df, join_path(options["output"], options["name"]))
        if options["output"]
        else result_df
    )
