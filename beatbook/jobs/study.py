"""The end-to-end study as a resumable pipeline."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from beatbook.core.folders import join_path, glob_paths, read_file, write_file
from beatbook.jobs.describe import ingest, write_frequency_reports, write_rule_reports
from beatbook.jobs.encoding import write_dataset
from beatbook.jobs.numeric_models import logistic_regression
from beatbook.sources.quarantine import ACCEPTED
from beatbook.sources.tables import INCIDENT_SCHEMA


class Stage(NamedTuple):
    """A pipeline stage: the function that writes its output directory, and the name and format of its main result."""

    run: Callable[[str], object]
    result: str
    result_format: str = "parquet"


def run_study(
    spark: SparkSession, exports: str, output: str, last_stage: str = "classify"
) -> DataFrame:
    """Run the ingest, reports, rules, encode and classify stages on CSV exports, skipping completed stages.

    A stage is complete once its marker file exists. The marker is written last, so partial output
    from an interrupted stage is never read and is overwritten by the next attempt.

    Returns the output row count of each stage up to ``last_stage``, and the attempt that completed it.
    """
    stages = _build_stages(spark, exports, output)
    if last_stage not in stages:
        raise ValueError(
            f"the stages are {', '.join(stages)}; there is no {last_stage!r}"
        )
    selected_stages = list(stages)[: list(stages).index(last_stage) + 1]

    completed = _get_completed_attempts(spark, output)
    source_file = join_path(output, "source.txt")
    if not completed:
        write_file(spark, source_file, exports)
    elif (original_exports := read_file(spark, source_file)) != exports:
        raise ValueError(
            f"{output} holds a study of {original_exports}; give a study of other exports a new folder"
        )

    attempt = max(completed.values(), default=0) + 1
    for name in selected_stages:
        if name not in completed:
            stages[name].run(join_path(output, name))
            write_file(spark, join_path(output, "completed", f"{name}.{attempt}"))
            completed[name] = attempt

    def get_stage_status(name: str) -> DataFrame:
        result_df = spark.read.load(
            join_path(output, name, stages[name].result), stages[name].result_format
        )
        return result_df.agg(lit(name), count("*"), lit(completed[name])).toDF(
            "stage", "output_rows", "attempt"
        )

    return reduce(DataFrame.union, map(get_stage_status, selected_stages))


def _build_stages(spark: SparkSession, exports: str, output: str) -> dict[str, Stage]:
    def read_incidents() -> DataFrame:
        return spark.read.schema(f"line_id bigint, {INCIDENT_SCHEMA}").parquet(
            join_path(output, "ingest", "incidents")
        )

    def encode(stage_dir: str) -> DataFrame:
        return write_dataset(
            read_incidents().withColumn("outcome", lit(ACCEPTED)), stage_dir
        )

    def classify(stage_dir: str) -> DataFrame:
        encode_dir = join_path(output, "encode")
        return logistic_regression(
            spark,
            join_path(encode_dir, "dataset"),
            join_path(encode_dir, "dictionaries"),
            stage_dir,
        )

    return {
        "ingest": Stage(
            lambda stage_dir: ingest(spark, exports, stage_dir), "incidents"
        ),
        "reports": Stage(
            lambda stage_dir: write_frequency_reports(read_incidents(), stage_dir),
            "entries",
        ),
        "rules": Stage(
            lambda stage_dir: write_rule_reports(read_incidents(), stage_dir), "rules"
        ),
        "encode": Stage(encode, "dataset", "text"),
        "classify": Stage(classify, "predictions"),
    }


def _get_completed_attempts(spark: SparkSession, output: str) -> dict[str, int]:
    """Map each completed stage to its attempt number, stored in the marker's file name so it appears atomically."""
    markers = [
        path.rpartition("/")[2].split(".")
        for path in glob_paths(spark, join_path(output, "completed"), "[a-z]*")
    ]
    return {stage: int(attempt) for stage, attempt in markers}
