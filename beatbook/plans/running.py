"""Helpers for running batch and streaming jobs on warehouse tables."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from beatbook.core.folders import create_scratch_dir
from beatbook.sources.tables import table_path
from beatbook.streaming.runner import StreamJob

Result = TypeVar("Result")


def run_job(
    job: Callable[..., Result], spark: SparkSession, warehouse: str, *tables: str
) -> Result:
    """Run ``job`` with the paths of ``tables`` as its inputs and a new scratch directory as its output."""
    return job(
        spark,
        *(table_path(warehouse, table) for table in tables),
        create_scratch_dir(spark)
    )


def run_stream(
    stream: Callable[..., StreamJob], spark: SparkSession, warehouse: str, *tables: str
) -> DataFrame:
    """Run ``stream`` on all available data in ``tables``. State is not reused across runs, so it uses one partition per core."""
    return run_job(stream, spark, warehouse, *tables).catch_up(
        spark.sparkContext.defaultParallelism
    )
