"""Read text files as tables of numbered lines.

Every job that reads text accepts either the files themselves or a Parquet table of their lines.
Lines from text files are numbered only after parsing and staging, which avoids writing a raw copy.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from beatbook.core.frames import repartition_small_scan, checkpointed
from beatbook.core.joins import lookup_join
from beatbook.core.ranking import with_global_row_number
from beatbook.sources.tables import read_table, stream_files, stream_table

# Columns that identify a line's position in a text file until line numbers are assigned.
POSITION_COLUMNS = ("file_name", "block", "place")


def read_lines(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a ``*.parquet`` location as the line table ``table``, and any other location as text files."""
    if _is_line_table(location):
        return repartition_small_scan(read_table(spark, location, table))
    return with_read_order(_with_file_metadata(spark.read.text(location)))


def stream_lines(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Stream the same sources as :func:`read_lines`. Apply :func:`with_read_order` to each micro-batch of text files."""
    if _is_line_table(location):
        return stream_table(spark, location, table)
    return _with_file_metadata(
        stream_files(spark, spark.readStream.format("text"), location)
    )


def with_read_order(lines: DataFrame) -> DataFrame:
    """Add a ``place`` column that records the order in which lines are read from text files."""
    return lines.withColumn("place", monotonically_increasing_id())


def number_lines(staged_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Replace the position columns in a staged table of all lines with a per-file ``line_no`` and a global ``line_id``.

    Large files are read in blocks by multiple tasks. A line's number is its position within its block plus
    the line count of all preceding blocks, so it does not depend on how Spark split the files.
    """
    block_stats_df = staged_df.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.min("place").alias("first_place")
    )
    offsets_df = with_global_row_number(
        block_stats_df, ["file_name", "block"], "first_id", first=first_id, size="lines"
    ).withColumn(
        "first_id_of_file", F.min("first_id").over(Window.partitionBy("file_name"))
    )
    line_id = col("first_id") + (col("place") - col("first_place"))
    return lookup_join(
        staged_df, checkpointed(offsets_df), ["file_name", "block"]
    ).select(
        line_id.alias("line_id"),
        "file_name",
        (line_id - col("first_id_of_file") + 1).alias("line_no"),
        *(name for name in staged_df.columns if name not in POSITION_COLUMNS),
    )


def _is_line_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )
