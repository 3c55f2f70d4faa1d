"""Helpers for reading corpus tables, building document keys and joining results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from beatbook.core.folders import join_path, create_scratch_dir
from beatbook.core.frames import repartition_small_scan, saved
from beatbook.core.session import configured

# Arrow batches smaller than Spark's 64 MB default reduce Python worker memory and JVM off-heap buffer usage.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Upstream shuffle files are no longer needed once a result is materialized.
STAGING_SETTINGS = {
    BATCH_SETTING: "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def load(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Read ``documents``, ``embeddings``, ``pages`` or ``conversations`` from a warehouse directory."""
    return read(spark, join_path(warehouse, f"{table}.parquet"))


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, setting the Arrow batch size and repartitioning small scans for expensive per-row work."""
    set_default_arrow_batch_size(spark)
    return repartition_small_scan(spark.read.parquet(path))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to 16 MB unless it is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, "16m")


def utf8(text: str | Column = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def document_key(*extra_cols: str) -> Column:
    """Build a composite ``key`` from ``doc_id`` and a hash of the text and ``extra_cols``.

    The key distinguishes documents even when ids are null or duplicated. Identical texts with
    different ids get different keys, which avoids join skew.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text", *extra_cols).alias("hash")).alias("key")


def to_keyed_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's ``key`` and its full row, nested in a ``doc`` struct to avoid column name collisions."""
    return docs.select(document_key(*extra_cols), struct("*").alias("doc"))


def join_by_document_key(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents on ``key`` to a narrow table that grows with the corpus.

    Uses a shuffle hash join to avoid sorting rows that contain the document text.
    """
    return docs.join(results.hint("shuffle_hash"), "key", how)


def join_one_row_per_key(
    docs: DataFrame, results: DataFrame, all_keys: DataFrame
) -> DataFrame:
    """Join each row of ``results`` to exactly one row of ``docs`` with the same ``key``.

    ``all_keys`` is a narrow table with the key of every row in ``docs``. It identifies duplicate keys,
    so only those rows go through the extra deduplication shuffle.
    """
    duplicate_flags = all_keys.groupBy("key").agg((count("*") > 1).alias("repeated"))
    flagged_df = materialize(results.join(duplicate_flags, "key"))
    joined_df = join_by_document_key(docs, flagged_df.filter(~col("repeated")))
    duplicates_df = flagged_df.filter("repeated")
    if not duplicates_df.isEmpty():
        joined_df = joined_df.union(
            join_by_document_key(docs, duplicates_df).dropDuplicates(["key"])
        )
    return joined_df.drop("repeated")


def repartition_round_robin(df: DataFrame, group_col: str) -> DataFrame:
    """Assign consecutively numbered groups to partitions round-robin, avoiding the skew of hash partitioning."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(group_col, col(group_col).cast("int")).repartitionById(
        num_partitions, group_col
    )


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to ``scratch_dir`` (a new directory by default) and clean up its upstream shuffle files."""
    spark = df.sparkSession
    with configured(spark, STAGING_SETTINGS):
        return saved(df, join_path(scratch_dir or create_scratch_dir(spark), "rows"))


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` id and :func:`materialize` the result so the ids stay stable."""
    return materialize(df.withColumn("row", monotonically_increasing_id()))
