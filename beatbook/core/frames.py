"""Utilities for controlling DataFrame evaluation and materialization.

Lineage is only truncated by writing to shared storage, so results survive executor loss.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatbook.core.folders import join_path, create_scratch_dir, get_checkpoint_dir


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, preserving its partitioning and ordering."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def saved(frame: DataFrame, location: str) -> DataFrame:
    """Write ``frame`` as Parquet, overwriting any existing data, and read it back."""
    frame.write.mode("overwrite").parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def stage_to_disk(frame: DataFrame) -> DataFrame:
    """Stage ``frame`` as temporary Parquet. Prefer this to :func:`checkpointed` for partial reads of large data."""
    return saved(frame, join_path(create_scratch_dir(frame.sparkSession), "rows"))


def with_expensive_columns(
    frame: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but prevent expensive expressions from being evaluated twice.

    Catalyst inlines projected expressions into downstream filters during predicate pushdown.
    It cannot do so with generator output, so the expressions are wrapped in a single-row generator.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in frame.columns if name not in columns]
    return frame.select(*passthrough_cols, inline(array(struct_col)))


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by ``keys`` (default: its leading ID column) if it would leave most cores idle.

    Use before expensive per-row work. Large tables already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *(keys or df.columns[:1]))


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, with a map-side pass before the shuffle.

    Streaming ``dropDuplicates`` shuffles without partial aggregation. Deduplicating each Arrow batch
    first prevents a heavily duplicated row from overloading the task that owns its key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_place", pa.array(range(len(batch)), pa.int64())
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(first_indices["_place_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], spark_schema).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
