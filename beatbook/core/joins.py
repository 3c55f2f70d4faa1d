"""Joins that handle heavily skewed keys and tables too large to broadcast."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    collect_list,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StringType, StructType

from beatbook.core.frames import checkpointed

BROADCAST_SETTING = "spark.beatbook.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Salting splits a skewed key into buckets about a quarter the size of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4
MAX_SALT_BUCKETS = 100_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have one row per join key.

    The lookup table is broadcast if its size, estimated unless provided, is within
    ``spark.beatbook.broadcastBytes``. Otherwise this falls back to :func:`salted_join`.
    """
    if fits_broadcast(lookup_df, lookup_bytes):
        return df.join(broadcast(lookup_df), list(on), "left")
    return salted_join(df, lookup_df, on)


def fits_broadcast(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether the size of ``df``, estimated unless provided, is within ``spark.beatbook.broadcastBytes``."""
    if size_bytes is None:
        size_bytes = df.agg(estimate_size_bytes(df)).first()[0]
    return size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Estimating its size scans it, so stage or checkpoint it first."""
    return broadcast(df) if fits_broadcast(df) else df


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the skewed ``keys``, with the number of salt buckets for each in the ``pieces`` column.

    A key is skewed if it exceeds a fixed fraction of the rows, so there are fewer than
    ``MAX_SALT_BUCKETS`` such keys and the result can be broadcast. If ``df`` is already aggregated
    by ``keys``, pass the name of its count column as ``weight``.
    """
    counts = (df.select(*keys, weight) if weight else df.groupBy(*keys).count()).toDF(
        *keys, "_rows"
    )
    rows_per_bucket = greatest(
        counts.agg(F.sum("_rows") / _get_salt_bucket_count(df)).scalar(), lit(1)
    )
    bucket_counts = counts.select(
        *keys, ceil(F.col("_rows") / rows_per_bucket).alias("pieces")
    )
    return checkpointed(bucket_counts.filter(F.col("pieces") > 1))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Perform a left sort-merge join, salting skewed keys (including null) to distribute them across tasks.

    Only skewed keys are replicated in ``lookup_df``. The salt is a hash of the row, so task retries
    are deterministic. If ``lookup_df`` already has each key's row count, pass that column's name as
    ``count_col`` to avoid recounting.
    """
    join_key = struct(*on)
    skewed_keys = (
        find_skewed_keys(lookup_df, on, count_col)
        if count_col
        else find_skewed_keys(df, on)
    )
    skewed_keys = broadcast(
        skewed_keys.select(join_key.alias("_key"), F.col("pieces").alias("_pieces"))
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(skewed_keys, join_key == F.col("_key"), "left").select(
            *side.columns, salt.alias("_salt")
        )

    num_buckets = coalesce("_pieces", lit(1))
    salted_df = add_salt(df, pmod(xxhash64(*df.columns), num_buckets))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_buckets - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], "left").drop(
        "_salt"
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, tuple[Callable[..., Column], str | Column]],
) -> DataFrame:
    """Add per-group sums, minima or maxima, named as in ``aggs``. Rows with a null group key are dropped.

    A window function would send an entire skewed group to one task. Instead, this computes partial
    aggregates per salt bucket, merges them and joins the results back on the group key and salt.
    """
    # Both sides of the join compute the salt, so exclude doubles, whose rounding may differ between evaluations.
    hash_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, DoubleType)
    ]
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(*hash_cols), lit(_get_salt_bucket_count(df)))
    )
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        *(func(col).alias(name) for name, (func, col) in aggs.items())
    )
    final_aggs = [func(name).alias(name) for name, (func, _) in aggs.items()]
    merged_df = partial_df.groupBy(*keys).agg(
        collect_list("_salt").alias("_salt"), *final_aggs
    )
    merged_df = merged_df.withColumn("_salt", explode("_salt"))
    return salted_df.join(merged_df, [*keys, "_salt"]).select(*df.columns, *aggs)


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in a join, in bytes."""
    row_bytes = lit(32 + 8 * len(df.columns))
    for field in df.schema:
        element_type = (
            field.dataType.elementType
            if isinstance(field.dataType, ArrayType)
            else None
        )
        if isinstance(
            field.dataType, StringType | BinaryType | StructType
        ) or isinstance(element_type, StringType):
            row_bytes += coalesce(
                octet_length(F.col(field.name).cast("string")), lit(0)
            )
        if element_type is not None:
            element_bytes = (
                16 + 8 * len(element_type)
                if isinstance(element_type, StructType)
                else 8
            )
            row_bytes += element_bytes * coalesce(
                array_size(field.name).cast("bigint"), lit(0)
            )
    return coalesce(F.sum(row_bytes), lit(0))


def _get_salt_bucket_count(df: DataFrame) -> int:
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(SALT_BUCKETS_PER_PARTITION * shuffle_partitions, MAX_SALT_BUCKETS)
