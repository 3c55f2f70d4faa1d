"""Deterministic random splits that depend only on the row id and seed.

``randomSplit`` and ``rand`` depend on partitioning and row order, so a retry that reorders the data
changes the result. Hashing the id gives the same split on every run and needs no shuffle.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

SEED = 11
HELD_OUT_SHARE = 0.4
EXACT_TRAINING_SHARE = 0.7

# Each pass of the exact split counts hashes in 2 ** HISTOGRAM_BITS buckets.
HISTOGRAM_BITS = 12


def hash_row_id(row_id: str, seed: int = SEED) -> Column:
    """Return a seeded 64-bit hash of the id. The hash is one-to-one on 64-bit ids, so it has no collisions."""
    return xxhash64(lit(seed), col(row_id).cast("bigint"))


def uniform_from_id(row_id: str, seed: int = SEED) -> Column:
    """Map each id to a uniform pseudorandom number in [0, 1)."""
    return shiftrightunsigned(hash_row_id(row_id, seed), 64 - 53) / 2.0**53


def assign_fold(row_id: str, num_folds: int, seed: int = SEED) -> Column:
    """Map each id to a pseudorandom, zero-based fold index."""
    return floor(uniform_from_id(row_id, seed) * num_folds)


def random_split(
    frame: DataFrame,
    row_id: str,
    held_out_share: float = HELD_OUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Mark each row as ``held_out`` with probability ``held_out_share``."""
    return frame.withColumn("held_out", uniform_from_id(row_id, seed) < held_out_share)


def exact_split(
    frame: DataFrame,
    row_id: str,
    training_share: float = EXACT_TRAINING_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Assign exactly ``training_share`` of the rows, rounded down, to training and mark the rest ``held_out``.

    The rows with the lowest hashes form the training set. The threshold is found without sorting, by
    iteratively refining a histogram of the hashes: a trillion rows take about four scans of the id column.
    """
    hashes = frame.select(hash_row_id(row_id, seed).alias("ticket"))
    lower_bound = -(1 << 63)
    bits = 64
    remaining = None
    while remaining != 0:
        if bits == 0:
            raise ValueError(f"an exact split needs distinct values of {row_id}")
        candidates = hashes.filter(
            col("ticket").between(lower_bound, lower_bound + (1 << bits) - 1)
        )
        bits = max(bits - HISTOGRAM_BITS, 0)
        histogram = sorted(
            candidates.groupBy(shiftright("ticket", bits)).count().collect()
        )
        if remaining is None:
            remaining = math.floor(
                Fraction(str(training_share))
                * sum(row_count for _, row_count in histogram)
            )
        for prefix, row_count in histogram:
            lower_bound = prefix << bits
            if row_count > remaining:
                break
            remaining -= row_count
        else:
            return frame.withColumn("held_out", lit(False))
    return frame.withColumn("held_out", hash_row_id(row_id, seed) >= lower_bound)


def split_sizes(split_df: DataFrame) -> dict[str, int]:
    """Return the ``total``, ``training`` and ``held_out`` row counts."""
    total, held_out = split_df.agg(count("*"), count_if("held_out")).first()
    return {"total": total, "training": total - held_out, "held_out": held_out}
