"""Row numbering and top-N ranking without shuffling all rows to a single partition."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from beatbook.core.frames import checkpointed, create_local_df


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    first: int = 0,
    section: str | None = None,
    size: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers, ordered by ``order_by`` and starting at ``first``, to a DataFrame of any size.

    Rows are range-partitioned, sorted and checkpointed so that task retries see the same partitions.
    A row's number is its index within its partition plus the row count of all preceding partitions.

    Numbering restarts for each value of ``section``, which must be a low-cardinality string column
    (such as feature names) because one count per partition and section is collected to the driver.
    With ``size``, each row reserves as many numbers as that column specifies and gets the first of them.
    """
    section_cols = [section] if section else []
    helper_cols = {
        "_section": col(section) if section else lit(""),
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed_df = checkpointed(
        df.orderBy(*section_cols, *order_by).withColumns(helper_cols)
    )
    if size:
        running_total = F.sum(size).over(Window.partitionBy("_range").orderBy("_place"))
        indexed_df = indexed_df.withColumn("_place", running_total - col(size))
    partition_stats = (
        indexed_df.groupBy("_section", "_range")
        .agg(F.min("_place"), F.sum(size or lit(1)))
        .collect()
    )

    offsets, section_totals = [], Counter()
    for section_name, partition_id, min_index, length in sorted(partition_stats):
        offsets.append(
            (
                section_name,
                partition_id,
                first + section_totals[section_name] - min_index,
            )
        )
        section_totals[section_name] += length

    offsets_df = create_local_df(
        df.sparkSession, offsets, "_section string, _range int, _shift bigint"
    )
    return indexed_df.join(broadcast(offsets_df), ["_section", "_range"]).select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit before the shuffle, so each task sends at most ``limit`` rows even for a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def top_n_overall(
    df: DataFrame, order_by: Sequence[str | Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows by the ascending sort keys in ``order_by``, ranked from 1."""
    keyed_row = struct(struct(*order_by).alias("key"), struct(*df.columns).alias("row"))
    ranked_df = (
        df.orderBy(*order_by)
        .limit(limit)
        .agg(sort_array(collect_list(keyed_row)).alias("rows"))
    )
    return ranked_df.select(posexplode("rows")).select(
        "col.row.*", (col("pos") + 1).alias(rank_col)
    )
