"""Mix sources to target weights using a low-discrepancy schedule.

Each source is a token stream: its documents are reshuffled every epoch, concatenated and split into
equal-sized blocks. The mixture is a sequence of slots. Slot i maps to the i-th van der Corput point
and is assigned to the source whose cumulative weight interval contains that point. A source's r-th
slot receives its r-th block. As a result, both the full mixture and every contiguous range of it
match the target proportions to within a few blocks.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from beatbook.core.joins import broadcast_if_small, lookup_join
from beatbook.core.ranking import with_global_row_number
from beatbook.llm.documents import (
    document_key,
    join_one_row_per_key,
    materialize,
    materialize_with_row_ids,
    to_keyed_documents,
)

BLOCK_SIZE = 2048
POINTS_PER_CELL = 4096


def word_count(text: str | Column = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize each document's ``row``, ``key``, ``source`` and ``size``. This is the only pass over the texts.

    ``size`` defaults to :func:`word_count`; a null or negative size counts as 0. A null source is
    treated like any other source, and duplicate rows count as separate documents.
    """
    size = greatest(word_count() if size is None else size, lit(0)).cast("bigint")
    return materialize_with_row_ids(
        docs.select(document_key("source"), "source", size.alias("size"))
    )


def compute_source_sizes(doc_sizes_df: DataFrame) -> DataFrame:
    """Sum document sizes per ``source`` as ``source_size``."""
    return doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_targets(
    sources_df: DataFrame, fraction: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Add a ``target`` per source by allocating ``fraction`` of the total ``source_size`` in proportion to ``weight``.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    by weight until no source exceeds its cap. A source without a positive weight gets nothing. If all
    other sources are capped, the mixture is smaller than requested.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources_df = materialize(
        sources_df.select("source", "source_size", weight.alias("weight"))
    )
    cap = col("source_size") * float(max_epochs)

    # Each iteration caps more sources, which can only increase the size per unit of weight.
    size_per_weight, previous = 0.0, -1.0
    while size_per_weight > previous:
        is_capped = cap < col("weight") * size_per_weight
        remaining_budget = F.sum("source_size") * float(fraction) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        estimate = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        size_per_weight, previous = (
            max(size_per_weight, estimate or 0.0),
            size_per_weight,
        )
    return sources_df.withColumn("target", least(cap, col("weight") * size_per_weight))


def build_mixture(
    doc_sizes_df: DataFrame,
    targets_df: DataFrame,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Build the mixture, with one row per document span in a block.

    The columns are ``slot`` (the block's position in the mixture, consecutive from 0), ``offset``
    (within the block), the document's ``row``, ``key``, ``source``, ``size`` and ``epoch``, and the
    span's ``start`` and ``length``. Each source contributes its target rounded to a whole token, so
    its last block may be partial and its last document truncated. Empty documents are omitted. The
    result is deterministic for the given documents and ``seed``.
    """
    target_tokens = when(col("source_size") > 0, F.round("target").cast("bigint"))
    quotas_df = targets_df.select(
        struct("source").alias("stream"), "source_size", target_tokens.alias("tokens")
    )
    quotas_df = quotas_df.filter(col("tokens") > 0).withColumns(
        {
            "blocks": _ceil_div("tokens", str(block_size)),
            "epochs": _ceil_div("tokens", "source_size"),
        }
    )
    quotas_df = with_global_row_number(
        quotas_df, ["stream"], "first_point", size="blocks"
    )
    quotas_df = quotas_df.withColumn("supply", col("epochs") * col("source_size"))
    quotas_df = materialize(
        with_global_row_number(quotas_df, ["first_point"], "first_token", size="supply")
    )
    blocks_df = _build_source_blocks(doc_sizes_df, quotas_df, block_size, seed)
    return blocks_df.join(
        build_slot_schedule(quotas_df), ["first_point", "rank"]
    ).select(
        "slot", "offset", "row", "key", "source", "size", "epoch", "start", "length"
    )


def build_slot_schedule(quotas_df: DataFrame) -> DataFrame:
    """Return each ``slot`` with its source, identified by ``first_point``, and its ``rank`` within that source.

    With m bits, the van der Corput points are the integers below 2^m in bit-reversed order. Each
    source is assigned one point for each of its ``blocks``, and unassigned points are skipped. Ranks
    are computed in closed form, which avoids a skewed sort when one source has most of the slots.
    """
    total_blocks = quotas_df.agg(F.sum("blocks")).first()[0] or 0
    num_bits = max(total_blocks - 1, 1).bit_length()
    reversed_id = reduce(
        add,
        (
            shiftleft(_bit(col("id"), bit), num_bits - 1 - bit)
            for bit in range(num_bits)
        ),
    )
    points_df = quotas_df.sparkSession.range(1 << num_bits).select(
        reversed_id.alias("point")
    )

    start = col("first_point")
    end = col("first_point") + col("blocks")
    cells = expr(
        f"sequence(first_point div {POINTS_PER_CELL}, (first_point + blocks - 1) div {POINTS_PER_CELL})"
    )
    source_ranges_df = broadcast_if_small(
        quotas_df.select("first_point", "blocks", explode(cells).alias("cell"))
    )
    candidates_df = points_df.withColumn(
        "cell", expr(f"point div {POINTS_PER_CELL}")
    ).join(source_ranges_df, "cell")
    return candidates_df.filter((col("point") >= start) & (col("point") < end)).select(
        _count_earlier_points_below(lit(total_blocks), num_bits).alias("slot"),
        "first_point",
        (
            _count_earlier_points_below(end, num_bits)
            - _count_earlier_points_below(start, num_bits)
        ).alias("rank"),
    )


def compute_sampled_amounts(
    doc_sizes_df: DataFrame, targets_df: DataFrame, spans_df: DataFrame
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``source_size``, ``target``, sampled amount (``taken``) and ``source``."""
    sampled_df = spans_df.groupBy("row").agg(F.sum("length").alias("taken"))
    sources_df = targets_df.select(
        struct("source").alias("stream"), "source_size", "target"
    )
    joined_df = lookup_join(
        doc_sizes_df.withColumn("stream", struct("source")), sources_df, ["stream"]
    ).join(sampled_df, "row", "left")
    return joined_df.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
    )


def select_mixture_documents(
    docs: DataFrame, doc_sizes_df: DataFrame, spans_df: DataFrame
) -> DataFrame:
    """Return each row of ``docs``, unchanged, once per epoch in which the mixture includes at least half of it."""
    doc_epochs_df = spans_df.groupBy("key", "row", "epoch", "size").agg(
        F.sum("length").alias("taken")
    )
    copy_counts_df = (
        doc_epochs_df.filter(2 * col("taken") >= col("size"))
        .groupBy("key")
        .agg(count("*").alias("copies"))
    )
    selected_df = join_one_row_per_key(
        to_keyed_documents(docs, "source"), copy_counts_df, doc_sizes_df
    )
    return selected_df.select("doc", explode(sequence(lit(1), "copies"))).select(
        "doc.*"
    )


def _build_source_blocks(
    doc_sizes_df: DataFrame, quotas_df: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Return the document spans that make up each source's blocks, with blocks numbered by ``rank``."""
    non_empty_df = doc_sizes_df.filter(col("size") > 0).withColumn(
        "stream", struct("source")
    )
    doc_epochs_df = lookup_join(non_empty_df, quotas_df, ["stream"]).select(
        *doc_sizes_df.columns,
        "first_point",
        "first_token",
        "tokens",
        explode(sequence(lit(0), col("epochs") - 1)).alias("epoch"),
    )
    sort_keys = [
        "first_point",
        "epoch",
        xxhash64("key", "epoch", lit(seed)),
        "key",
        "row",
    ]
    offsets_df = with_global_row_number(
        doc_epochs_df, sort_keys, "begin", size="size"
    ).withColumn("begin", col("begin") - col("first_token"))
    offsets_df = offsets_df.filter(col("begin") < col("tokens"))
    offsets_df = offsets_df.withColumn(
        "end", least(col("begin") + col("size"), "tokens")
    )

    spans_df = offsets_df.withColumn(
        "rank",
        explode(expr(f"sequence(begin div {block_size}, (end - 1) div {block_size})")),
    )
    block_begin = col("rank") * block_size
    span_begin = greatest("begin", block_begin)
    span_end = least("end", block_begin + block_size)
    return spans_df.withColumns(
        {
            "offset": span_begin - block_begin,
            "start": span_begin - col("begin"),
            "length": span_end - span_begin,
        }
    )


def _count_earlier_points_below(bound: Column, num_bits: int) -> Column:
    """Count the points below ``bound`` that precede ``point`` in the van der Corput sequence.

    For each set bit of ``point``, the points with the same lower bits and a zero in that position
    precede it, and those points are evenly spaced.
    """
    point, counts = col("point"), []
    for bit in range(num_bits):
        lower_bits = point.bitwiseAND((1 << bit) - 1)
        stride = 2 << bit
        counts.append(
            _bit(point, bit) * shiftright(bound - lower_bits + (stride - 1), bit + 1)
        )
    return reduce(add, counts)


def _bit(value: Column, bit: int) -> Column:
    return shiftright(value, bit).bitwiseAND(1)


def _ceil_div(dividend: str, divisor: str) -> Column:
    return expr(f"({dividend} + {divisor} - 1) div {divisor}")
