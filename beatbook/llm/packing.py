"""Pack pieces into training sequences using sum-of-squares bin packing.

Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006): if N(g) is the number of open
sequences with a gap (remaining capacity) of g tokens, each piece is placed to minimize the sum of
N(g)^2. This keeps many gap sizes available, so most sequences end up exactly full.

The published algorithm assumes an unbounded stream and sometimes opens a sequence just to make its
gap size available. Here all pieces are known up front, so they are processed longest first and a new
sequence is opened only when no existing one has room.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    struct,
)

from beatbook.core.ranking import with_global_row_number
from beatbook.llm.documents import materialize_with_row_ids

PIECES_PER_GROUP = 100_000


def pack_pieces(
    pieces_df: DataFrame, capacity: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it; sequences are contiguous from 0.

    ``pieces_df`` has ``doc_id``, ``piece`` and ``length``, as produced by
    :func:`beatbook.llm.tokens.tokenize_into_pieces`. Pieces are ranked by descending length, with ties
    broken by document and piece, and distributed round-robin into groups of at most
    ``pieces_per_group``. Every group therefore has the same length distribution, and is packed by a
    single task that needs only the lengths.

    Duplicate rows are packed separately. A piece whose length is null or not between 1 and
    ``capacity`` is kept, with null ``sequence_id`` and ``offset``. Existing columns with those two
    names are overwritten, and all other columns pass through.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    indexed_df = materialize_with_row_ids(input_df.select(struct("*").alias("given")))
    lengths_df = indexed_df.select("row", "given.doc_id", "given.piece", "given.length")
    lengths_df = lengths_df.filter(col("length").between(1, capacity))
    num_groups = max(1, -(-lengths_df.count() // pieces_per_group))
    ranked_df = with_global_row_number(
        lengths_df, [desc("length"), "doc_id", "piece", "row"], "rank"
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        local_ids, offsets = place(group["length"].to_pylist(), capacity)
        sequence_ids = local_ids * num_groups + group["group"][0].as_py()
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    grouped_df = ranked_df.select(
        "row", "rank", "length", (col("rank") % num_groups).alias("group")
    )
    placements_df = grouped_df.groupBy("group").applyInArrow(
        pack_group, "row bigint, sequence_id bigint, offset bigint"
    )
    return indexed_df.join(placements_df, "row", "left").select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, ``length``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    assigned_df = packed_df.filter(col("sequence_id").isNotNull())
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    return sequences_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def place(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in order and return their sequence ids and offsets. Ties go to the smallest gap that fits."""
    sequences_by_gap = defaultdict(list)
    # Change in the sum of squares when a sequence is removed from or added to a gap size. Full sequences
    # are not counted, and opening a new sequence costs more than any other placement.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity], add_cost[0] = 2 * len(lengths) + 1, 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
        sequences_by_gap[new_gap].append(sequence_id)
        sequence_ids[i], offsets[i] = sequence_id, capacity - gap
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(sequences_by_gap[changed_gap])
            remove_cost[changed_gap], add_cost[changed_gap] = (
                1 - 2 * count if count else np.inf
            ), 1 + 2 * count
    return sequence_ids, offsets
