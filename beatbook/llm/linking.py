"""Build verified groups of similar documents from hash buckets without enumerating each bucket's pairs.

1. Documents with identical content collapse into one node, so exact duplicates add no further cost.
2. Each shared bucket selects its most central node as its pivot. Buckets with the same pivot merge
   into a candidate group, so a text is shuffled once per candidate group instead of once per band.
3. Candidate groups are split into blocks of bounded size, each including the pivot. A task verifies
   a block on the full texts and returns only a spanning forest. This resolves small candidate groups,
   as well as large groups of near-duplicates, whose blocks are connected through the pivot.
4. In a multi-block candidate group, members still outside the pivot's component are verified against
   all others, block by block. No bucket is capped, and only these members need more than one pass.

Similar texts tend to share many candidate groups. They are verified only in the first one.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from beatbook.core.components import find_component_roots
from beatbook.core.folders import create_scratch_dir, scratch_scope
from beatbook.core.joins import lookup_join, salted_join, with_group_aggregates
from beatbook.llm.arrays import list_array, slice_by_bytes
from beatbook.llm.documents import (
    document_key,
    join_one_row_per_key,
    materialize,
    materialize_with_row_ids,
    utf8,
)

BLOCK_BYTES = 4 << 20
# Fixed overhead added to each text's size, which also bounds the number of very small texts per block.
BYTES_PER_TEXT = 16_384
PROFILED_BYTES = 16 << 20


class TextProfile(NamedTuple):
    """A text's ``size``, content ``digest`` (None excludes it from linking) and hash ``buckets``."""

    size: int
    digest: bytes | None
    buckets: np.ndarray


class SimilaritySpec(NamedTuple):
    """Callbacks and settings that define when two texts are linked.

    ``profiles`` computes a profile for each text in a batch. ``verifier`` builds an exact similarity
    check for a batch, which takes one text index and an array of candidate indices and returns the
    matching candidates. ``contenders`` may prune members (``pivot``, ``node``, ``size``, ``text``)
    that provably have no link in their candidate group. A verifier that stores no pairwise matrix
    can lower ``bytes_per_text`` to fit more texts in a block.
    """

    profiles: Callable[[Sequence[bytes]], Iterable[TextProfile]]
    verifier: Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]
    contenders: Callable[[DataFrame], DataFrame] = lambda members_df: members_df
    bytes_per_text: int = BYTES_PER_TEXT


def find_similarity_groups(
    docs: DataFrame, similarity: SimilaritySpec, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return a materialized DataFrame with each input row's ``key``, its ``size`` and the ``first`` key of its group.

    Keys are ordered by ``doc_id`` (nulls last), then by hash.
    """
    texts_df = docs.select(document_key(), utf8().alias("text"))
    output_dir = create_scratch_dir(docs.sparkSession)
    weight = least(
        octet_length("text").cast("bigint") + similarity.bytes_per_text,
        lit(block_bytes // 2),
    )
    with scratch_scope():
        profiles_df = _compute_profiles(texts_df, similarity.profiles)
        nodes_df = _build_distinct_nodes(profiles_df)
        members_df = _build_candidate_groups(
            texts_df, profiles_df, nodes_df, weight, block_bytes
        )
        roots_df = find_component_roots(
            _verify_links(_assign_blocks(members_df), similarity.verifier)
        )
        unresolved_df = _find_unresolved_members(members_df, roots_df)
        if not unresolved_df.isEmpty():
            candidates_df = materialize(similarity.contenders(unresolved_df))
            links_df = _verify_links(
                _build_block_pairs(candidates_df, weight, block_bytes),
                similarity.verifier,
            )
            roots_df = (
                roots_df
                if links_df.isEmpty()
                else find_component_roots(roots_df.union(links_df))
            )
        grouped_df = salted_join(
            profiles_df.drop("buckets"),
            _get_group_representatives(nodes_df, roots_df),
            ["digest"],
            "copies",
        )
        return materialize(
            grouped_df.select(
                "key", "size", coalesce("first.key", "key").alias("first")
            ),
            output_dir,
        )


def _compute_profiles(
    texts_df: DataFrame, profile_fn: Callable[[Sequence[bytes]], Iterable[TextProfile]]
) -> DataFrame:
    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], PROFILED_BYTES):
                sizes, digests, buckets = zip(
                    *profile_fn(batch["text"][chunk].to_pylist()), strict=True
                )
                columns = [
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    list_array(buckets, np.int64),
                ]
                yield pa.record_batch(
                    [batch["key"][chunk], *columns],
                    ["key", "size", "digest", "buckets"],
                )

    schema = "key struct<doc_id: bigint, hash: bigint>, size bigint, digest binary, buckets array<bigint>"
    return materialize(texts_df.mapInArrow(profile_batches, schema))


def _build_distinct_nodes(profiles_df: DataFrame) -> DataFrame:
    """Deduplicate profiles into one node per content digest, represented by its ``first`` document."""
    distinct_df = (
        profiles_df.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(struct(col("key.doc_id").isNull().alias("nameless"), "key")).alias(
                "first"
            ),
            count("*").alias("copies"),
            first("size").alias("size"),
            first("buckets").alias("buckets"),
        )
    )
    return materialize_with_row_ids(distinct_df).withColumnRenamed("row", "node")


def _build_candidate_groups(
    texts_df: DataFrame,
    profiles_df: DataFrame,
    nodes_df: DataFrame,
    weight: Column,
    block_bytes: int,
) -> DataFrame:
    """Return each candidate group's nodes with their texts, ``earlier`` groups and the group's number of ``blocks``."""
    entries_df = nodes_df.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets_df = materialize(
        entries_df.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > 1)
    )
    entries_df = materialize(
        salted_join(entries_df, shared_buckets_df, ["bucket"], "crowd").filter(
            col("crowd").isNotNull()
        )
    )

    # The node with the most bucket collisions is closest to a group's original text, or to a widely shared passage.
    entries_df = entries_df.withColumn(
        "company", F.sum("crowd").over(Window.partitionBy("node"))
    )
    bucket_pivots_df = with_group_aggregates(
        entries_df,
        ["bucket"],
        {"leader": (F.min, struct(-col("company"), "size", "node"))},
    )
    node_pivots_df = bucket_pivots_df.groupBy("node").agg(
        sort_array(collect_set("leader"))["node"].alias("pivots")
    )
    node_texts_df = materialize(
        join_one_row_per_key(
            texts_df,
            node_pivots_df.join(nodes_df.select("node", "size", "first.key"), "node"),
            profiles_df,
        )
    )

    exploded_df = node_texts_df.select(
        "*", posexplode("pivots").alias("place", "pivot")
    )
    members_df = exploded_df.select(
        "pivot",
        "node",
        "size",
        "text",
        F.slice("pivots", 1, col("place")).alias("earlier"),
    )
    block_counts_df = members_df.groupBy("pivot").agg(
        _block_count(weight, block_bytes).alias("blocks")
    )
    return lookup_join(
        members_df, materialize(block_counts_df.filter(col("blocks") > 1)), ["pivot"]
    ).fillna(1, "blocks")


def _assign_blocks(members_df: DataFrame) -> DataFrame:
    hashed_block = array(pmod(xxhash64("node"), "blocks"))
    all_blocks = sequence(lit(0), col("blocks") - 1)
    block = explode(
        when(col("node") == col("pivot"), all_blocks).otherwise(hashed_block)
    )
    # A pivot that must connect several blocks is verified against all their members, even if they share an earlier group.
    is_multi_block_pivot = (col("node") == col("pivot")) & (col("blocks") > 1)
    skip_keys = (
        when(is_multi_block_pivot, array()).otherwise(col("earlier")).alias("elsewhere")
    )
    return members_df.select(
        "pivot", block.alias("task"), col("node").alias("root"), "text", skip_keys
    )


def _find_unresolved_members(members_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Return the non-pivot members of multi-block groups that have any member ``outside`` the pivot's component."""
    components_df = members_df.filter(col("blocks") > 1).join(roots_df, "node", "left")
    components_df = materialize(
        components_df.withColumn("root", coalesce("root", "node"))
    )
    groups_df = components_df.groupBy("pivot").agg(
        F.max(when(col("node") == col("pivot"), col("root"))).alias("pivot_root"),
        (F.min("root") < F.max("root")).alias("divided"),
    )
    unresolved_df = lookup_join(
        components_df, materialize(groups_df), ["pivot"]
    ).filter("divided")
    is_outside = (col("root") != col("pivot_root")).alias("outside")
    non_pivot_df = unresolved_df.filter(col("node") != col("pivot"))
    return non_pivot_df.select(
        "pivot", "node", "size", "text", "earlier", "root", is_outside
    )


def _build_block_pairs(
    members_df: DataFrame, weight: Column, block_bytes: int
) -> DataFrame:
    """Pair each block of ``outside`` members with every block in its group. The outside blocks are numbered first."""
    is_outside = col("outside")
    block_counts_df = members_df.groupBy("pivot").agg(
        _block_count(weight * is_outside.cast("int"), block_bytes).alias("outer"),
        _block_count(weight * (~is_outside).cast("int"), block_bytes).alias("inner"),
    )
    outer_blocks = col("outer")
    inner_blocks = col("inner")
    node_hash = xxhash64("node")
    pairs_df = lookup_join(members_df, materialize(block_counts_df), ["pivot"]).filter(
        outer_blocks > 0
    )
    pairs_df = pairs_df.withColumn(
        "partner",
        explode(
            sequence(lit(0), outer_blocks + inner_blocks * is_outside.cast("int") - 1)
        ),
    )
    block = when(is_outside, pmod(node_hash, outer_blocks)).otherwise(
        outer_blocks + pmod(node_hash, inner_blocks)
    )
    # Compare within a block only when it is paired with itself. Block skip keys are negative to avoid colliding with pivots.
    skip_keys = when(block == col("partner"), col("earlier")).otherwise(
        array_append("earlier", -1 - block)
    )
    task = sort_array(array(block, "partner")).alias("task")
    return pairs_df.select("pivot", task, "root", "text", skip_keys.alias("elsewhere"))


def _block_count(weight: Column, block_bytes: int) -> Column:
    return ceil(F.sum(weight) / block_bytes)


def _verify_links(tasks: DataFrame, verifier: Callable) -> DataFrame:
    """Verify each task's texts and return a spanning forest of links between their ``root`` nodes.

    Two texts that share a skip key in ``elsewhere`` are instead verified in the group or block that it identifies.
    """

    def build_spanning_forest(task: pa.Table) -> pa.Table:
        roots = task["root"].to_numpy()
        skip_keys = task["elsewhere"].to_pylist()
        verify = verifier(task["text"].to_pylist())
        indices_by_key = _build_inverted_index(skip_keys)

        def find_neighbors(idx: int, candidates: np.ndarray) -> np.ndarray:
            needs_check = roots != roots[idx]
            already_linked = candidates[~needs_check[candidates]]
            for key in skip_keys[idx]:
                needs_check[indices_by_key[key]] = False
            to_verify = candidates[needs_check[candidates]]
            return (
                np.concatenate([already_linked, verify(idx, to_verify)])
                if len(to_verify)
                else already_linked
            )

        new_roots = roots[_label_components(len(task), find_neighbors)]
        return pa.table(
            {"node": roots[roots != new_roots], "root": new_roots[roots != new_roots]}
        )

    return materialize(
        tasks.groupBy("pivot", "task").applyInArrow(
            build_spanning_forest, "node bigint, root bigint"
        )
    )


def _build_inverted_index(skip_keys: Sequence[Sequence[int]]) -> dict[int, np.ndarray]:
    """Map each skip key to the indices of the texts that have it."""
    indices_by_key = defaultdict(list)
    for idx, text_keys in enumerate(skip_keys):
        for key in text_keys:
            indices_by_key[key].append(idx)
    return {key: np.array(indices) for key, indices in indices_by_key.items()}


def _label_components(
    num_texts: int, find_neighbors: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each text with the lowest index in its connected component. Only unvisited texts are tested as candidates."""
    labels = np.full(num_texts, -1)
    for root in range(num_texts):
        if labels[root] < 0:
            labels[root], stack = root, [root]
            while stack:
                neighbors = find_neighbors(stack.pop(), np.flatnonzero(labels < 0))
                labels[neighbors] = root
                stack += neighbors.tolist()
    return labels


def _get_group_representatives(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Return the ``first`` document of each digest's group, omitting single-document groups."""
    linked_df = roots_df.union(roots_df.select("root", "root").distinct())
    components_df = nodes_df.select(
        "node", "digest", "copies", col("first").alias("own")
    ).join(linked_df, "node", "left")
    components_df = components_df.filter(col("root").isNotNull() | (col("copies") > 1))
    components_df = components_df.withColumn("root", coalesce("root", "node"))
    return materialize(
        with_group_aggregates(
            components_df, ["root"], {"first": (F.min, "own")}
        ).select("digest", "copies", "first")
    )
