"""Exact top-k inner-product search using MaxScore.

See Turtle and Flood, "Query Evaluation: Strategies and Optimizations" (1995). Each dimension is a term.
For each term, a shard stores a posting list and its minimum and maximum values, which bound the term's
contribution to a score. Terms whose combined upper bounds are below the current k-th best score are
non-essential: only the essential posting lists are traversed, and the others are probed for the
candidates that have not been pruned. The per-shard top-k results are then merged.
"""

from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from beatbook.core.ranking import top_n_per_group
from beatbook.llm.documents import materialize, materialize_with_row_ids

SHARD_COMPONENTS = 1 << 20
BLOCK_COMPONENTS = 1 << 21
INITIAL_ROWS = 256
# Inner products cannot overflow 64 bits if both squared norms are below this limit.
MAX_SQUARED_LENGTH = 2.0**62
MAX_SCORE = 2**63 - 1


def quantise_vector(vector: str | Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``; null and non-finite components become null."""

    def quantise_component(component: Column) -> Column:
        return when(
            F.abs(component) < float("inf"), floor(component.cast("double") * scale)
        )

    return transform(vector, quantise_component)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_components: int = SHARD_COMPONENTS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``query_id`` and ``vectors`` has ``vec_id``; both have an integer array ``vector``,
    and other columns are ignored. A query never matches a vector with the same id. Ties go to the
    smaller ``vec_id``. Each pair of query block and vector shard is processed in one task;
    ``block_components`` and ``shard_components`` set their sizes, and neither side is broadcast.

    Rows with a null id, vector or component are skipped. Shorter vectors are zero-padded, and scores
    are clamped to ``[-MAX_SCORE, MAX_SCORE]``. Duplicate candidates are ranked individually.
    Identical queries are deduplicated, and distinct queries that share an id are evaluated separately.
    """
    candidates = materialize_with_row_ids(_filter_valid_vectors(vectors, "vec_id"))
    distinct_queries = materialize(
        _filter_valid_vectors(queries, "query_id")
        .distinct()
        .withColumn("query", xxhash64("query_id", "vector"))
    )
    num_shards = _compute_partition_count(candidates, shard_components)
    num_blocks = _compute_partition_count(distinct_queries, block_components)

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1).cast("bigint")))

    candidates = candidates.withColumns(
        {"shard": pmod(xxhash64("row"), num_shards), "block": explode_range(num_blocks)}
    )
    distinct_queries = distinct_queries.withColumns(
        {"shard": explode_range(num_shards), "block": pmod("query", num_blocks)}
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        num_dims = max(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 0
            for table in (block, shard)
        )
        index = Shard(
            shard["vec_id"].to_numpy(), _pad_vectors(shard["vector"], num_dims)
        )
        block_queries = zip(
            _pad_vectors(block["vector"], num_dims),
            block["query_id"].to_pylist(),
            strict=True,
        )
        hits_per_query = [
            index.best(weights, k, own_id) for weights, own_id in block_queries
        ]
        query_indices = np.repeat(
            np.arange(len(hits_per_query)), [len(hits) for hits in hits_per_query]
        )
        ids, scores = np.concatenate([np.empty((0, 2), np.int64), *hits_per_query]).T
        query_keys = block.select(["query_id", "query"]).take(query_indices)
        return query_keys.append_column("vec_id", [ids]).append_column(
            "score", [scores]
        )

    cogrouped = distinct_queries.groupBy("shard", "block").cogroup(
        candidates.groupBy("shard", "block")
    )
    hits = cogrouped.applyInArrow(
        search_shard, "query_id bigint, query bigint, vec_id bigint, score bigint"
    )
    top_hits = top_n_per_group(
        hits, ["query_id", "query"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


class Shard:
    """Inverted index for one shard. Embeddings are dense, so each posting list has a value for every row.

    Vectors whose scores could overflow are excluded from the bounds and scored with arbitrary-precision integers.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.postings = np.ascontiguousarray(vectors.T)
        self.huge = _may_overflow(vectors)
        safe_vectors = vectors[~self.huge]
        self.highest = safe_vectors.max(axis=0, initial=0)
        self.lowest = safe_vectors.min(axis=0, initial=0)

    def best(self, weights: np.ndarray, k: int, own_id: int) -> np.ndarray:
        """Return the top ``k`` matches as a matrix of (id, score) rows, excluding those with ``own_id``."""
        is_candidate = self.ids != own_id
        may_overflow = self.huge | _may_overflow(weights)
        rows, scores = self.competitive(
            weights, k, np.flatnonzero(is_candidate & ~may_overflow)
        )
        if len(overflow_rows := np.flatnonzero(is_candidate & may_overflow)):
            exact_scores = weights.astype(object) @ self.postings[
                :, overflow_rows
            ].astype(object)
            rows = np.append(rows, overflow_rows)
            scores = np.append(
                scores, exact_scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)
            )
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return np.column_stack([self.ids[rows[order]], scores[order]])

    def competitive(
        self, weights: np.ndarray, k: int, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune ``rows`` by their score upper bounds and return the rest, including ties, with their full scores."""
        if len(rows) <= k:
            return rows, weights @ self.postings[:, rows]
        threshold = self._kth_score(weights, rows[: max(INITIAL_ROWS, k)], k)
        upper_bounds = np.maximum(weights * self.highest, weights * self.lowest)
        terms = np.flatnonzero(weights)
        terms = terms[np.argsort(upper_bounds[terms])]
        cumulative_bounds = [0, *accumulate(upper_bounds[terms].tolist())]
        num_non_essential = max(bisect_left(cumulative_bounds, threshold) - 1, 0)

        essential_terms = terms[num_non_essential:]
        scores = np.einsum(
            "t,tr->r", weights[essential_terms], self.postings[essential_terms]
        )[rows]
        threshold = max(
            threshold,
            self._kth_score(weights, rows[np.argpartition(scores, -k)[-k:]], k),
        )
        for term_index in reversed(range(num_non_essential)):
            candidate_indices = np.flatnonzero(
                scores >= threshold - cumulative_bounds[term_index + 1]
            )
            rows = rows[candidate_indices]
            term = terms[term_index]
            scores = (
                scores[candidate_indices] + weights[term] * self.postings[term][rows]
            )
        return rows[scores >= threshold], scores[scores >= threshold]

    def _kth_score(self, weights: np.ndarray, rows: np.ndarray, k: int) -> int:
        return int(np.partition(weights @ self.postings[:, rows], -k)[-k])


def _may_overflow(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=-1) >= MAX_SQUARED_LENGTH


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("bigint"), col("vector").cast("array<bigint>")
    )
    return vectors.filter(col(id_column).isNotNull() & forall("vector", isnotnull))


def _compute_partition_count(df: DataFrame, components_per_partition: int) -> int:
    num_rows, num_dims = df.agg(F.count("*"), F.max(size("vector"))).first()
    return max(1, -(-num_rows * (num_dims or 1) // components_per_partition))


def _pad_vectors(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
