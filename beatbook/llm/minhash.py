"""Near-duplicate detection with circulant MinHash.

Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022). Two permutations
produce the whole signature: the first shuffles the shingles, and coordinate k is their minimum under
the second, circularly shifted by k. A shingle's values for all coordinates are thus one contiguous
slice of a lookup table. LSH banding generates candidates, and every link is then verified with the
exact Jaccard similarity of the full sets; see :mod:`beatbook.llm.linking`.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from beatbook.core.joins import lookup_join
from beatbook.llm.arrays import list_array, generate_hash_multipliers, slice_by_bytes
from beatbook.llm.documents import join_one_row_per_key, materialize, to_keyed_documents
from beatbook.llm.linking import (
    BLOCK_BYTES,
    TextProfile,
    SimilaritySpec,
    find_similarity_groups,
)

UNIVERSE_BITS = 20
SHINGLES_PER_STEP = 512
COLUMNS_PER_STEP = 1024


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for linking texts whose ``shingle_words``-word shingles have a Jaccard similarity >= ``threshold``.

    The number of bands, each with ``band_rows`` coordinates, is chosen so that a pair exactly at the
    threshold shares no band with probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    band_rows: int = 5
    miss_rate: float = 1e-6
    seed: int = 0

    @property
    def bands(self) -> int:
        collision_prob = self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    def is_link(self, intersection_size, size, other_size):
        """Return whether the Jaccard similarity given by these sizes meets the threshold, using exact arithmetic."""
        threshold = Fraction(str(self.threshold))
        return (
            intersection_size * threshold.denominator
            >= (size + other_size - intersection_size) * threshold.numerator
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Texts are split on ASCII whitespace, with only A to Z lowercased. A text with fewer words than a
    shingle has one shingle; a null or blank text has none and is never linked.
    ``component_id`` is the smallest id in the connected component, or null if all ids are null, and
    rows with that id are kept. Duplicate rows each produce an output row, rows that share only an id
    are compared by their own texts, and other columns are ignored.
    """
    groups_df = find_similarity_groups(
        docs, _build_similarity_spec(settings), block_bytes
    )
    return groups_df.select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, per group from :func:`find_near_duplicate_groups`."""
    groups_df = find_similarity_groups(docs, _build_similarity_spec(settings))
    representatives_df = (
        groups_df.filter(col("key") == col("first")).select("key").distinct()
    )
    return join_one_row_per_key(
        to_keyed_documents(docs), representatives_df, groups_df
    ).select("doc.*")


def shingle_sets(
    texts: Sequence[bytes], words_per_shingle: int
) -> Iterator[np.ndarray]:
    """Yield the distinct shingles of each text as sorted 64-bit hashes."""
    multipliers = generate_hash_multipliers(words_per_shingle, seed=1)
    for text in texts:
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if len(word_hashes):
            hashes = np.sort(np.correlate(word_hashes, multipliers[: len(word_hashes)]))
            yield hashes[np.append(True, hashes[1:] != hashes[:-1])]
        else:
            yield word_hashes


class CirculantMinHash:
    """Compute MinHash signatures of ``length`` coordinates from two permutations."""

    def __init__(self, length: int, seed: int):
        rng = np.random.default_rng(seed)
        self.scatter, self.circle = (
            rng.permutation(1 << UNIVERSE_BITS).astype(np.uint32) for _ in range(2)
        )
        self.shifts = sliding_window_view(
            np.concatenate([self.circle, self.circle[: length - 1]]), length
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        indices = self.scatter[shingles >> (64 - UNIVERSE_BITS)]
        min_hashes = self.shifts[indices[:SHINGLES_PER_STEP]].min(axis=0)
        for start in range(SHINGLES_PER_STEP, len(indices), SHINGLES_PER_STEP):
            np.minimum(
                min_hashes,
                self.shifts[indices[start : start + SHINGLES_PER_STEP]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes


def compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes of ``sets``. Only off-diagonal entries are meaningful.

    Elements that occur in exactly the same sets are merged into one weighted column before the matrix product.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    _, element_ids, element_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    membership_hashes = np.zeros(len(element_counts), np.uint64)
    np.add.at(
        membership_hashes,
        element_ids,
        generate_hash_multipliers(len(sets), seed=2)[set_ids],
    )
    shared_ids = np.flatnonzero(element_counts > 1)
    _, representatives, weights = np.unique(
        membership_hashes[shared_ids], return_index=True, return_counts=True
    )
    column_by_element = np.full(len(element_counts), -1)
    column_by_element[shared_ids[representatives]] = np.arange(len(representatives))
    columns = column_by_element[element_ids]

    intersection_sizes = np.zeros((len(sets), len(sets)))
    for start in range(0, len(weights), COLUMNS_PER_STEP):
        chunk_weights = weights[start : start + COLUMNS_PER_STEP]
        in_chunk = (columns >= start) & (columns < start + len(chunk_weights))
        incidence = np.zeros((len(sets), len(chunk_weights)))
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (incidence * chunk_weights) @ incidence.T
    return intersection_sizes


def _build_similarity_spec(settings: MinHashSettings) -> SimilaritySpec:
    def compute_profiles(texts: Sequence[bytes]) -> Iterator[TextProfile]:
        minhash = CirculantMinHash(settings.bands * settings.band_rows, settings.seed)
        multipliers = generate_hash_multipliers(
            settings.bands * settings.band_rows, seed=3
        )
        for shingles in shingle_sets(texts, settings.shingle_words):
            if len(shingles):
                buckets = (
                    ((minhash.signature(shingles) + 1) * multipliers)
                    .reshape(-1, settings.band_rows)
                    .sum(axis=1)
                )
                yield TextProfile(
                    len(shingles), xxhash.xxh3_128_digest(shingles), buckets
                )
            else:
                yield TextProfile(0, None, shingles)

    def build_verifier(
        texts: Sequence[bytes],
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        sets = list(shingle_sets(texts, settings.shingle_words))
        intersection_sizes = compute_intersection_sizes(sets)
        sizes = np.array([len(shingles) for shingles in sets])
        return lambda idx, candidates: candidates[
            settings.is_link(
                intersection_sizes[idx, candidates], sizes[idx], sizes[candidates]
            )
        ]

    return SimilaritySpec(
        compute_profiles,
        build_verifier,
        lambda members_df: _prune_candidates(members_df, settings),
    )


def _prune_candidates(members_df: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Drop members that cannot meet the threshold even counting every shingle they share with their candidate group.

    When thousands of documents collide only because they quote the same passage, this removes almost all of them.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], BLOCK_BYTES):
                sets = list(
                    shingle_sets(
                        batch["text"][chunk].to_pylist(), settings.shingle_words
                    )
                )
                yield batch[chunk].drop_columns("text").append_column(
                    "shingles", list_array(sets, np.int64)
                )

    schema = "pivot bigint, node bigint, shingles array<bigint>"
    sets_df = members_df.select("pivot", "node", "text").mapInArrow(
        extract_shingles, schema
    )
    shingles_df = sets_df.select("pivot", "node", explode("shingles").alias("shingle"))
    shingle_counts_df = shingles_df.groupBy("pivot", "shingle").agg(
        count("*").alias("holders"), F.min("node").alias("node")
    )
    unshared_df = (
        shingle_counts_df.filter(col("holders") == 1)
        .groupBy("pivot", "node")
        .agg(count("*").alias("unshared"))
    )

    bounds_df = (
        members_df.select("pivot", "node", "size")
        .join(unshared_df, ["pivot", "node"], "left")
        .fillna(0, "unshared")
    )
    size = col("size")
    shared_count = col("size") - col("unshared")
    candidates_df = materialize(
        bounds_df.filter(settings.is_link(shared_count, size, shared_count))
    )
    candidates_df = lookup_join(
        candidates_df,
        materialize(
            candidates_df.groupBy("pivot").agg(F.min("size").alias("smallest"))
        ),
        ["pivot"],
    )
    return members_df.join(
        candidates_df.filter(settings.is_link(shared_count, size, col("smallest"))),
        ["pivot", "node"],
        "semi",
    )
