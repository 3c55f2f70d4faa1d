"""Tests for the number of candidate pairs passed to the similarity verifier."""

from itertools import combinations

import numpy as np

from beatbook.llm.linking import (
    BYTES_PER_TEXT,
    TextProfile,
    SimilaritySpec,
    find_similarity_groups,
)
from tests.llm.corpora import make_documents_df


def count_verified_pairs(spark, buckets: list[list[int]], texts_per_block: int) -> int:
    """Count the candidate pairs verified for texts with the given ``buckets`` when no pair matches."""
    pair_count = spark.sparkContext.accumulator(0)

    def build_profiles(texts):
        return [TextProfile(1, text, np.array(buckets[int(text)])) for text in texts]

    def count_and_reject(query, candidates):
        pair_count.add(len(candidates))
        return candidates[:0]

    docs_df = make_documents_df(
        spark, [(doc_id, str(doc_id)) for doc_id in range(len(buckets))]
    )
    find_similarity_groups(
        docs_df,
        SimilaritySpec(build_profiles, lambda texts: count_and_reject),
        texts_per_block * (BYTES_PER_TEXT + 2),
    )
    return pair_count.value


def test_pair_in_multiple_candidate_groups_is_verified_once(spark):
    # Texts 0 and 1 share two buckets, whose leaders are texts 2 and 3 because those have collisions in many other buckets.
    buckets = [
        [0, 1],
        [0, 1],
        [0, *range(10, 15)],
        [1, *range(20, 25)],
        [*range(10, 15)],
        [*range(20, 25)],
    ]
    pairs = {*combinations([0, 1, 2, 4], 2), *combinations([0, 1, 3, 5], 2)}
    assert count_verified_pairs(spark, buckets, texts_per_block=10) == len(pairs) == 11


def test_intra_block_pairs_are_not_reverified_for_each_block_pair(spark):
    num_texts, texts_per_block = 100, 10
    num_pairs = num_texts * (num_texts - 1) // 2
    assert (
        num_pairs
        <= count_verified_pairs(spark, [[0]] * num_texts, texts_per_block)
        <= num_pairs + num_texts * texts_per_block
    )
