"""Check that MaxScore top-k search exactly matches brute-force scoring."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatbook.llm import search
from tests.llm.corpora import collect_multiset, make_documents_df


def brute_force_top_k(query_id, weights, rows, k) -> list[tuple[int, int]]:
    scored = [
        (-sum(w * x for w, x in zip(weights, vector, strict=False)), i)
        for i, vector in rows
        if i != query_id
    ]
    return [(vec_id, -negated_score) for negated_score, vec_id in sorted(scored)[:k]]


def run_top_k(spark, queries, rows, k, **size_options) -> Counter:
    queries_df = make_documents_df(
        spark, queries, "query_id bigint, vector array<bigint>"
    )
    return collect_multiset(
        search.top_k(
            queries_df,
            make_documents_df(spark, rows, "vec_id bigint, vector array<bigint>"),
            k,
            **size_options
        )
    )


@settings(deadline=None)
@given(
    st.integers(0, 600),
    st.integers(1, 12),
    st.sampled_from([(-1, 2), (0, 2), (-99, 99), (-9, 0)]),
    st.randoms(),
)
def test_shard_top_k_matches_brute_force(num_vectors, num_dims, value_range, seed_rng):
    rng = np.random.default_rng(seed_rng.getrandbits(32))
    ids = rng.permutation(num_vectors)
    vectors = rng.integers(*value_range, (num_vectors, num_dims))
    weights = rng.integers(-9, 10, num_dims)
    actual = search.Shard(ids, vectors).best(weights, 5, own_id=0)
    assert list(map(tuple, actual)) == brute_force_top_k(
        0, weights, zip(ids, vectors, strict=True), 5
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_components": 500, "block_components": 40}]
)
def test_merged_shards_give_the_exact_ranking(spark, sizes):
    rows = list(enumerate(np.random.default_rng(0).integers(-3, 4, (400, 8)).tolist()))
    rows += [
        rows[7],
        (0, [3] * 8),
        (400, [0] * 8),
        (425, [9, 9]),
        (450, []),
        (525, [2**40] * 8),
    ]
    invalid_rows = [(475, None), (500, [1, None]), (None, [9] * 8)]
    queries = [row for row in rows if row[0] % 25 == 0]
    expected = Counter(
        (query_id, rank, *hit)
        for query_id, weights in queries
        for rank, hit in enumerate(brute_force_top_k(query_id, weights, rows, 5), 1)
    )
    assert (
        run_top_k(
            spark,
            [*queries, queries[1], *invalid_rows],
            rows + invalid_rows,
            5,
            **sizes
        )
        == expected
    )


def test_handles_fewer_than_k_rows(spark):
    rows = [(0, [2]), (1, [-3])]
    assert run_top_k(spark, rows[:1], rows, 5) == {(0, 1, 1, -6): 1}
    assert run_top_k(spark, rows, [], 5) == run_top_k(spark, [], rows, 5) == {}


def test_large_magnitude_vectors_are_ranked_without_score_overflow(spark):
    rows = [
        (0, [2**62, 2**62]),
        (1, [2**62, 1 - 2**62]),
        (2, [3, 0]),
        (3, [-3, 0]),
        (4, [1, -1]),
        (5, [9, 0]),
    ]
    ranking = [(2, 2**63 - 1), (5, 2**63 - 1), (1, 2**62), (4, 0), (3, 1 - 2**63)]
    assert run_top_k(spark, rows[:1], rows, 5) == {
        (0, rank, *hit): 1 for rank, hit in enumerate(ranking, 1)
    }


def test_quantisation_clamps_to_int64_range(spark):
    embeddings_df = make_documents_df(
        spark, [([1e30, -1e30],)], "embedding array<float>"
    )
    assert embeddings_df.select(search.quantise_vector("embedding", 256)).first()[
        0
    ] == [2**63 - 1, -(2**63)]


def test_quantisation_rounds_down_and_maps_non_finite_values_to_null(spark):
    embeddings_df = make_documents_df(
        spark,
        [([0.999, -0.001, float("nan"), float("-inf"), None],)],
        "embedding array<float>",
    )
    assert embeddings_df.select(search.quantise_vector("embedding", 256)).first()[
        0
    ] == [255, -1, None, None, None]
