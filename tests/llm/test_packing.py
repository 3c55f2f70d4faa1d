"""Tests that sequence packing follows the sum-of-squares heuristic, preserves all rows and wastes little capacity."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatbook.llm.packing import pack_pieces, place, assemble_sequences
from tests.llm.corpora import collect_multiset, make_documents_df

SCHEMA = "doc_id bigint, piece int, length bigint"


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_placement_minimizes_sum_of_squares(lengths):
    gaps = []

    def compute_placement_cost(candidate: int, length: int) -> int:
        new_gaps = [
            gap - length * (index == candidate) for index, gap in enumerate(gaps)
        ]
        return sum(count**2 for gap, count in Counter(new_gaps).items() if gap)

    for length, sequence, offset in zip(lengths, *place(lengths, 12), strict=True):
        options = [
            (compute_placement_cost(index, length), gap)
            for index, gap in enumerate(gaps)
            if gap >= length
        ]
        if options:
            assert (compute_placement_cost(sequence, length), gaps[sequence]) == min(
                options
            )
        else:
            assert sequence == len(gaps)
            gaps.append(12)
        assert offset == 12 - gaps[sequence]
        gaps[sequence] -= length


@pytest.mark.parametrize("pieces_per_group", [500, 100_000])
def test_packing_is_contiguous_and_near_optimal(spark, pieces_per_group):
    rng = random.Random(0)
    rows = [
        (doc_id, 0, min(256, 1 + int(rng.lognormvariate(4, 1))))
        for doc_id in range(2000)
    ]
    rows += [(None, 0, 9), (5, None, 1), *[rows[0]] * 1000]
    pieces_df = make_documents_df(spark, rows, SCHEMA)
    packed_df = pack_pieces(pieces_df, 256, pieces_per_group)
    assert collect_multiset(
        packed_df.drop("sequence_id", "offset")
    ) == collect_multiset(pieces_df.drop("offset"))

    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 256
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / 256
    assert collect_multiset(
        pack_pieces(pieces_df.repartition(5), 256, pieces_per_group)
    ) == collect_multiset(packed_df)


def test_invalid_length_pieces_are_kept_with_null_offset(spark):
    packed_df = pack_pieces(
        make_documents_df(
            spark, [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)], SCHEMA
        ),
        8,
    )
    assert set(collect_multiset(packed_df.select("doc_id", "offset"))) == {
        (1, None),
        (2, None),
        (3, None),
        (4, 0),
    }
    assert pack_pieces(make_documents_df(spark, [], SCHEMA), 8).isEmpty()


def test_sequences_concatenate_piece_token_ids(spark):
    rows = [
        (doc_id, 0, length, bytes([doc_id, 0, 0, 0]) * length)
        for doc_id, length in enumerate([1, 4, 3])
    ]
    sequences = (
        assemble_sequences(
            pack_pieces(make_documents_df(spark, rows, f"{SCHEMA}, ids binary"), 4)
        )
        .drop("sequence_id")
        .collect()
    )
    assert sorted(map(tuple, sequences)) == [
        (rows[1][3], 4, [1], [0]),
        (rows[2][3] + rows[0][3], 4, [2, 0], [0, 3]),
    ]
