"""Tests for random-walk fingerprints and edit-distance grouping against naive reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from beatbook.llm import fingerprints
from beatbook.llm.diagonals import batch_within_edit_distance
from beatbook.llm.fingerprints import (
    PERIOD,
    NUM_SAMPLES,
    RandomWalks,
    fingerprint_similarity,
    text_to_symbols,
    is_within_edit_distance,
)
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    generate_text,
    component_min_ids,
    with_edge_case_rows,
    replace_words,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(text: str, edits: int, seed: int) -> str:
    # Generate synthetic typos: random deletions, substitutions and insertions.
    rng = random.Random(seed)
    for _ in range(edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", f"#{text[pos]}"]) + text[pos + 1 :]
    return text


def test_fingerprints_match_naive_random_walk():
    walks = RandomWalks(seed=0)
    texts = [
        text.encode()
        for text in (
            "a",
            generate_text(300, 1),
            "漢字\U0001f600" * 43,
            generate_text(21, 2),
        )
    ]
    for text, actual in zip(texts, walks.fingerprints(texts), strict=True):
        symbols, expected = text_to_symbols(text), []
        for walk, samples in enumerate(walks.steps):
            emitted, pos = [], 0
            while pos < len(symbols):
                emitted.append(symbols[pos])
                pos += walks.coins[symbols[pos], walk, (len(emitted) - 1) % PERIOD]
            expected += [
                emitted[steps[steps < len(emitted)].max()] for steps in samples
            ]
        assert actual.tolist() == expected


def test_similarity_decreases_with_edit_count():
    walks = RandomWalks(seed=0)
    texts = [generate_text(400, seed) for seed in range(20)]
    signatures = [
        walks.fingerprints([add_typos(text, edits, 0).encode() for text in texts])
        for edits in (0, 1, 10, 100)
    ]
    similarity_1, similarity_10, similarity_100 = (
        (signatures[0] == edited).mean() for edited in signatures[1:]
    )
    assert similarity_1 > 0.9 and similarity_1 > similarity_10 > similarity_100 > 0
    assert (signatures[0] == np.roll(signatures[0], 1, axis=0)).mean() < 0.1


def test_fingerprint_weights_start_and_end_of_long_text_equally():
    prefix, suffix, other_suffix = (generate_text(15_000, seed) for seed in range(3))
    original, changed = RandomWalks(seed=0).fingerprints(
        [(prefix + suffix).encode(), (prefix + other_suffix).encode()]
    )
    assert 0.4 < (original == changed).mean() < 0.65


def test_fingerprint_column_matches_local_computation(spark):
    rows = with_edge_case_rows([generate_text(50, seed) for seed in range(3)])
    fingerprints_col = fingerprints.fingerprints("text", lit(rows[0][1]))
    result = (
        make_documents_df(spark, rows)
        .select(
            "text",
            fingerprints_col[0],
            fingerprint_similarity(fingerprints_col[0], fingerprints_col[1]),
        )
        .collect()
    )
    first_fingerprint = RandomWalks(0).fingerprints([rows[0][1].encode()])
    assert len(result) == len(rows)
    for text, actual, similarity in result:
        expected = (
            RandomWalks(0).fingerprints([text.encode()])
            if text
            else np.zeros(NUM_SAMPLES, np.uint8)
        )
        assert (actual, similarity) == (
            expected.tobytes(),
            (expected == first_fingerprint).mean(),
        )


@settings(deadline=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 8))
def test_bounded_edit_distance(left, right, limit):
    assert is_within_edit_distance(left, right, limit) == (
        edit_distance(left, right) <= limit
    )


@pytest.mark.parametrize("edits, cut", [(1, 0), (25, 0), (25, 40), (200, 0), (10, 150)])
def test_bounded_edit_distance_across_multiple_chunks(edits, cut):
    original = generate_text(90, edits)
    edited = add_typos(original, edits, cut)[cut:] + generate_text(cut // 10, "end")
    distance = edit_distance(original, edited)
    for pair in ((original, edited), (edited, original)):
        assert is_within_edit_distance(*pair, distance) and not is_within_edit_distance(
            *pair, distance - 1
        )


@settings(deadline=None)
@given(
    st.text("abé", max_size=12),
    st.lists(st.tuples(st.text("abé", max_size=12), st.integers(0, 14))),
)
def test_batch_bounded_edit_distance(text, cases):
    actual = batch_within_edit_distance(
        text,
        [candidate for candidate, _ in cases],
        np.array([limit for _, limit in cases], int),
    )
    assert actual.tolist() == [
        edit_distance(text, candidate) <= limit for candidate, limit in cases
    ]


@pytest.mark.parametrize(
    "one", [generate_text(70, 0), "ab\U0001f600" * 140], ids=["prose", "periodic"]
)
def test_batch_edit_distance_across_multiple_windows_and_passes(one):
    candidates = [
        add_typos(one, edits, cut)[cut:]
        for edits, cut in [(1, 0), (25, 0), (25, 40), (200, 0), (3, 150)]
    ]
    distances = np.array(
        [edit_distance(one, candidate) for candidate in candidates] * 30
    )
    assert batch_within_edit_distance(one, candidates * 30, distances).all()
    assert not batch_within_edit_distance(one, candidates * 30, distances - 1).any()


def test_groups_texts_of_any_length_within_five_percent_edit_distance(spark):
    originals = [
        generate_text(length, length)[:length]
        for length in (20, 60, 200, 1400, 5000, 20_000, 100_000)
    ]
    pairs = [(text, add_typos(text, len(text) // 20, 0)) for text in originals]
    pairs.append(
        (generate_text(300, "words"), replace_words(generate_text(300, "words"), 8, 0))
    )
    groups_df = fingerprints.group_by_edit_distance(
        make_documents_df(
            spark, list(enumerate(text for pair in pairs for text in pair))
        )
    )
    assert {row.doc_id: row.group_id for row in groups_df.collect()} == {
        n: n - n % 2 for n in range(2 * len(pairs))
    }


def test_does_not_group_texts_one_edit_over_threshold(spark):
    # Synthetic near-duplicates: copies with an overwritten prefix or suffix.
    text = generate_text(400, 0)[:2000]
    rows = [(0, text), (1, "#" * 100 + text[100:]), (2, text[:-101] + "#" * 101)]
    assert collect_multiset(
        fingerprints.group_by_edit_distance(make_documents_df(spark, rows))
    ) == Counter([(0, 2000, 0), (1, 2000, 0), (2, 2000, 2)])


def test_groups_match_all_pairs_comparison(spark):
    originals = [generate_text(200, seed) for seed in range(8)]
    rows = with_edge_case_rows(
        [
            add_typos(text, edits, edits)
            for text in originals
            for edits in (0, 1, 3, 6, 30, 55, 90)
        ]
    )

    def is_match(left: str, right: str) -> bool:
        return bool(left and right) and is_within_edit_distance(
            left, right, max(len(left), len(right)) // 20
        )

    ids = [doc_id for doc_id, _ in rows]
    texts = [text or "" for _, text in rows]
    expected = zip(
        ids, map(len, texts), component_min_ids(ids, texts, is_match), strict=True
    )
    assert collect_multiset(
        fingerprints.group_by_edit_distance(make_documents_df(spark, rows))
    ) == Counter(expected)


def test_finds_all_matches_among_many_texts_near_threshold(spark):
    original = generate_text(100, "form")
    variants = [replace_words(original, 3 + seed % 5, seed) for seed in range(40)]
    texts = variants + [replace_words(text, 3, "twin") for text in variants[::3]]
    ids = list(range(len(texts)))
    group_ids = component_min_ids(
        ids,
        texts,
        lambda left, right: is_within_edit_distance(
            left, right, max(len(left), len(right)) // 20
        ),
    )
    groups_df = fingerprints.group_by_edit_distance(
        make_documents_df(spark, list(enumerate(texts))), block_bytes=40_000
    )
    assert 1 < len(set(group_ids)) < len(texts) and collect_multiset(
        groups_df
    ) == Counter(zip(ids, map(len, texts), group_ids, strict=True))


def test_empty_table(spark):
    assert (
        make_documents_df(spark, []).select(fingerprints.fingerprints("text")).isEmpty()
    )
    assert fingerprints.group_by_edit_distance(make_documents_df(spark, [])).isEmpty()
