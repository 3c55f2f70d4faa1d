"""Check suffix arrays against a naive sort and deduplicated bytes against brute-force window counts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from beatbook.llm import repeats
from beatbook.llm.suffixes import compute_lcp_array, build_suffix_array
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    remove_spans,
    generate_text,
    find_repeated_spans,
    with_edge_case_rows,
    replace_words,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 97, 98, 255]), max_size=80).map(
    bytes
)


def actual_and_expected(spark, rows, min_length, **options) -> tuple[Counter, Counter]:
    result = repeats.compute_deduplicated_bytes(
        make_documents_df(spark, rows), min_length, **options
    ).collect()
    texts = [(text or "").encode() for _, text in rows]
    docs_with_spans = zip(
        rows, texts, find_repeated_spans(texts, min_length), strict=True
    )
    return (
        Counter(
            (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
            for row in result
        ),
        Counter(
            (doc_id, len(text), tuple(spans), remove_spans(text, spans))
            for (doc_id, _), text, spans in docs_with_spans
        ),
    )


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 12), st.integers(1, 3))
def test_two_stage_suffix_sort_matches_naive_sort(text, depth, stride):
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(0, len(text) - depth + 1, stride)
    suffix_array = build_suffix_array(data, starts, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(starts)
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip(prefixes, prefixes[1:], strict=False)
    ]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@settings(deadline=None)
@example(b"xyabababab12", 4)
@example(b"aaaaaaa", 4)
@given(SMALL_ALPHABET_BYTES, st.integers(0, 5))
def test_segments_cover_every_window_and_equal_windows_share_an_anchor(text, slack):
    anchor_by_window = {}
    starts = []
    anchor_counts = Counter()
    for segment_start, num_windows, anchor in zip(
        *repeats.segment_by_anchor(text, 6, slack), strict=True
    ):
        assert 1 <= num_windows <= slack + 1
        anchor_counts[anchor] += 1
        for start in range(segment_start, segment_start + num_windows):
            starts.append(start)
            assert (
                anchor_by_window.setdefault(text[start : start + 6], anchor) == anchor
            )
    assert starts == list(range(len(text) - 5))
    window_counts = Counter(text[start : start + 6] for start in starts)
    assert all(
        anchor_counts[anchor_by_window[window]] > 1
        for window in window_counts
        if window_counts[window] > 1
    )


def test_removed_bytes_match_brute_force(spark):
    passage = generate_text(60, "passage")
    essay = generate_text(500, "essay")
    at_threshold, below_threshold = (
        "".join(map(str, range(start, start + 50))) for start in (1000, 2000)
    )
    texts = [
        f"{generate_text(seed, seed)} {passage} {generate_text(9 - seed, -seed)}"
        for seed in range(10)
    ]
    texts += [
        essay,
        replace_words(essay, 8, "edit"),
        f"{generate_text(50, 'own')} twice " * 2,
        generate_text(100, "clean"),
    ]
    texts += [
        f"{delimiter}{digits}{delimiter}"
        for delimiter in "<>"
        for digits in (at_threshold, below_threshold[:-1])
    ]
    texts.append(
        f"{generate_text(5200, 'long')} {essay} {generate_text(9000, 'longer')}"
    )
    texts += [
        f"{generate_text(9, (count, 0))} {f'{count}th. ' * count}{generate_text(9, (count, 1))}"
        for count in range(30, 70)
    ]
    actual, expected = actual_and_expected(spark, with_edge_case_rows(texts), 200)
    assert actual == expected


def test_skewed_anchors_are_sharded_without_losing_matches(spark):
    passage = generate_text(12, "common")
    rows = [
        (seed, f"{generate_text(3, seed % 70)} {passage} {generate_text(3, -seed)}")
        for seed in range(120)
    ]
    actual, expected = actual_and_expected(spark, rows, 30, segments_per_shard=20)
    assert actual == expected


def test_binary_alphabet_texts_match_brute_force(spark):
    """A two-letter alphabet produces many short periods and overlapping repeats."""
    rng = random.Random(0)
    chunks = [
        "".join(rng.choices("ab", k=rng.randint(1, 9))) * rng.randint(1, 5)
        for _ in range(1500)
    ]
    rows = [
        (start, "".join(chunks[start : start + 10]))
        for start in range(0, len(chunks), 10)
    ]
    actual, expected = actual_and_expected(spark, rows, 24, segments_per_shard=40)
    assert actual == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    actual, expected = actual_and_expected(spark, rows, 200)
    assert actual == expected


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    # The two accented letters share their first UTF-8 byte, so the repeated span ends mid-character.
    shared_text = "0123456789" * 2
    texts = {
        1: f"a{shared_text}éb",
        2: f"c{shared_text}èd",
        3: f" {shared_text}",
        4: "clean",
        5: None,
        6: "",
    }
    docs_df = make_documents_df(
        spark,
        [(*row, -1) for row in texts.items()],
        "doc_id bigint, text string, n_chars bigint",
    )
    cleaned_df = repeats.remove_repeats(docs_df, min_length=20)
    assert cleaned_df.dtypes == docs_df.dtypes
    unchanged_rows = {(4, "clean", -1), (5, None, -1), (6, "", -1)}
    assert {row[:3] for row in collect_multiset(cleaned_df)} == {
        (1, "ab", 2),
        (2, "cd", 2),
        *unchanged_rows,
    }
