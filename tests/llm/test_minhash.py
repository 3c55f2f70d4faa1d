"""Tests for MinHash near-duplicate grouping against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest

from beatbook.llm import linking, minhash
from tests.llm.corpora import (
    are_near,
    collect_multiset,
    make_documents_df,
    generate_text,
    shingles,
    component_min_ids,
    with_edge_case_rows,
    replace_words,
)


def expected_groups(rows) -> Counter:
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text) for _, text in rows]
    assignments = zip(
        ids,
        map(len, shingle_sets),
        component_min_ids(ids, shingle_sets, are_near),
        strict=True,
    )
    return Counter(
        (doc_id, size, canonical_id, doc_id == canonical_id)
        for doc_id, size, canonical_id in assignments
    )


@pytest.fixture(scope="module")
def rows():
    original = generate_text(120, "original")
    story_words = generate_text(400, "story").split()
    texts = [replace_words(original, seed % 6, seed) for seed in range(24)]
    sliding_windows = [
        " ".join(story_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    # The first pair has a Jaccard similarity of exactly 0.75; the second pair is just below that.
    lengths = [("a", 44), ("a", 34), ("b", 44), ("b", 33)]
    borderline = [
        " ".join(generate_text(44, seed).split()[:num_words])
        for seed, num_words in lengths
    ]
    return with_edge_case_rows(
        [
            *texts,
            original.upper().replace(" ", "\n\t"),
            *sliding_windows,
            *borderline,
            "ONE",
            generate_text(30_000, 1),
        ]
    )


def test_groups_match_all_pairs_comparison(spark, rows):
    assert collect_multiset(
        minhash.find_near_duplicate_groups(make_documents_df(spark, rows))
    ) == expected_groups(rows)


def test_finds_all_matches_when_candidate_groups_exceed_block_size(spark):
    original = generate_text(150, "crowd")
    passage = generate_text(90, "passage")
    variants = [replace_words(original, 5, seed) for seed in range(40)]
    near_duplicates = [replace_words(text, 2, "twin") for text in variants[::2]]
    texts_with_passage = [
        f"{generate_text(1 + seed, seed)} {passage}" for seed in range(50)
    ]
    input_rows = list(enumerate([*variants, *texts_with_passage, *near_duplicates]))
    groups_df = minhash.find_near_duplicate_groups(
        make_documents_df(spark, input_rows), block_bytes=6 * linking.BYTES_PER_TEXT
    )
    assert collect_multiset(groups_df) == expected_groups(input_rows)


def test_deduplication_keeps_one_unchanged_row_per_group(spark, rows):
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = minhash.drop_near_duplicates(docs_df)
    expected_ids = Counter(
        doc_id for doc_id, _, _, is_canonical in expected_groups(rows) if is_canonical
    )
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert (
        Counter(row[0] for row in collect_multiset(deduplicated_df).elements())
        == expected_ids
    )
    assert not collect_multiset(deduplicated_df) - collect_multiset(docs_df)


def test_empty_table_has_no_groups(spark):
    assert minhash.find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_signature_is_the_minimum_under_each_circular_shift():
    hasher = minhash.CirculantMinHash(20, seed=3)
    (shingle_hashes,) = minhash.shingle_sets([generate_text(1500, "shift").encode()], 5)
    permuted = hasher.scatter[shingle_hashes >> (64 - minhash.UNIVERSE_BITS)]
    assert hasher.signature(shingle_hashes).tolist() == [
        np.roll(hasher.circle, -k)[permuted].min() for k in range(20)
    ]


def test_signature_agreement_estimates_jaccard_similarity():
    hasher = minhash.CirculantMinHash(2000, seed=0)
    shingle_hashes = np.random.PCG64(0).random_raw(400)
    assert (
        hasher.signature(shingle_hashes[:350]) == hasher.signature(shingle_hashes[50:])
    ).mean() == pytest.approx(0.75, abs=0.03)


def test_lsh_bands_meet_target_false_negative_rate():
    settings = minhash.MinHashSettings()
    assert (
        1 - settings.threshold**settings.band_rows
    ) ** settings.bands <= settings.miss_rate
