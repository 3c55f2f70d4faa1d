"""Tests that source mixtures are deterministic and meet their targets throughout the schedule."""

from collections import Counter, defaultdict

import pytest

from beatbook.core.frames import create_local_df
from beatbook.llm import mixing
from beatbook.llm.queries import compute_cyclic_targets
from tests.llm.corpora import collect_multiset, make_documents_df, generate_text

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["big"] * 12 + ["Z", "Z", "é", None, None]
    rows = [
        (doc_id, generate_text(5 + doc_id % 40, doc_id), sources[doc_id % 17])
        for doc_id in range(340)
    ]
    rows += [
        rows[12],
        (12, "same id", "big"),
        (None, "no id", "Z"),
        (400, None, "Z"),
        (401, " \n", "blank"),
    ]
    return make_documents_df(
        spark,
        [*rows, (402, "a\xa0b c", "tiny"), (403, generate_text(3000, "long"), "big")],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def mixed(docs):
    sizes_df = mixing.compute_document_sizes(docs)
    targets_df = compute_cyclic_targets(sizes_df)
    return (
        sizes_df,
        targets_df,
        mixing.build_mixture(sizes_df, targets_df, block_size=32),
    )


@pytest.mark.parametrize(
    ("sources", "share", "expected"),
    [
        ([(100, 1), (100, 3)], 1, [50, 150]),
        # Capping the second source at 30 pushes the third over its cap too.
        ([(890, 1), (10, 2), (100, 1)], 1, [670, 30, 300]),
        ([(10, 1), (0, 5), (10, None), (10, -1)], 2, [30, 0, 0, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(
    spark, sources, share, expected
):
    rows = [(str(index), *source) for index, source in enumerate(sources)]
    targets_df = mixing.with_targets(
        create_local_df(spark, rows, "source string, source_size bigint, weight int"),
        share,
    )
    assert [
        row.target for row in targets_df.orderBy("source").collect()
    ] == pytest.approx(expected)


def test_schedule_assigns_van_der_corput_points_by_weight(spark):
    quotas = [(0, 5), (5, 9000), (9005, 1), (9006, 994)]
    points = (int(f"{slot:014b}"[::-1], 2) for slot in range(1 << 14))
    slot_sources = [
        first_point
        for point in points
        for first_point, blocks in quotas
        if first_point <= point < first_point + blocks
    ]
    expected, block_counts = [], Counter()
    for slot, source in enumerate(slot_sources):
        expected.append((slot, source, block_counts[source]))
        block_counts[source] += 1
        assert all(
            abs(block_counts[first_point] - (slot + 1) * blocks / 10_000) < 6
            for first_point, blocks in quotas
        )
    assert collect_multiset(
        mixing.build_slot_schedule(
            create_local_df(spark, quotas, "first_point bigint, blocks bigint")
        )
    ) == Counter(expected)


def test_sampled_amounts_match_source_targets(docs, mixed):
    amounts = mixing.compute_sampled_amounts(*mixed).collect()
    sampled_by_source = Counter()
    targets = {row.source: row.target for row in amounts}
    for row in amounts:
        assert 0 <= row.taken <= 3 * row.size
        sampled_by_source[row.source] += row.taken
    assert len(amounts) == docs.count()
    assert (targets["tiny"], targets["blank"]) == (6, 0)
    assert targets["big"] == pytest.approx(2 * targets["Z"])
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in amounts))
    assert sampled_by_source == pytest.approx(targets, abs=0.5)


def test_blocks_are_full_except_last_per_source(mixed):
    slot_sizes, slot_sources = defaultdict(int), {}
    for row in sorted(mixed[2].collect(), key=lambda row: (row.slot, row.offset)):
        assert row.offset == slot_sizes[row.slot] and row.start + row.length <= row.size
        assert slot_sources.setdefault(row.slot, row.source) == row.source
        slot_sizes[row.slot] += row.length
    last_slots = {source: slot for slot, source in slot_sources.items()}
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    assert {slot for slot, size in slot_sizes.items() if size != 32} <= set(
        last_slots.values()
    )


def test_mixture_depends_on_seed_but_not_partitioning(docs, mixed):
    sizes_df = mixing.compute_document_sizes(docs.repartition(7))
    same_seed_rows, other_seed_rows = (
        collect_multiset(mixing.build_mixture(sizes_df, mixed[1], 32, seed).drop("row"))
        for seed in (0, 1)
    )
    assert collect_multiset(mixed[2].drop("row")) == same_seed_rows != other_seed_rows


def test_mixture_repeats_whole_documents_by_sampled_amount(docs, mixed):
    expected = Counter()
    for row in mixing.compute_sampled_amounts(*mixed).filter("size > 0").collect():
        expected[row.doc_id] += int(row.taken / row.size + 0.5)
    rows = collect_multiset(mixing.select_mixture_documents(docs, mixed[0], mixed[2]))
    assert set(rows) <= set(collect_multiset(docs))
    assert Counter(row[0] for row in rows.elements()) == +expected


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_samples_nothing(spark, rows):
    sizes_df = mixing.compute_document_sizes(make_documents_df(spark, rows, SCHEMA))
    targets_df = compute_cyclic_targets(sizes_df)
    amounts_df = mixing.compute_sampled_amounts(
        sizes_df, targets_df, mixing.build_mixture(sizes_df, targets_df)
    )
    assert list(collect_multiset(amounts_df)) == [(1, 0, 0, 0.0, 0, None)] * len(rows)
