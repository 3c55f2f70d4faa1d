"""Tests for the general-purpose operators, including brute-force comparisons and skewed data."""

import random
from collections import Counter
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, spark_partition_id, year

from beatbook.core.components import find_component_roots
from beatbook.core.frames import create_local_df
from beatbook.core.joins import BROADCAST_SETTING, lookup_join, with_group_aggregates
from beatbook.core.ranking import with_global_row_number
from beatbook.core.session import configured
from beatbook.operators import frequency, itemsets, places, rules, splits, timelines
from beatbook.sources.tables import load
from tests.helpers import assert_results_equal, make_df, to_sorted_rows

FORCE_SHUFFLE_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def incidents(spark, rows):
    return make_df(
        spark, "incidents", [{"incident_id": i, **row} for i, row in enumerate(rows)]
    )


def largest_task_share(df):
    partition_sizes = Counter(
        df.select("*", spark_partition_id().alias("task")).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def skewed(spark):
    """Build a skewed DataFrame with rows split evenly among one hot key, null keys and unique keys."""
    return spark.range(30_000).withColumn(
        "key", expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    )


def test_global_row_number_is_contiguous_across_partitions_within_each_section(spark):
    df = spark.range(3000).select(
        expr("chr(97 + id % 3)").alias("part"), (-col("id")).alias("value")
    )
    with configured(spark, FORCE_SHUFFLE_CONF):
        result = to_sorted_rows(
            with_global_row_number(df, ["value"], "number", first=1, section="part")
        )
    assert [row_number for _, _, row_number in result] == list(range(1, 1001)) * 3


def test_global_row_number_with_size_is_a_running_total(spark):
    with configured(spark, FORCE_SHUFFLE_CONF):
        result = to_sorted_rows(
            with_global_row_number(spark.range(500), ["id"], "start", size="id")
        )
    assert result == [(size, sum(range(size))) for size in range(500)]


def test_lookup_join_distributes_skewed_and_null_keys(spark):
    lookup_df = spark.range(0, 20_000).select(
        col("id").alias("key"), (col("id") + 1).alias("found")
    )
    with configured(spark, FORCE_SHUFFLE_CONF):
        joined_df = lookup_join(skewed(spark), lookup_df, ["key"])
        assert largest_task_share(joined_df) < 0.2
        assert_results_equal(joined_df, skewed(spark).join(lookup_df, "key", "left"))


def test_group_aggregates_distribute_skewed_group(spark):
    with configured(spark, FORCE_SHUFFLE_CONF):
        result = with_group_aggregates(
            skewed(spark).dropna(),
            ["key"],
            {"size": (F.sum, lit(1)), "last": (F.max, "id")},
        )
        assert largest_task_share(result) < 0.2
        for row_id, key, group_size, max_id in to_sorted_rows(result):
            assert (group_size, max_id) == (
                (10_000, 29_997) if key == 0 else (1, row_id)
            )


def test_connected_components_of_long_randomly_ordered_chains(spark):
    nodes = random.Random(1).sample(range(10_000), 900)
    chains = [nodes[:600], nodes[600:898], nodes[898:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (nodes[0], nodes[0]),
        (nodes[9], nodes[2]),
    ]
    roots_df = find_component_roots(create_local_df(spark, edges, "a bigint, b bigint"))
    assert to_sorted_rows(roots_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_connected_hotspot_cells_form_one_region(spark):
    path = [(x, y) for y in range(-6, 7, 2) for x in range(-10, 10)]
    path += [(10 if y % 4 == 1 else -11, y) for y in range(-5, 6, 2)]
    cells = [*path, (20, 20)]
    regions_df = places.hotspot_regions(
        incidents(
            spark, [{"x": (x + 0.5) / 500, "y": (y + 0.5) / 500} for x, y in cells]
        )
    )
    expected = [(*cell, 1, *min(path), len(path), len(path)) for cell in path] + [
        (20, 20, 1, 20, 20, 1, 1)
    ]
    assert to_sorted_rows(regions_df) == sorted(expected)


def test_repeat_intervals_at_seven_day_window_boundaries(spark):
    timestamps = [
        datetime(1969, 12, 31),
        datetime(2021, 3, 7, 2, 30),
        datetime(2021, 3, 7, 2, 30),
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 3, 14, 2, 30, 0, 1),
    ]
    result = timelines.repeat_intervals(
        incidents(spark, [{"ts": ts, "address": "A ST"} for ts in timestamps])
    )
    long_gap = int((timestamps[1] - timestamps[0]).total_seconds())
    assert to_sorted_rows(result) == [
        (0, None, 0),
        (1, long_gap, 0),
        (2, long_gap, 0),
        (3, 168 * 3600, 2),
        (4, 0, 1),
    ]


def test_hour_bin_frequency_matches_known_totals(spark):
    # Known incident totals by time of day, keyed by bin width in hours.
    totals = {
        1: "44865 26173 22296 14014 9863 8637 13133 22048 32900 35555 37806 38373 "
        "51934 43145 44424 48058 50137 53553 55104 49475 44694 43661 45741 42460",
        2: "71038 36310 18500 35181 68455 76179 95079 92482 103690 104579 88355 88201",
        3: "93334 32514 68081 111734 139503 151748 149273 131862",
    }
    hourly_counts = [
        (datetime(2024, 3, 10, hour, 59), int(count))
        for hour, count in enumerate(totals[1].split())
    ]
    df = create_local_df(spark, hourly_counts, "ts timestamp_ntz, n int").selectExpr(
        "explode(array_repeat(ts, n)) AS ts"
    )
    assert to_sorted_rows(frequency.hour_bin_frequency(df)) == [
        (
            width,
            bin_index * width,
            f"{bin_index * width}~{(bin_index + 1) * width}",
            int(count),
        )
        for width, counts in totals.items()
        for bin_index, count in enumerate(counts.split())
    ]
    with pytest.raises(ValueError):
        frequency.hour_bin_frequency(df, [0])


def test_support_threshold_is_exact(spark):
    rows = [{"category": "ON"}] * 7 + [{"category": "UNDER"}] * 6 + [{}] * 87
    itemsets_df = itemsets.frequent_itemsets(
        itemsets.weighted_baskets(incidents(spark, rows), 0.07), 0.07
    )
    assert to_sorted_rows(itemsets_df) == [(["On"], 7, 100)]


def test_equal_values_in_different_fields_are_one_item(spark):
    rows = [
        {"category": "X"},
        {"address": " x"},
        {"category": "X", "resolution": "X"},
        {},
    ]
    itemsets_df = itemsets.frequent_itemsets(
        itemsets.weighted_baskets(incidents(spark, rows), 0.75), 0.75
    )
    assert to_sorted_rows(itemsets_df) == [(["X"], 3, 4)]


def test_association_rule_metrics(spark):
    antecedent = {"category": "BRAWL", "resolution": "DETAINED, CHARGED"}
    rows = (
        [{**antecedent, "pd_district": "NORTH"}] * 3
        + [antecedent, {"pd_district": "NORTH"}]
        + [{}] * 5
    )
    mined_rules = to_sorted_rows(
        rules.mine_rules(incidents(spark, rows), min_support=0.3)
    )
    assert mined_rules[0] == (
        ["Brawl", "Detained, Charged"],
        "North",
        3,
        4,
        4,
        0.75,
        pytest.approx(0.35),
    )
    assert len(mined_rules) == 3


@pytest.mark.parametrize(
    "by, settings",
    [([], {}), (["pd_district"], {}), (["pd_district"], FORCE_SHUFFLE_CONF)],
)
def test_itemsets_with_nulls_and_duplicates_match_brute_force(spark, by, settings):
    rng = random.Random(3)
    fields = ["category", "day_of_week", "resolution", "address"]
    # Synthetic raw values mapped to their normalized forms.
    normalized = {
        "A": "A",
        " a": "A",
        '"A"': "A",
        "b": "B",
        "C": "C",
        " ": None,
        None: None,
    }
    rows = [
        {name: rng.choice(list(normalized)) for name in [*fields, "pd_district"]}
        for _ in range(120)
    ]
    rows += (
        [{**rows[0], "incident_id": 0}] * 7
        + [{}] * 5
        + [{"address": "RARE", "pd_district": "A"}]
    )
    normalized["RARE"] = "Rare"

    totals, counts = Counter(), Counter()
    for row in rows:
        group = tuple(normalized[row.get(name)] for name in by)
        items = sorted(
            f"{name}={normalized[row[name]]}"
            for name in fields
            if normalized[row.get(name)]
        )
        if None not in group:
            totals[group] += 1
            counts.update(
                (group, itemset)
                for size in range(4)
                for itemset in combinations(items, size + 1)
            )
    expected = [
        (*group, list(itemset), n, totals[group])
        for (group, itemset), n in counts.items()
    ]

    with configured(spark, settings):
        baskets_df = itemsets.weighted_baskets(
            incidents(spark, rows), 0.05, fields, by, tagged=True
        )
        actual = to_sorted_rows(itemsets.frequent_itemsets(baskets_df, 0.05, by))
    assert actual == sorted(row for row in expected if 20 * row[-2] >= row[-1])
    assert max(len(row[-3]) for row in actual) == len(fields)


def test_descriptions_with_many_frequent_words(spark):
    rng = random.Random(2)
    words = [first + second for first in "abcde" for second in "vwxyz"]
    texts = [rng.sample(words, 4) for _ in range(150)] + [words[:7]] * 4 + [words]
    itemsets_df = itemsets.word_itemsets(
        incidents(spark, [{"descript": " ".join(text)} for text in [*texts, ["1"]]])
    )

    candidates = {
        itemset
        for text in texts[:-1]
        for size in range(7)
        for itemset in combinations(sorted(text), size + 1)
    }
    counts = {
        itemset: sum(set(itemset) <= set(text) for text in texts)
        for itemset in candidates
    }
    assert to_sorted_rows(itemsets_df) == sorted(
        (list(itemset), n) for itemset, n in counts.items() if n >= 0.015 * len(texts)
    )


@pytest.mark.parametrize(
    "rows, share", [(0, 0.7), (1, 0.7), (90, 0.7), (50_001, 0.7), (10, 0.0), (10, 1.0)]
)
def test_exact_split_produces_requested_sizes(spark, rows, share):
    sizes = splits.split_sizes(
        splits.exact_split(spark.range(-5, rows - 5), "id", share)
    )
    assert (sizes["total"], sizes["training"]) == (rows, rows * round(share * 10) // 10)


def test_exact_split_rejects_duplicate_ids(spark):
    with pytest.raises(ValueError, match="distinct"):
        splits.exact_split(spark.range(10).select(lit(1).alias("id")), "id")


@pytest.mark.parametrize(
    "split, held_out_share", [(splits.random_split, 0.4), (splits.exact_split, 0.3)]
)
def test_splits_are_uniform_and_independent_of_partitioning(
    spark, warehouse, split, held_out_share
):
    incidents_df = load(spark, warehouse, "incidents").select(
        "incident_id", "category", year("ts").alias("year")
    )
    split_df = split(incidents_df, "incident_id")
    assert_results_equal(split(incidents_df.repartition(5), "incident_id"), split_df)
    assert to_sorted_rows(
        split(incidents_df, "incident_id", seed=12)
    ) != to_sorted_rows(split_df)
    for _, _, num_rows, num_held_out in to_sorted_rows(
        split_df.cube("category", "year").agg(F.count("*"), count_if("held_out"))
    ):
        assert (
            num_rows < 100
            or abs(num_held_out - held_out_share * num_rows) <= 2 * num_rows**0.5
        )
