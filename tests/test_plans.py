"""Regression tests for the physical plan properties that performance on large tables depends on."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, repeat, udf

from beatbook.core.joins import BROADCAST_SETTING, lookup_join
from beatbook.core.session import configured
from beatbook.jobs import describe
from beatbook.operators import frequency, itemsets, rules
from beatbook.plans.catalog import queries
from beatbook.sources import exports
from beatbook.sources.exports import parse_exports
from beatbook.sources.quarantine import filter_accepted, quarantine_invalid_rows
from beatbook.sources.tables import load, table_path
from beatbook.streaming import ingest, models
from tests.helpers import stages_run


@pytest.fixture
def plan_of(spark, small_warehouse, capsys):
    """Return a function that captures the physical plan of a DataFrame or named query as text."""

    def explain(query, mode="simple"):
        df = (
            queries()[query](spark, small_warehouse)
            if isinstance(query, str)
            else query
        )
        capsys.readouterr()
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, columns",
    [
        ("category_frequency", ["category"]),
        ("top_addresses", ["address", "x", "y"]),
        ("yearly_baseline_backtest", ["ts", "category", "address"]),
        ("prediction_error_rates", ["case_id", "model_name", "label", "prediction"]),
    ],
)
def test_query_uses_single_scan_with_column_pruning(plan_of, name, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert re.findall(r"(\w+):", schema) == columns


@pytest.mark.parametrize(
    "name",
    ["street_frequency", "resolution_rates", "feature_cardinality", "grid_hotspots"],
)
def test_text_is_normalized_only_after_aggregation(plan_of, name):
    before, _, after = plan_of(name, "formatted").partition("partial_count(1)")
    assert "initcap" in after and "initcap" not in before


def test_coordinate_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(x,-180", plan_of("grid_hotspots")
    )


def test_top_n_limits_are_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_addresses")
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of("top_addresses_per_category")
    )


def test_filters_do_not_duplicate_parsing(spark, small_warehouse, plan_of):
    accepted_df = filter_accepted(
        parse_exports(load(spark, small_warehouse, "incident_lines"))
    )
    assert (
        plan_of(accepted_df.filter("x > 0 AND ts IS NOT NULL")).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize(
    "limit, join", [("1000000", "BroadcastHashJoin"), ("1000", "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_within_threshold(spark, plan_of, limit, join):
    lookup_df = spark.range(100).withColumn(
        "text", repeat(col("id").cast("string"), 100)
    )
    with configured(
        spark, {BROADCAST_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert (
            re.search(
                r"\w+Join", plan_of(lookup_join(spark.range(500), lookup_df, ["id"]))
            )[0]
            == join
        )


@pytest.mark.parametrize(
    "name",
    ["rule_confidence_by_year", "rule_based_category", "description_word_itemsets"],
)
def test_rules_and_words_are_not_broadcast_above_threshold(
    spark, small_warehouse, monkeypatch, name
):
    original_broadcast, broadcasts = broadcast, []
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcasts.append(tuple(df.columns)) or original_broadcast(df),
    )
    with configured(spark, {BROADCAST_SETTING: "0"}):
        assert not queries()[name](spark, small_warehouse).isEmpty()
    skewed_keys_cols = ("_key", "_pieces")
    empty_followers_cols = ("prefix", "followers")
    assert (
        set(broadcasts) <= {skewed_keys_cols, empty_followers_cols}
        and broadcasts.count(empty_followers_cols) <= 1
    )


def with_row_counter(df, counter):
    """Return ``df`` instrumented to increment the ``counter`` accumulator each time a row is evaluated."""
    return df.filter(
        udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()()
    )


@pytest.mark.parametrize(
    "module, parser, table, run",
    [
        (exports, "parse_exports", "incident_lines", describe.ingest),
        (
            ingest,
            "parse_exports",
            "incident_lines",
            lambda *args: ingest.stream_ingest(*args).catch_up(2),
        ),
        (
            models,
            "parse_numeric",
            "encoded_lines",
            lambda *args: models.stream_refit(*args).catch_up(2),
        ),
    ],
)
def test_each_line_is_parsed_once(
    spark, small_warehouse, output, monkeypatch, module, parser, table, run
):
    original_parser = getattr(module, parser)
    row_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        module,
        parser,
        lambda lines_df: original_parser(with_row_counter(lines_df, row_counter)),
    )
    run(spark, table_path(small_warehouse, table), output)
    assert row_counter.value == load(spark, small_warehouse, table).count()


def test_quarantine_and_counts_share_one_scan_of_staged_rows(spark, output):
    df = spark.range(1000, numPartitions=2).selectExpr(
        "id AS line_id", "if(id % 100 = 0, 'bad', 'accepted') outcome"
    )
    with stages_run(spark) as stages:
        _, counts = quarantine_invalid_rows(df, ["line_id"], output, ["bad"])

    assert counts == {"total": 1000, "accepted": 990, "bad": 10}
    assert [stage.inputRecords() for stage in stages] == [1000, 1000]


def test_frequency_reports_share_one_scan_except_point_counts(spark, small_warehouse):
    incidents_df = load(spark, small_warehouse, "incidents")
    row_counter = spark.sparkContext.accumulator(0)
    frequency.frequency_reports(
        with_row_counter(incidents_df, row_counter),
        frequency.point_counts(incidents_df),
    ).collect()
    assert row_counter.value == incidents_df.count()


def test_candidate_itemsets_with_infrequent_subsets_are_pruned(spark, monkeypatch):
    original_summed, sizes = itemsets.summed, []

    def record_itemset_sizes(df, *keys, **kwargs):
        sizes.extend(size for (size,) in df.select(F.size("items")).collect())
        return original_summed(df, *keys, **kwargs)

    monkeypatch.setattr(itemsets, "summed", record_itemset_sizes)
    baskets_df = spark.range(50).selectExpr(
        "array('a', 'b', 'c', 'd' || id, 'e' || id) AS items", "1L AS incidents"
    )
    assert itemsets.frequent_itemsets(baskets_df, 0.5).count() == 7
    assert [size for size in sizes if size > 2] == [3] * 50


def test_tagged_baskets_shuffle_once_without_string_columns(
    spark, small_warehouse, plan_of, monkeypatch
):
    count_spy = Mock(wraps=itemsets.counted)
    checkpoint_spy = Mock(wraps=itemsets.checkpointed)
    monkeypatch.setattr(itemsets, "counted", count_spy)
    monkeypatch.setattr(itemsets, "checkpointed", checkpoint_spy)
    baskets_df = itemsets.weighted_baskets(
        load(spark, small_warehouse, "incidents"), tagged=True
    )

    assert {dtype for _, dtype in count_spy.call_args.args[0].dtypes} == {"bigint"}
    assert "hashpartitioning(items" not in plan_of(checkpoint_spy.call_args.args[0])
    assert baskets_df.count() == baskets_df.select("items").distinct().count()


@pytest.fixture
def occurrence_plan(spark, small_warehouse, plan_of, monkeypatch):
    """Return the physical plan that groups incident reports into occurrences."""
    count_spy = Mock(wraps=rules.counted)
    monkeypatch.setattr(rules, "counted", count_spy)
    rules.co_reported_categories(load(spark, small_warehouse, "incidents"))
    return plan_of(count_spy.call_args.args[0])


def test_occurrence_aggregation_shuffles_categories_as_integers(occurrence_plan):
    assert re.search(r"partial_collect_set\(\w+#\d+L,", occurrence_plan)


def test_occurrence_aggregation_uses_address_as_first_grouping_key(occurrence_plan):
    assert re.search(
        r"ObjectHashAggregate\(keys=\[address#.*partial_collect_set", occurrence_plan
    )
