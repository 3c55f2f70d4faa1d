"""Incremental table maintenance. Each job does an initial load on its first run, and only upserts after that.

Every job can be interrupted at any point and rerun with the same or a later batch.
Incident state is split by id into ``parts`` partitions, and a batch reads only the partitions it affects.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from beatbook.core.folders import join_path
from beatbook.core.frames import saved
from beatbook.operators.counting import feature_counts
from beatbook.operators.dictionaries import CodeBook
from beatbook.operators.feed import (
    IDS_PER_RANGE,
    STATE_TABLE_PARTITIONS,
    FeedCounts,
    IncidentStateTable,
)
from beatbook.operators.itemsets import MIN_SUPPORT
from beatbook.operators.live_itemsets import IncrementalItemsets
from beatbook.operators.rules import association_rules
from beatbook.sources.keyed import KeyedTable, Partitioning
from beatbook.sources.tables import COUNTED_FIELDS, SCHEMAS, read_table
from beatbook.sources.versioned import AppendOnlyTable

RULE_KEYS = ["antecedent", "consequent"]
RULE_MEASURES = ["freq", "confidence", "interest"]
RULE_SCHEMA = "antecedent array<string>, consequent string, freq bigint, confidence double, interest double"

# Maps each feature to the name of its frequency report.
REPORT_NAMES = {
    "category": "categories",
    "day": "days",
    "district": "districts",
    "resolution": "resolutions",
    "address": "addresses",
    "hour": "hours",
}


def merge_feed(
    spark: SparkSession,
    incidents: str,
    feed: str,
    target: str,
    export: str | None = None,
    parts: int = STATE_TABLE_PARTITIONS,
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into a copy of the stored incidents.

    Returns the incidents as read back from the target. If an ``export`` directory is given, also
    writes them there as a plain ``incidents`` table that other jobs can read.
    """
    state_table = IncidentStateTable(
        spark, target, partitioning=Partitioning(parts, IDS_PER_RANGE)
    )
    state_table.load(read_table(spark, incidents, "incidents"))
    state_table.merge(read_table(spark, feed, "incident_feed"))
    return (
        saved(state_table.incidents(), join_path(export, "incidents"))
        if export
        else state_table.incidents()
    )


def refresh_counts(
    spark: SparkSession,
    incidents: str,
    feed: str,
    target: str,
    parts: int = STATE_TABLE_PARTITIONS,
) -> DataFrame:
    """Incrementally update the saved incident frequency counts from the feed.

    Returns each entry's ``old_count`` (before any feed message was applied) and ``new_count``.
    """
    keys = ["report", "entry"]
    key_schema = "report string, entry string"
    feed_counts = FeedCounts(
        spark, target, COUNTED_FIELDS, key_schema, _report_counts, parts
    )
    feed_counts.load(read_table(spark, incidents, "incidents"))
    old_counts = _write_if_absent(
        spark,
        join_path(target, "old_counts"),
        f"{key_schema}, incidents bigint",
        feed_counts.counts.read,
    )
    feed_counts.apply(read_table(spark, feed, "incident_feed"))
    return (
        old_counts.toDF(*keys, "old_count")
        .join(feed_counts.counts.read().toDF(*keys, "new_count"), keys, "full")
        .fillna(0)
    )


def refresh_rules(
    spark: SparkSession,
    incidents: str,
    feed: str,
    target: str,
    min_support: float = MIN_SUPPORT,
    parts: int = STATE_TABLE_PARTITIONS,
) -> DataFrame:
    """Incrementally update the saved itemset ``counts`` and association ``rules`` from the incident feed.

    Returns each rule's baseline metrics (before any feed message was applied) and its current
    metrics. Either set is null if the rule did not exist at that point.
    """
    itemsets = IncrementalItemsets(spark, target, min_support, parts)
    rules_table = KeyedTable(
        spark,
        join_path(target, "rules"),
        RULE_SCHEMA,
        RULE_KEYS,
        keep=col("freq").isNotNull(),
    )

    def mine_rules() -> DataFrame:
        return association_rules(itemsets.frequent()).select(rules_table.columns)

    def prefix_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in RULE_MEASURES}
        )

    itemsets.load(read_table(spark, incidents, "incidents"))
    old_rules = _write_if_absent(
        spark, join_path(target, "old_rules"), RULE_SCHEMA, mine_rules
    )
    rules_table.load(old_rules)
    itemsets.apply(read_table(spark, feed, "incident_feed"))
    rules_table.upsert(
        mine_rules().join(rules_table.read().select(RULE_KEYS), RULE_KEYS, "full")
    )
    return prefix_metrics(old_rules, "old").join(
        prefix_metrics(rules_table.read(), "new"), RULE_KEYS, "full"
    )


def extend_code_book(
    spark: SparkSession, code_book: str, incidents: str, target: str
) -> DataFrame:
    """Add previously unseen incident values to a copy of the code book, without changing existing codes."""
    code_table = KeyedTable(
        spark, target, f"{SCHEMAS['code_book']}, is_new boolean", ["feature", "code"]
    )
    code_table.load(
        read_table(spark, code_book, "code_book").withColumn("is_new", lit(False))
    )
    new_entries = CodeBook(code_table.read()).missing_entries(
        read_table(spark, incidents, "incidents")
    )
    code_table.upsert(new_entries.withColumn("is_new", lit(True)))
    return code_table.read()


def _write_if_absent(
    spark: SparkSession, path: str, schema: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    table = AppendOnlyTable(spark, path, schema)
    if not table.versions:
        table.append(build_df(), 0)
    return table.read()


def _report_counts(incidents: DataFrame) -> DataFrame:
    counts = feature_counts(incidents, list(REPORT_NAMES), weight="weight").dropna()
    return counts.replace(REPORT_NAMES, subset=["feature"]).toDF(
        "report", "entry", "incidents"
    )
