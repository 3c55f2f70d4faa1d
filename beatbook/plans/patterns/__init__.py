"""Frequent itemsets and association rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from beatbook.core.frames import repartition_small_scan
from beatbook.jobs import describe
from beatbook.operators import estimates, itemsets, rules
from beatbook.operators.dictionaries import feature_values
from beatbook.plans.running import run_job
from beatbook.sources.tables import load


def association_rules_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Mine association rules from the CSV exports, with confidence and interest."""
    return run_job(describe.report_rules, spark, warehouse, "incident_lines")


def association_rules(spark: SparkSession, warehouse: str) -> DataFrame:
    """Mine association rules from the incidents table, with confidence and interest."""
    return rules.mine_rules(load(spark, warehouse, "incidents"))


def incident_baskets(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each incident's item basket, for tracing a rule back to its supporting incidents."""
    features_df = feature_values(
        repartition_small_scan(load(spark, warehouse, "incidents")),
        itemsets.BASKET_FIELDS,
        "incident_id",
    )
    return features_df.select("incident_id", itemsets.basket().alias("items"))


def frequent_itemsets(spark: SparkSession, warehouse: str) -> DataFrame:
    """Mine all frequent itemsets over hour, category, weekday, district, resolution and address."""
    itemsets_df = itemsets.frequent_itemsets(
        itemsets.weighted_baskets(load(spark, warehouse, "incidents"))
    )
    support = col("freq") / col("total")
    return itemsets_df.select(
        "items", size("items").alias("item_count"), "freq", support.alias("support")
    )


def approx_frequent_itemsets(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate frequent itemsets for a quick preview, with support accurate to within 0.003."""
    return estimates.estimate_frequent_itemsets(load(spark, warehouse, "incidents"))


def maximal_itemsets_low_support(spark: SparkSession, warehouse: str) -> DataFrame:
    """Mine maximal frequent itemsets of "field=value" items at a minimum support of 0.1%."""
    baskets_df = itemsets.weighted_baskets(
        load(spark, warehouse, "incidents"), rules.RARE_SUPPORT, tagged=True
    )
    return itemsets.maximal_itemsets(
        itemsets.frequent_itemsets(baskets_df, rules.RARE_SUPPORT)
    ).drop("total")


def district_association_rules(spark: SparkSession, warehouse: str) -> DataFrame:
    """Mine association rules per district, so large districts do not mask patterns in small ones."""
    rules_df = rules.mine_rules(load(spark, warehouse, "incidents"), by=["pd_district"])
    return rules_df.drop("antecedent_freq", "consequent_freq")


def rule_confidence_by_year(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each association rule's confidence by year to show how stable it is."""
    return rules.confidence_by_year(load(spark, warehouse, "incidents"))


def rule_based_category(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict a category for each unlabeled report using the highest-confidence matching rule."""
    unlabeled_df = repartition_small_scan(load(spark, warehouse, "unlabeled_incidents"))
    return rules.suggest_categories(load(spark, warehouse, "incidents"), unlabeled_df)


def description_word_itemsets(spark: SparkSession, warehouse: str) -> DataFrame:
    """Mine frequent itemsets of two or more words from incident descriptions."""
    itemsets_df = itemsets.word_itemsets(load(spark, warehouse, "incidents"))
    return itemsets_df.filter(size("items") >= 2).withColumnRenamed("items", "words")


def co_reported_categories(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find categories reported together in the same occurrence, with confidence and interest."""
    return rules.co_reported_categories(
        repartition_small_scan(load(spark, warehouse, "incidents"))
    )
