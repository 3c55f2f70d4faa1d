"""Association rules with a single consequent.

Confidence is the fraction of baskets containing the antecedent that also contain the consequent.
Interest is confidence minus the consequent's support across all baskets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_intersect,
    array_remove,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    try_divide,
    year,
)

from beatbook.core.frames import checkpointed, stage_to_disk
from beatbook.core.joins import broadcast_if_small, fits_broadcast, lookup_join
from beatbook.functions.measures import sum_where
from beatbook.functions.text import has_text
from beatbook.operators.counting import counted, summed, normalize_text_columns
from beatbook.operators.dictionaries import feature_values
from beatbook.operators.itemsets import (
    BASKET_FIELDS,
    MIN_SUPPORT,
    basket,
    frequent_itemsets,
    extract_item_value,
    weighted_baskets,
    explode_subsets,
)

MIN_RULE_ITEMS = 3
RARE_SUPPORT = 0.001


def association_rules(
    itemsets: DataFrame, by: Sequence[str] = (), min_items: int = MIN_RULE_ITEMS
) -> DataFrame:
    """Generate one rule per item of each itemset with at least ``min_items``, with counts, ``confidence`` and ``interest``.

    ``itemsets`` is read three times, so it should be checkpointed.
    """
    rules = (
        itemsets.filter(size("items") >= min_items)
        .withColumn("consequent", explode("items"))
        .withColumn("antecedent", array_remove("items", col("consequent")))
    )
    antecedents = itemsets.select(
        *by, col("items").alias("antecedent"), col("freq").alias("antecedent_freq")
    )
    consequents = itemsets.filter(size("items") == 1).select(
        *by, get("items", 0).alias("consequent"), col("freq").alias("consequent_freq")
    )
    confidence = col("freq") / col("antecedent_freq")
    rules_with_counts = rules.join(antecedents, [*by, "antecedent"]).join(
        consequents, [*by, "consequent"]
    )
    return rules_with_counts.select(
        *by,
        "antecedent",
        "consequent",
        "freq",
        "antecedent_freq",
        "consequent_freq",
        confidence.alias("confidence"),
        (confidence - col("consequent_freq") / col("total")).alias("interest"),
    )


def mine_rules(
    incidents: DataFrame, min_support: float = MIN_SUPPORT, by: Sequence[str] = ()
) -> DataFrame:
    """Mine rules over all incidents, or separately per non-null ``by`` group using the remaining fields."""
    fields = [name for name in BASKET_FIELDS if name not in by]
    baskets = weighted_baskets(incidents, min_support, fields, by).dropna()
    return association_rules(
        checkpointed(frequent_itemsets(baskets, min_support, by)), by
    )


def rule_counts(
    baskets: DataFrame, rules: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count weighted baskets per group matching the antecedent (``fired``) and full rule (``confirmed``), if any fired."""
    rules = checkpointed(rules.select("antecedent", "consequent"))
    exploded_items = rules.select(
        explode(array_append("antecedent", col("consequent"))).alias("item")
    )
    if fits_broadcast(rules):
        # Prune items that appear in no rule, so most baskets merge before being exploded into subsets.
        rule_items = exploded_items.agg(collect_set("item")).scalar()
        baskets = summed(
            baskets.withColumn("items", array_intersect("items", rule_items)),
            *by,
            "items",
        )
        rules = broadcast(rules)
    matches = explode_subsets(baskets, "antecedent").join(rules, "antecedent")
    return matches.groupBy("antecedent", "consequent", *by).agg(
        F.sum("incidents").alias("fired"),
        sum_where(array_contains("items", col("consequent"))).alias("confirmed"),
    )


def confidence_by_year(
    incidents: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine rules over the full table and compute each rule's confidence per year."""
    baskets = weighted_baskets(
        incidents.withColumn("ts_year", year("ts")), min_support, by=["ts_year"]
    )
    itemsets = frequent_itemsets(checkpointed(summed(baskets, "items")), min_support)
    rules = checkpointed(association_rules(checkpointed(itemsets)))
    yearly_counts = (
        rules.withColumn(
            "ts_year", explode(baskets.agg(collect_set("ts_year")).scalar())
        )
        .join(
            rule_counts(baskets, rules, ["ts_year"]),
            ["antecedent", "consequent", "ts_year"],
            "left",
        )
        .fillna({"fired": 0, "confirmed": 0})
    )
    return yearly_counts.select(
        "antecedent",
        "consequent",
        "ts_year",
        col("confirmed").alias("freq"),
        col("fired").alias("antecedent_freq"),
        try_divide("confirmed", "fired").alias("confidence"),
        col("confidence").alias("overall_confidence"),
    )


def suggest_categories(
    incidents: DataFrame, reports: DataFrame, min_support: float = RARE_SUPPORT
) -> DataFrame:
    """Predict each report's category from the highest-confidence rule on its hour, weekday, district and address.

    Ties are broken by higher frequency, then by category name. Unmatched reports get null predictions.
    Addresses that appear in no rule are set to null, and feature combinations are deduplicated before matching.
    """
    feature_cols = ["hour", "day_of_week", "pd_district", "address"]
    labeled = incidents.filter(has_text(col("category")))
    baskets = weighted_baskets(
        labeled, min_support, [*feature_cols, "category"], tagged=True
    )
    itemsets = checkpointed(frequent_itemsets(baskets, min_support))
    rules = association_rules(itemsets, min_items=2).withColumn(
        "predicted", extract_item_value(col("consequent"), "category")
    )

    singletons = itemsets.filter(size("items") == 1)
    frequent_addresses = singletons.select(
        extract_item_value(get("items", 0), "address").alias("named")
    ).dropna()
    features = feature_values(reports, feature_cols, "report_id")
    features = lookup_join(
        features, frequent_addresses.withColumn("address", col("named")), ["address"]
    )
    features = stage_to_disk(
        features.drop("address").withColumnRenamed("named", "address")
    )

    distinct_features = (
        features.select(feature_cols)
        .distinct()
        .withColumn("items", basket(feature_cols, tagged=True))
    )
    category_rules = broadcast_if_small(checkpointed(rules.dropna(subset="predicted")))
    matches = explode_subsets(distinct_features, "antecedent").join(
        category_rules, "antecedent"
    )
    sort_key = struct(
        -col("confidence"), -col("freq"), "predicted", "confidence", "freq"
    )
    join_key = struct(*feature_cols).alias("case")
    best_rules = matches.groupBy(join_key).agg(F.min(sort_key).alias("rule"))
    predictions = checkpointed(
        best_rules.select("case", "rule.predicted", "rule.confidence", "rule.freq")
    )
    return lookup_join(
        features.select("report_id", join_key), predictions, ["case"]
    ).drop("case")


def co_reported_categories(incidents: DataFrame) -> DataFrame:
    """Compute confidence and interest between categories reported at the same time and address.

    Occurrences are pre-aggregated by category set, so pairs are generated once per distinct set,
    however many incidents or occurrences share it. Map-side aggregation barely reduces the shuffle
    into occurrences, so categories are encoded as integer ids and decoded at the end.
    """
    categories = _index_categories(incidents)
    category_ids = categories.select(
        explode("spellings").alias("category"), "category_no"
    )
    reports = lookup_join(
        incidents.select("ts", "address", "category"), category_ids, ["category"]
    )
    reports = normalize_text_columns(reports.drop("category")).dropna()
    # Each task writes its sets sorted by these keys. Address goes first so equal strings are adjacent and compress well.
    occurrences = reports.groupBy("address", "ts").agg(
        sort_array(collect_set("category_no")).alias("items")
    )
    category_sets = checkpointed(counted(occurrences, "items"))

    members = category_sets.withColumn("category_no", explode("items"))
    category_counts = summed(members, "category_no", name="occurrences").join(
        categories.drop("spellings"), "category_no"
    )
    pairs = members.withColumn(
        "other_no", explode(array_remove("items", col("category_no")))
    )
    pair_counts = (
        summed(pairs, "category_no", "other_no", name="together")
        .join(category_counts, "category_no")
        .join(
            category_counts.toDF("other_no", "other_occurrences", "other_category"),
            "other_no",
        )
    )
    confidence = col("together") / col("occurrences")
    interest = confidence - col("other_occurrences") / summed(category_sets).scalar()
    return pair_counts.select(
        "category",
        "other_category",
        "together",
        confidence.alias("confidence"),
        interest.alias("interest"),
    )


def _index_categories(incidents: DataFrame) -> DataFrame:
    """Return each normalized ``category``, its raw ``spellings`` and an arbitrary ``category_no``, checkpointed for stable ids."""
    spellings = (
        incidents.select("category").distinct().withColumn("spelling", col("category"))
    )
    categories = (
        normalize_text_columns(spellings)
        .dropna()
        .groupBy("category")
        .agg(collect_list("spelling").alias("spellings"))
    )
    return checkpointed(
        categories.withColumn("category_no", monotonically_increasing_id())
    )
