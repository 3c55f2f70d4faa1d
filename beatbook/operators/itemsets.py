"""Frequent itemset mining.

Incident baskets are short and, once infrequent items are pruned, mostly duplicates. Identical baskets
are therefore counted first, and only the distinct ones are expanded into subsets. The cost of that
step plateaus as the table grows, and it mines many groups as easily as one. Long baskets, such as the
words of a description, have too many subsets to enumerate and use prefix-based pattern growth instead.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_remove,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    getbit,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    substr,
    when,
)

from beatbook.core.frames import repartition_small_scan, checkpointed
from beatbook.core.joins import fits_broadcast, lookup_join, estimate_size_bytes
from beatbook.functions.features import feature_columns
from beatbook.functions.text import word_set
from beatbook.operators.counting import (
    counted,
    summed,
    normalize_text_columns,
    with_total,
)

MIN_SUPPORT = 0.015
BASKET_FIELDS = (
    "hour",
    "category",
    "day_of_week",
    "pd_district",
    "resolution",
    "address",
)


def basket(fields: Sequence[str] = BASKET_FIELDS, tagged: bool = False) -> Column:
    """Build a sorted set of the non-null ``fields``. Equal values are deduplicated unless ``tagged`` as "field=value"."""
    items = [concat(lit(f"{name}="), name) if tagged else col(name) for name in fields]
    return sort_array(array_distinct(array_compact(array(*items))))


def extract_item_value(item: Column, field: str) -> Column:
    """Return the value of a tagged item if it belongs to ``field``, otherwise null."""
    return when(item.startswith(f"{field}="), substr(item, lit(len(field) + 2)))


def is_frequent(count: Column, total: Column, min_support: float) -> Column:
    """Return whether ``count`` is at least ``min_support`` times ``total``, using exact arithmetic."""
    threshold = Fraction(str(min_support))
    return (
        count.cast("decimal(38, 0)") * threshold.denominator
        >= total.cast("decimal(38, 0)") * threshold.numerator
    )


def weighted_baskets(
    incidents: DataFrame,
    min_support: float = MIN_SUPPORT,
    fields: Sequence[str] = BASKET_FIELDS,
    by: Sequence[str] = (),
    tagged: bool = False,
) -> DataFrame:
    """Return each group's distinct baskets as ``by``, ``items`` and an ``incidents`` count.

    Items below ``min_support`` in every group are pruned, since no frequent itemset can contain them.
    Every incident is still counted, even if its basket ends up empty.
    """
    rows = incidents.select(*by, *feature_columns(fields))
    term_lookup = checkpointed(_candidate_spellings(rows, min_support, fields, by))
    counts = _count_by_terms(rows, term_lookup, fields, by)
    baskets = normalize_text_columns(
        counts.select(*by, basket(fields, tagged).alias("items"), "incidents")
    )
    # Tagged items include their field name, so tagged baskets only need re-aggregating if normalization merges groups.
    return checkpointed(baskets if tagged and not by else summed(baskets, *by, "items"))


def explode_subsets(
    baskets: DataFrame, name: str, sizes: Sequence[int] = ()
) -> DataFrame:
    """Return one row per non-empty subset of ``items``, preserving item order and optionally limited to ``sizes``."""
    masks = explode(expr("sequence(1, shiftleft(1, size(items)) - 1)"))
    subset = F.filter("items", lambda _, index: getbit("_mask", index) == 1)
    masked = baskets.filter(F.size("items") >= min(sizes, default=1)).withColumn(
        "_mask", masks
    )
    if sizes:
        masked = masked.filter(bit_count("_mask").isin(*sizes))
    return masked.withColumn(name, subset).drop("_mask")


def frequent_itemsets(
    baskets: DataFrame, min_support: float = MIN_SUPPORT, by: Sequence[str] = ()
) -> DataFrame:
    """Mine :func:`weighted_baskets`, returning ``by``, ``items``, ``freq`` and the group's ``total`` basket count.

    Nearly all large subsets are infrequent and gain little from map-side aggregation. After single
    items and pairs, sizes are therefore counted one level at a time, using the previous level to prune
    candidates (Apriori). With six fields, a group has at most 20 / ``min_support`` frequent itemsets
    per level, regardless of table size.
    """
    baskets = checkpointed(with_total(repartition_small_scan(baskets, "items"), by))
    candidates = explode_subsets(baskets, "items", [1, 2])
    size = 2
    levels = []
    while True:
        counts = summed(candidates, *by, "items", "total", name="freq")
        observation = Observation()
        frequent = counts.filter(is_frequent(col("freq"), col("total"), min_support))
        levels.append(
            checkpointed(
                frequent.observe(
                    observation, estimate_size_bytes(frequent).alias("bytes")
                )
            )
        )
        if not (level_bytes := observation.get["bytes"]):
            return reduce(DataFrame.union, levels).select(*by, "items", "freq", "total")
        size += 1
        candidates = explode_subsets(baskets, "items", [size])
        if fits_broadcast(levels[-1], level_bytes):
            candidates = _prune_candidates(candidates, levels[-1], by)


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the itemsets that have no frequent superset. ``itemsets`` must contain all frequent itemsets."""
    itemsets = checkpointed(itemsets)
    exploded = itemsets.select("items", explode("items").alias("item"))
    return itemsets.join(
        exploded.select(array_remove("items", col("item")).alias("items")),
        "items",
        "left_anti",
    )


def word_itemsets(incidents: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Mine frequent word sets (``items``, ``freq``) from descriptions that contain at least one word."""
    descriptions = counted(incidents, "descript")
    word_baskets = checkpointed(
        summed(descriptions, word_set(col("descript")).alias("items"))
    ).filter(F.size("items") > 0)
    return mine_itemsets_by_prefix(word_baskets, min_support)


def mine_itemsets_by_prefix(baskets: DataFrame, min_support: float) -> DataFrame:
    """Mine ``items`` and ``freq`` level by level from sorted baskets of any length, weighted by ``incidents``.

    For each frequent ``prefix``, the baskets containing it are projected onto the later items that are
    frequent extensions of that prefix. Identical suffixes are aggregated, so the cost scales with the
    number of frequent itemsets rather than the number of subsets per basket.
    """
    total = lit(summed(baskets).first()[0])
    projected = baskets.withColumn("prefix", array().cast("array<string>"))
    levels = []
    extended_prefix = array_append("prefix", col("item"))
    while not levels or not projected.isEmpty():
        counts = summed(
            projected.withColumn("item", explode("items")),
            "prefix",
            "item",
            name="freq",
        )
        frequent = checkpointed(
            counts.filter(is_frequent(col("freq"), total, min_support))
        )
        levels.append(frequent.select(extended_prefix.alias("items"), "freq"))

        extensions = frequent.groupBy("prefix").agg(
            collect_list("item").alias("followers")
        )
        pruned = lookup_join(projected, extensions, ["prefix"]).withColumn(
            "items", array_intersect("items", "followers")
        )
        exploded = pruned.select("*", posexplode("items").alias("place", "item"))
        suffix = F.slice("items", col("place") + 2, F.size("items"))
        projected = checkpointed(
            summed(
                exploded.filter(F.size(suffix) > 0),
                extended_prefix.alias("prefix"),
                suffix.alias("items"),
            )
        )
    return reduce(DataFrame.union, levels)


def _prune_candidates(
    candidates: DataFrame, frequent: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Keep the k-item ``candidates`` whose (k-1)-item prefix and suffix are both ``frequent`` in their group."""
    frequent_subsets = broadcast(frequent.select(*by, col("items").alias("_end")))
    for start in (1, 2):
        subset = F.slice("items", start, F.size("items") - 1)
        candidates = (
            candidates.withColumn("_end", subset)
            .join(frequent_subsets, [*by, "_end"])
            .drop("_end")
        )
    return candidates


def _count_by_terms(
    rows: DataFrame, term_lookup: DataFrame, fields: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count ``rows`` by the normalized terms of their ``fields``. Values missing from ``term_lookup`` become null.

    This shuffle grows with the table, so terms are shuffled as numeric IDs if a broadcast join can decode them.
    """
    lookup_bytes = term_lookup.agg(estimate_size_bytes(term_lookup)).first()[0]

    def map_field_values(df: DataFrame, mapping: DataFrame) -> DataFrame:
        for name in fields:
            joined = lookup_join(df, mapping.toDF(name, "_new"), [name], lookup_bytes)
            df = joined.drop(name).withColumnRenamed("_new", name)
        return df

    if not fits_broadcast(term_lookup, lookup_bytes):
        return counted(
            map_field_values(rows, term_lookup.select("spelling", "term")), *by, *fields
        )
    counts = counted(
        map_field_values(rows, term_lookup.select("spelling", "term_no")), *by, *fields
    )
    return map_field_values(counts, term_lookup.select("term_no", "term").distinct())


def _candidate_spellings(
    rows: DataFrame, min_support: float, fields: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return each raw ``spelling`` whose normalized ``term`` may be frequent, counting across all fields.

    Each term gets an arbitrary ``term_no``, which is nondeterministic until the result is checkpointed.
    """
    unpivoted = rows.unpivot(list(by), list(fields), "field", "spelling")
    counts = checkpointed(
        normalize_text_columns(
            counted(unpivoted, *by, "spelling").withColumn("term", col("spelling"))
        )
    )
    # Rows with null group keys form their own group, because a struct of nulls is a valid key.
    group_key = {"_group": struct(*by)} if by else {}
    terms = with_total(
        summed(counts.withColumns(group_key), *group_key, "term"), list(group_key)
    )
    candidate_terms = terms.filter(
        is_frequent(col("incidents") * len(fields), col("total"), min_support)
    )
    term_ids = (
        candidate_terms.select("term")
        .distinct()
        .withColumn("term_no", monotonically_increasing_id())
    )
    return (
        counts.join(term_ids, "term").select("spelling", "term", "term_no").distinct()
    )
