"""Incrementally maintained frequent itemsets over the incident feed.

Counts are kept for every single item and for every combination of items that have ever been frequent.
A frequent itemset contains only frequent items, so it is always among those combinations, and each
batch only updates the counts affected by its own incidents. The stored incidents are rescanned only
when an item first becomes frequent, to backfill the combinations that contain it.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    arrays_overlap,
    col,
    explode,
    lit,
    size,
    transform,
)

from beatbook.core.frames import repartition_small_scan, checkpointed, stage_to_disk
from beatbook.functions.constants import typed_literal
from beatbook.functions.features import feature_columns
from beatbook.models.training import collect_for_model
from beatbook.operators.counting import summed, count_by_normalized_keys
from beatbook.operators.feed import STATE_TABLE_PARTITIONS, FeedCounts
from beatbook.operators.itemsets import (
    BASKET_FIELDS,
    MIN_SUPPORT,
    basket,
    is_frequent,
    explode_subsets,
)
from beatbook.sources.tables import COUNTED_FIELDS


class IncrementalItemsets(FeedCounts):
    """Persisted counts by ``items``: tracked combinations, plus separate rows for single items and the empty set."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        min_support: float = MIN_SUPPORT,
        parts: int = STATE_TABLE_PARTITIONS,
    ):
        key_schema = "items array<string>, is_combination boolean"
        super().__init__(
            spark, state_dir, COUNTED_FIELDS, key_schema, self._corrections, parts
        )
        self._min_support = min_support

    def frequent(self) -> DataFrame:
        """Return the current frequent itemsets: ``items``, ``freq`` and the ``total`` basket count."""
        itemsets = self._frequent(self.counts.read()).filter("is_combination")
        return checkpointed(
            itemsets.select("items", col("incidents").alias("freq"), "total")
        )

    def _corrections(self, changes: DataFrame) -> DataFrame:
        baskets = stage_to_disk(_build_baskets(changes))
        singletons_and_empty = array_append(
            transform("items", lambda item: array(item)), array().cast("array<string>")
        )
        item_deltas = summed(
            baskets.withColumn("items", explode(singletons_and_empty)),
            "items",
            lit(False).alias("is_combination"),
        )
        item_deltas = stage_to_disk(item_deltas)

        stored_counts = self.counts.read().filter(size("items") <= 1)
        tracked_items = _collect_items(stored_counts.filter("is_combination"))
        updated_counts = summed(
            stored_counts.filter(~col("is_combination")).union(item_deltas),
            "items",
            "is_combination",
        )
        newly_frequent = _collect_items(self._frequent(updated_counts)) - tracked_items

        deltas = item_deltas.union(_count_combinations(baskets, tracked_items))
        if newly_frequent:
            all_baskets = _build_baskets(
                self.states.incidents().withColumn("weight", lit(1))
            )
            has_new_item = arrays_overlap(
                "items", typed_literal(sorted(newly_frequent), "array<string>")
            )
            deltas = deltas.union(
                _count_combinations(all_baskets, tracked_items | newly_frequent).filter(
                    has_new_item
                )
            )
        return deltas

    def _frequent(self, counts: DataFrame) -> DataFrame:
        counts = counts.withColumn(
            "total", summed(counts.filter(size("items") == 0)).scalar()
        )
        has_incidents = col("incidents") > 0
        return counts.filter(
            has_incidents
            & is_frequent(col("incidents"), col("total"), self._min_support)
        )


def _build_baskets(changes: DataFrame) -> DataFrame:
    counts = count_by_normalized_keys(
        changes, *feature_columns(BASKET_FIELDS), weight="weight"
    )
    return counts.select(basket().alias("items"), "incidents")


def _count_combinations(baskets: DataFrame, items: Collection[str]) -> DataFrame:
    relevant_items = array_intersect(
        "items", typed_literal(sorted(items), "array<string>")
    ).alias("items")
    subsets = explode_subsets(
        repartition_small_scan(checkpointed(summed(baskets, relevant_items))), "items"
    )
    return summed(subsets, "items", lit(True).alias("is_combination"))


def _collect_items(singletons: DataFrame) -> set[str]:
    return {
        item
        for (item,) in collect_for_model(
            singletons.select(explode("items")), "frequent items"
        )
    }
