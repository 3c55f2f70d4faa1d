"""Training and inference for MLlib classifiers on categorical features.

Incidents are aggregated into cells: distinct combinations of feature values and category, weighted
by their counts. Grouping rare addresses together bounds the number of cells regardless of table size,
so the table is scanned twice and iterative fitting runs only on the cells. Likewise, inference scores
each distinct feature combination once and joins the predictions back to the rows.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from beatbook.core.folders import join_path, read_file, write_file
from beatbook.core.frames import repartition_small_scan, checkpointed, stage_to_disk
from beatbook.core.joins import lookup_join
from beatbook.core.session import run_concurrently
from beatbook.functions.constants import typed_literal
from beatbook.models.training import class_index, collect_for_model
from beatbook.operators.counting import counted, summed
from beatbook.operators.itemsets import is_frequent

# Addresses below this fraction of the training incidents are rare, leaving at most 1,000 frequent ones.
RARE_SHARE = 0.001

# Each task receives every tree it evaluates, so forests are scored in groups of about this many nodes.
NODES_PER_PANEL = 150_000

MEMBER_TYPES = {
    model.__name__: model
    for model in (
        DecisionTreeClassificationModel,
        RandomForestClassificationModel,
        LogisticRegressionModel,
    )
}


@dataclass(frozen=True)
class Vocabulary:
    """The feature values and categories known to a model, in descending order of frequency.

    A value's slot is its index in the list. Rare addresses, and unseen or null values of any
    feature, share one extra index at the end.
    """

    terms: dict[str, list[str]]
    categories: list[str]

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        weight: str | None,
        rare_share: float,
    ) -> "Vocabulary":
        """Build a vocabulary from ``examples``, excluding addresses with a relative frequency below ``rare_share``."""
        columns = ["category", *features]
        unpivoted = examples.unpivot(
            [weight] if weight else [], columns, "feature", "term"
        )
        counts = checkpointed(
            counted(unpivoted, "feature", "term", weight=weight)
        ).dropna()
        total = summed(counts.filter(col("feature") == "category")).scalar()
        filtered_counts = counts.filter(
            (col("feature") != "address")
            | is_frequent(col("incidents"), total, rare_share)
        )
        rows = sorted(
            collect_for_model(filtered_counts, "classes and values"),
            key=lambda row: (-row.incidents, row.term),
        )
        terms = {
            name: [row.term for row in rows if row.feature == name] for name in columns
        }
        return cls(categories=terms.pop("category"), terms=terms)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Vocabulary":
        """Load a vocabulary written by :meth:`save`."""
        return cls(**json.loads(read_file(spark, join_path(folder, "vocabulary.json"))))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the vocabulary as human-readable JSON."""
        write_file(
            spark,
            join_path(folder, "vocabulary.json"),
            json.dumps(asdict(self), ensure_ascii=False, indent=1),
        )

    @property
    def slots(self) -> list[str]:
        """The names of the index columns added by :meth:`with_slots`."""
        return [f"{feature}_slot" for feature in self.terms]

    def with_slots(self, rows: DataFrame) -> DataFrame:
        """Add an index column for each feature, marked as nominal for MLlib."""
        for (feature, terms), index_col in zip(self.terms.items(), self.slots):
            rows = StringIndexerModel.from_labels(
                terms, feature, index_col, handleInvalid="keep"
            ).transform(rows)
        return rows

    def with_vectors(self, indexed_df: DataFrame, one_hot: bool = False) -> DataFrame:
        """Assemble the index columns into MLlib's ``features`` vector, optionally one-hot encoded."""
        input_cols = self.slots
        if one_hot:
            input_cols = [f"{index_col}_indicators" for index_col in self.slots]
            encoder = OneHotEncoder(
                inputCols=self.slots, outputCols=input_cols, dropLast=False
            )
            indexed_df = encoder.fit(indexed_df).transform(indexed_df)
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            indexed_df
        )


class TrainingCells:
    """Training examples aggregated into weighted cells: feature indices, ``class_no`` and an ``incidents`` count."""

    def __init__(
        self,
        examples: DataFrame,
        features: Sequence[str],
        weight: str | None = None,
        rare_share: float = RARE_SHARE,
    ):
        self.vocabulary = Vocabulary.of(examples, features, weight, rare_share)
        index_cols = self.vocabulary.slots
        categories = self.vocabulary.categories
        counts = counted(
            self.vocabulary.with_slots(examples), *index_cols, "category", weight=weight
        )
        class_no = class_index(
            typed_literal(categories, "array<string>"), "category", len(categories)
        )
        self.cells = checkpointed(counts.select(*index_cols, class_no, "incidents"))
        self.count, self.incidents = self.cells.agg(
            count("*"), F.sum("incidents")
        ).first()


@dataclass(frozen=True)
class Classifier:
    """A vocabulary and a soft-voting ensemble of MLlib models, which is empty if there was nothing to train on."""

    vocabulary: Vocabulary
    members: Sequence[ProbabilisticClassificationModel]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        """Load a classifier written by :meth:`save`."""
        model_types = json.loads(read_file(spark, join_path(folder, "members.json")))
        loaders = (
            partial(MEMBER_TYPES[name].load, path)
            for name, path in zip(model_types, list_member_model_folders(spark, folder))
        )
        return cls(Vocabulary.load(spark, folder), run_concurrently(spark, loaders))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the models and vocabulary as a self-contained artifact, overwriting any previous version."""
        write_file(
            spark,
            join_path(folder, "members.json"),
            json.dumps([type(model).__name__ for model in self.members]),
        )
        members_with_paths = zip(self.members, list_member_model_folders(spark, folder))
        run_concurrently(
            spark,
            [
                partial(member.write().overwrite().save, path)
                for member, path in members_with_paths
            ],
        )
        self.vocabulary.save(spark, folder)

    def predict(self, rows: DataFrame, name: str = "predicted") -> DataFrame:
        """Add a column with the most probable training category for each row."""
        if not self.members:
            return rows.withColumn(name, lit(None).cast("string"))
        return self._answered(rows, name, [])

    def suggest(self, rows: DataFrame) -> DataFrame:
        """Add the ``predicted`` category and its ``probability``."""
        if not self.members:
            return self.predict(rows).withColumn(
                "probability", lit(None).cast("double")
            )
        return self._answered(
            rows, "predicted", [array_max("chances").alias("probability")]
        )

    def assess(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``p_category``, the probability of the true category (0 if unseen in training)."""
        if not self.members:
            return self.predict(rows).withColumn("p_category", lit(0.0))
        true_class_probability = get(
            "chances", array_position(self._categories(), col("category")) - 1
        )
        predictions = self._answered(rows, "predicted", ["chances"])
        return predictions.withColumn(
            "p_category", coalesce(true_class_probability, lit(0.0))
        ).drop("chances")

    def _categories(self) -> Column:
        return typed_literal(self.vocabulary.categories, "array<string>")

    def _answered(
        self, rows: DataFrame, name: str, extra_cols: Sequence[str | Column]
    ) -> DataFrame:
        index_cols = self.vocabulary.slots
        indexed_df = self.vocabulary.with_slots(rows)
        scored_df = self._voted(checkpointed(indexed_df.select(index_cols).distinct()))
        predicted_category = get(
            self._categories(), array_position("chances", array_max("chances")) - 1
        )
        probabilities = transform("votes", lambda p: p / len(self.members))
        predictions = scored_df.withColumn("chances", probabilities).withColumn(
            name, predicted_category
        )
        return lookup_join(
            indexed_df,
            checkpointed(predictions.select(*index_cols, name, *extra_cols)),
            index_cols,
        ).drop(*index_cols)

    def _voted(self, combinations: DataFrame) -> DataFrame:
        """Score each feature combination, summing the members' probabilities per category into ``votes``."""
        spark = combinations.sparkSession
        index_cols = self.vocabulary.slots
        num_nodes = sum(getattr(member, "totalNumNodes", 1) for member in self.members)
        num_groups = min(math.ceil(num_nodes / NODES_PER_PANEL), len(self.members))
        if num_groups == 1:
            return self._voted_by(
                self.members, repartition_small_scan(combinations, *index_cols)
            )
        repartitioned_df = combinations.repartition(
            math.ceil(spark.sparkContext.defaultParallelism / num_groups), *index_cols
        )

        def score_group(group_index: int) -> DataFrame:
            return stage_to_disk(
                self._voted_by(
                    self.members[group_index::num_groups], repartitioned_df
                ).withColumn("panel", lit(group_index))
            )

        scored_df = reduce(
            DataFrame.union,
            run_concurrently(
                spark,
                [
                    partial(score_group, group_index)
                    for group_index in range(num_groups)
                ],
            ),
        )
        ordered_votes = sort_array(collect_list(struct("panel", "votes")))["votes"]
        return scored_df.groupBy(index_cols).agg(self._summed(ordered_votes))

    def _voted_by(
        self,
        members: Sequence[ProbabilisticClassificationModel],
        combinations: DataFrame,
    ) -> DataFrame:
        scored_df = self.vocabulary.with_vectors(
            combinations, one_hot=isinstance(members[0], LogisticRegressionModel)
        )
        probability_cols = [f"vote_{i}" for i in range(len(members))]
        for member, probability_col in zip(members, probability_cols):
            output_params = {
                member.probabilityCol: probability_col,
                member.rawPredictionCol: "",
                member.predictionCol: "",
            }
            scored_df = member.transform(scored_df, output_params)
        return scored_df.select(
            *self.vocabulary.slots,
            self._summed(array(*map(vector_to_array, probability_cols))),
        )

    def _summed(self, probability_arrays: Column) -> Column:
        zeros = array_repeat(lit(0.0), len(self.vocabulary.categories))
        total = aggregate(
            probability_arrays,
            zeros,
            lambda acc, x: zip_with(acc, x, lambda p, q: p + q),
        )
        return total.alias("votes")


def list_member_model_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the path of each MLlib model of the classifier saved in ``folder``."""
    num_members = len(json.loads(read_file(spark, join_path(folder, "members.json"))))
    return [join_path(folder, "members", str(i)) for i in range(1, num_members + 1)]
