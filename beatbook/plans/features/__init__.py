"""Feature preparation for the classifiers: profiling, dictionaries, encoding and train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.core.frames import repartition_small_scan
from beatbook.jobs import encoding
from beatbook.operators import profiling
from beatbook.operators.dictionaries import feature_values
from beatbook.plans.running import run_job
from beatbook.sources.tables import load


def classifier_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each incident's normalized category and candidate features, for modeling in other tools."""
    incidents = repartition_small_scan(load(spark, warehouse, "incidents"))
    return feature_values(
        incidents, ["category", *profiling.CANDIDATE_FEATURES], "incident_id"
    )


def feature_cardinality(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile the distinct values, nulls, rare values and skew of each categorical feature."""
    return profiling.cardinality(load(spark, warehouse, "incidents"))


def feature_split_gain(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each candidate feature's Gini gain and information gain with respect to the category."""
    return profiling.split_gain(load(spark, warehouse, "incidents"))


def feature_drift(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure per-feature drift between the training incidents and new reports."""
    return profiling.drift(
        load(spark, warehouse, "incidents"),
        load(spark, warehouse, "unlabeled_incidents"),
    )


def feature_dictionaries(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build deterministic value-to-code dictionaries for the four features and the category."""
    return run_job(encoding.save_dictionaries, spark, warehouse, "incidents")


def encode_dataset_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Encode each complete record in the CSV exports as five numeric codes."""
    return run_job(encoding.encode_exports, spark, warehouse, "incident_lines")


def encode_with_code_book(spark: SparkSession, warehouse: str) -> DataFrame:
    """Encode incidents with the existing code book, rejecting those with an unknown category."""
    return run_job(
        encoding.encode_incidents, spark, warehouse, "incidents", "code_book"
    )


def decode_encoded_dataset(spark: SparkSession, warehouse: str) -> DataFrame:
    """Decode the encoded dataset's numeric codes back to names."""
    return run_job(
        encoding.decode_dataset, spark, warehouse, "encoded_lines", "code_book"
    )


def split_train_test(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return a reproducible random 60/40 train/test split of the incidents."""
    return run_job(encoding.split_at_random, spark, warehouse, "incidents")


def split_exact_size(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return a reproducible random split with exactly 70% of the incidents in the training set."""
    return run_job(encoding.split_exactly, spark, warehouse, "incidents")
