"""Format and write text reports. A report is a directory of part files, read in file name order."""

import json
import logging
from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    lit,
    regexp_replace,
    when,
)

from beatbook.core.folders import join_path, write_file

log = logging.getLogger(__name__)

# Fixed text for the prediction reports, and the number of decimal places for rounded report values.
PREDICTION_HEADER = "True Label,  Predicted Label"
ERROR_RATE_PREFIX = "Test Rate = "
TRAINING_TIME_TEMPLATE = "Classifier trained in {} seconds"
PREDICTION_TIME_TEMPLATE = "Prediction made in {} seconds"
TEST_ERROR_TEMPLATE = "Test error is {}"
BEST_PARAMS_TEMPLATE = "Best Error Rate = {error_rate}\nBest RegParam = {reg_param:g}\nBest Intercept = {intercept}\n"
DECIMALS = 4


def build_static_section(spark: SparkSession, *lines: str) -> DataFrame:
    """Build a report section from the given lines."""
    return spark.range(1, numPartitions=1).select(explode(lit(list(lines))))


def write_report(location: str, *sections: DataFrame) -> None:
    """Write single-column sections in order, overwriting any existing report.

    A union preserves partition order, so the sections can be written in parallel.
    """
    reduce(DataFrame.union, sections).write.mode("overwrite").text(location)


def write_reports_by(lines: DataFrame, partition_col: str, location: str) -> None:
    """Write the ``line`` column as one report per value of ``partition_col``, overwriting all existing reports.

    ``lines`` must be sorted, with ``partition_col`` as the leading sort key.
    """
    writer = (
        lines.select(partition_col, "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy(partition_col).text(location)


def write_summary(
    spark: SparkSession, output_dir: str, metrics: Mapping[str, Any]
) -> None:
    """Log the figures of a run and keep them as ``summary.json``."""
    log.info("%s: %s", output_dir, metrics)
    write_file(
        spark,
        join_path(output_dir, "summary.json"),
        json.dumps(metrics, indent=2) + "\n",
    )


def format_count_line(label: Column, count: Column) -> Column:
    """Format a count line, such as "Monday: 120"."""
    return concat_ws(": ", label, count)


def format_itemset(items: Column) -> Column:
    """Format an array of items as "{a, b}"."""
    return concat(lit("{"), array_join(items, ", "), lit("}"))


def format_rule_line(metric_name: str, value: Column) -> Column:
    """Format a rule line, such as "conf({a, b}=>{c})=0.134", without scientific notation."""
    formatted_value = regexp_replace(
        value.cast(f"decimal(9, {DECIMALS})").cast("string"), r"(?<=\d)0+$", ""
    )
    rule_sides = format_itemset(col("antecedent")), format_itemset(array("consequent"))
    return format_string(f"{metric_name}(%s=>%s)=%s", *rule_sides, formatted_value)


def format_match_line(
    is_match: Column, true_category: Column, predicted_category: Column
) -> Column:
    """Format a prediction result line, such as "False: Break-in, Street Brawl"."""
    match_text = when(is_match, "True").otherwise("False")
    return concat_ws(
        ": ", match_text, concat_ws(", ", true_category, predicted_category)
    )
