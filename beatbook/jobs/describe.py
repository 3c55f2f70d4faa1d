"""Jobs that build the incident table, frequency reports and association rules from CSV exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, col, desc, size, sort_array

from beatbook.core.folders import join_path
from beatbook.core.frames import checkpointed, saved
from beatbook.core.session import run_concurrently
from beatbook.jobs.intake import export_records, read_exports
from beatbook.operators import frequency
from beatbook.operators.counting import normalize_text_columns
from beatbook.operators.itemsets import MIN_SUPPORT, frequent_itemsets, weighted_baskets
from beatbook.operators.rules import MIN_RULE_ITEMS, association_rules
from beatbook.sources import reports
from beatbook.sources.tables import COUNTED_FIELDS, INCIDENT_FIELDS


def ingest(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Load CSV exports into a typed table with normalized text, and quarantine malformed lines.

    Writes ``incidents`` and ``quarantine``. The summary accounts for every input line.
    """
    records, line_counts = export_records(
        read_exports(spark, exports), ["line_id", *INCIDENT_FIELDS], output
    )
    incidents_df = saved(
        normalize_text_columns(records), join_path(output, "incidents")
    )
    reports.write_summary(spark, output, {"lines": line_counts})
    return incidents_df


def report_frequencies(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Generate the eight frequency reports from CSV exports.

    Writes "entry: count" lines under ``reports``, and per-point counts to ``address_points``.
    """
    records, line_counts = export_records(
        read_exports(spark, exports), [*COUNTED_FIELDS, "x", "y"], output
    )
    entries = write_frequency_reports(records, output)
    reports.write_summary(spark, output, {"lines": line_counts})
    return entries


def report_rules(
    spark: SparkSession, exports: str, output: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine association rules from CSV exports.

    Writes the ``rules`` table and the text reports ``confidence_report`` and ``interest_report``.
    """
    records, line_counts = export_records(
        read_exports(spark, exports), COUNTED_FIELDS, output
    )
    rules = write_rule_reports(records, output, min_support)
    reports.write_summary(
        spark, output, {"lines": line_counts, "min_support": min_support}
    )
    return rules


def write_frequency_reports(incidents_df: DataFrame, output: str) -> DataFrame:
    """Write the incident frequency reports as text and as the ``entries`` table, and return the table."""
    point_counts = saved(
        frequency.point_counts(incidents_df), join_path(output, "address_points")
    )
    entries = saved(
        frequency.frequency_reports(incidents_df, point_counts),
        join_path(output, "entries"),
    )
    lines = entries.withColumn(
        "line", reports.format_count_line(col("entry"), col("incidents"))
    )
    reports.write_reports_by(
        lines.orderBy("report", "entry_no"), "report", join_path(output, "reports")
    )
    return entries


def write_rule_reports(
    incidents_df: DataFrame, output: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine association rules, write them as text and as the ``rules`` table, and return the table."""
    spark = incidents_df.sparkSession
    itemsets = checkpointed(
        frequent_itemsets(weighted_baskets(incidents_df, min_support), min_support)
    )
    rules = saved(association_rules(itemsets), join_path(output, "rules"))

    rule_itemsets = itemsets.filter(size("items") >= MIN_RULE_ITEMS).orderBy(
        desc("freq"), "items"
    )
    itemset = sort_array(array_append("antecedent", col("consequent")))
    sorted_rules = rules.orderBy(desc("freq"), itemset, "consequent")
    confidence_sections = (
        rule_itemsets.select(
            reports.format_count_line(reports.format_itemset(col("items")), col("freq"))
        ),
        reports.build_static_section(spark, ""),
        sorted_rules.select(reports.format_rule_line("conf", col("confidence"))),
    )
    interest_lines = sorted_rules.select(
        reports.format_rule_line("interest", col("interest"))
    )
    run_concurrently(
        spark,
        [
            partial(
                reports.write_report,
                join_path(output, "confidence_report"),
                *confidence_sections
            ),
            partial(
                reports.write_report,
                join_path(output, "interest_report"),
                interest_lines,
            ),
        ],
    )
    return rules
