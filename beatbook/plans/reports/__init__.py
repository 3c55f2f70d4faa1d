"""Incident counts by category, district, resolution and time."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.jobs import describe
from beatbook.operators import breakdowns, frequency, timelines
from beatbook.plans.running import run_job
from beatbook.sources.tables import load


def frequency_reports_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build the eight standard frequency reports from the CSV exports and return their entries."""
    return run_job(describe.report_frequencies, spark, warehouse, "incident_lines")


def category_frequency(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count stored incidents per category, in descending order of count."""
    return frequency.frequency(load(spark, warehouse, "incidents"), "category")


def district_frequency(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count stored incidents per district, in descending order of count."""
    return frequency.frequency(load(spark, warehouse, "incidents"), "pd_district")


def resolution_frequency(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count stored incidents per resolution, in descending order of count."""
    return frequency.frequency(load(spark, warehouse, "incidents"), "resolution")


def weekday_frequency(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count stored incidents per reported weekday, ordered Monday to Sunday."""
    return frequency.weekday_frequency(load(spark, warehouse, "incidents"))


def hour_bin_frequency(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count stored incidents by time of day, in one-, two- and three-hour bins."""
    return frequency.hour_bin_frequency(load(spark, warehouse, "incidents"))


def incident_count_cube(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count incidents by category, district, weekday, resolution and three-hour bin, with all subtotals."""
    return breakdowns.count_cube(load(spark, warehouse, "incidents"))


def weekday_hour_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each district's incident volume for all 168 hours of the week, for shift planning."""
    return breakdowns.weekday_hour_profile(load(spark, warehouse, "incidents"))


def district_category_interest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure how over- or under-represented each category is in each district."""
    return breakdowns.district_category_interest(load(spark, warehouse, "incidents"))


def resolution_rates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return resolution rates and types per category and district, compared with the citywide rate."""
    return breakdowns.resolution_rates(load(spark, warehouse, "incidents"))


def monthly_category_trend(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return monthly counts per category, with trailing 12-month figures and year-over-year change."""
    return timelines.monthly_trend(load(spark, warehouse, "incidents"))


def daily_district_spikes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find days on which a district's incident count was at least three times its baseline."""
    return timelines.daily_spikes(load(spark, warehouse, "incidents"))
