"""Incident location queries: addresses, streets and spatial aggregations."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.core.frames import repartition_small_scan
from beatbook.models.clusters import location_clusters
from beatbook.operators import estimates, frequency, places, timelines
from beatbook.sources.tables import load


def address_points(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return every address point with its incident count and rank, for the incident map."""
    return frequency.ranked_points(load(spark, warehouse, "incidents"))


def top_addresses(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top 25 address points by incident count, without computing a full ranking."""
    return frequency.top_points(
        frequency.point_counts(load(spark, warehouse, "incidents"))
    )


def top_addresses_per_category(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the top 25 address points per category and their share of its incidents."""
    return frequency.top_points_per_category(load(spark, warehouse, "incidents"))


def street_frequency(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count incidents per street. An intersection counts toward both of its streets."""
    return places.street_frequency(load(spark, warehouse, "incidents"))


def crossing_frequency(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the incident count and most common category per intersection, ignoring street order."""
    return places.crossing_frequency(load(spark, warehouse, "incidents"))


def address_concentration(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the minimum number of addresses that account for 10%, 25%, 50% and larger shares of incidents."""
    return places.address_concentration(load(spark, warehouse, "incidents"))


def address_district_conflicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find addresses recorded in multiple districts: boundary streets, or data errors that distort district reports."""
    return places.district_conflicts(load(spark, warehouse, "incidents"))


def address_repeat_intervals(spark: SparkSession, warehouse: str) -> DataFrame:
    """For each incident, compute the recency and frequency of prior incidents at the same address."""
    return timelines.repeat_intervals(
        repartition_small_scan(load(spark, warehouse, "incidents"))
    )


def grid_hotspots(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build a density map of counts per grid cell and its neighbourhood, with the most common category."""
    return places.grid_hotspots(load(spark, warehouse, "incidents"))


def hotspot_regions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge adjacent high-density grid cells into connected regions of arbitrary shape."""
    return places.hotspot_regions(load(spark, warehouse, "incidents"))


def incident_location_clusters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Cluster incident locations around ten centroids, for comparison with the districts."""
    return location_clusters(load(spark, warehouse, "incidents"))


def approx_distinct_addresses(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the distinct address count for each category, per year and overall."""
    return estimates.distinct_addresses(
        repartition_small_scan(load(spark, warehouse, "incidents"))
    )


def approx_heavy_addresses(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find heavy-hitter addresses (at least 0.2% of all incidents) without counting every address."""
    return estimates.approx_heavy_hitter_addresses(
        repartition_small_scan(load(spark, warehouse, "incidents"))
    )


def approx_coordinate_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate coordinate percentiles per district, for map bounds that are robust to outliers."""
    return estimates.coordinate_quantiles(
        repartition_small_scan(load(spark, warehouse, "incidents"))
    )
