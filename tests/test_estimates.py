"""Check that estimates stay within their documented error bounds, even when sketch capacity is exceeded."""

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, lit, lower, year

from beatbook.core.session import configured
from beatbook.models.clusters import location_clusters
from beatbook.operators import estimates, itemsets
from beatbook.plans import places
from tests.helpers import query_warehouse, assert_results_equal, make_df, to_sorted_rows


@pytest.fixture(params=["warehouse", "awkward_warehouse"])
def any_warehouse(request):
    return request.getfixturevalue(request.param)


def make_skewed_incidents(spark, rows=150_000):
    """Build incidents with a skewed address distribution.

    About a third share one hot address. At the default size, one address is at the 0.2% threshold and another
    is just below it. All other addresses are unique.
    """
    return spark.range(rows).selectExpr(
        "id AS incident_id",
        "make_timestamp_ntz(2020 + id % 2, 1, 1, id % 5, 0, 0) AS ts",
        "if(id % 7 < 2, 'BRAWL', 'THEFT') AS category",
        "'Monday' AS day_of_week",
        "chr(65 + id % 4) AS pd_district",
        "CAST(NULL AS string) AS resolution",
        "CASE WHEN id < 300 THEN 'JUST' WHEN id < 599 THEN 'NOT QUITE' WHEN id % 3 = 0 THEN 'HOT' ELSE id || ' ST' END"
        " AS address",
    )


def test_distinct_address_estimates_are_within_tolerance_and_ignore_order_and_duplicates(
    spark,
):
    incidents_df = make_skewed_incidents(spark)
    exact_df = incidents_df.cube("category", year("ts")).agg(count_distinct("address"))
    estimated_rows = to_sorted_rows(
        estimates.distinct_addresses(incidents_df).drop("incidents")
    )
    assert [row[2] for row in estimated_rows] == pytest.approx(
        [row[2] for row in to_sorted_rows(exact_df)], rel=0.04
    )
    duplicated_df = incidents_df.union(
        incidents_df.withColumn("address", lower("address"))
    ).repartition(3)
    assert (
        to_sorted_rows(estimates.distinct_addresses(duplicated_df).drop("incidents"))
        == estimated_rows
    )


def test_early_heavy_hitters_are_not_evicted_by_a_long_tail(spark):
    heavy_hitters = to_sorted_rows(
        estimates.heavy_hitter_addresses(make_skewed_incidents(spark).coalesce(2))
    )
    assert heavy_hitters == [("Hot", 49_800, 150_000), ("Just", 300, 150_000)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_approx_heavy_hitter_counts_are_within_error_bounds(spark, partitions):
    heavy_hitters = to_sorted_rows(
        estimates.approx_heavy_hitter_addresses(
            make_skewed_incidents(spark).repartition(partitions)
        )
    )
    assert [(address, total) for address, _, total in heavy_hitters] == [
        ("Hot", 150_000),
        ("Just", 150_000),
    ]
    assert all(
        0 <= estimate - exact_count < 150
        for (_, estimate, _), exact_count in zip(heavy_hitters, (49_800, 300))
    )


def test_approx_heavy_hitters_use_a_single_scan(spark, small_warehouse, capsys):
    places.approx_heavy_addresses(spark, small_warehouse).explain()
    plan = capsys.readouterr().out
    assert plan.count("Scan ") == plan.count("FileScan parquet") == 1


def test_estimated_itemset_support_is_within_error_margin(spark):
    incidents_df = make_skewed_incidents(spark, rows=1_800_000)
    min_support = 0.015
    margin = 0.003
    exact_df = itemsets.frequent_itemsets(
        itemsets.weighted_baskets(incidents_df, 0.01), 0.01
    )
    exact_support = {
        tuple(items): freq / total for items, freq, total in to_sorted_rows(exact_df)
    }
    estimated_support = {
        tuple(items): support
        for items, support in to_sorted_rows(
            estimates.estimate_frequent_itemsets(incidents_df)
        )
    }
    assert {
        items for items in exact_support if exact_support[items] >= min_support + margin
    } <= set(estimated_support)
    assert (
        0
        < max(
            abs(support - exact_support[items])
            for items, support in estimated_support.items()
        )
        <= margin
    )


def test_sketches_from_many_tasks_merge_in_two_levels(spark, monkeypatch):
    monkeypatch.setattr(estimates, "TASKS_PER_MERGE", 2)
    incidents_df = make_skewed_incidents(spark, rows=400_000).withColumns(
        {"x": col("incident_id") / 4000, "y": lit(0.0)}
    )
    for _, axis, pct, count, coordinate in to_sorted_rows(
        estimates.coordinate_quantiles(incidents_df.repartition(7))
    ):
        assert (count, coordinate) == (
            100_000,
            pytest.approx(pct * (axis == "x"), abs=0.05),
        )
    assert to_sorted_rows(
        estimates.heavy_hitter_addresses(incidents_df.repartition(7))
    ) == [("Hot", 133_134, 400_000)]
    grand_total_row = to_sorted_rows(
        estimates.distinct_addresses(incidents_df.repartition(7))
    )[0]
    assert grand_total_row == (None, None, 400_000, pytest.approx(266_270, rel=0.04))


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_addresses",
        "approx_heavy_addresses",
        "approx_coordinate_quantiles",
    ],
)
def test_empty_partitions_do_not_affect_sketches(spark, small_warehouse, name):
    expected = getattr(places, name)(spark, small_warehouse).toArrow()
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"},
    ):
        assert_results_equal(getattr(places, name)(spark, small_warehouse), expected)


def test_location_clusters_raise_when_centroids_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr("beatbook.models.clusters.MAX_SETTLING_PASSES", 0)
    with pytest.raises(RuntimeError, match="not settled"):
        location_clusters(make_df(spark, "incidents", [{"x": 1.0, "y": 1.0}]))


def test_location_clusters_converge(spark, any_warehouse):
    points = query_warehouse(any_warehouse, "SELECT x, y FROM incidents").to_pandas()
    points = points.query("abs(x) <= 180 and abs(y) <= 90").to_numpy()
    clusters = (
        places.incident_location_clusters(spark, any_warehouse)
        .toPandas()
        .sort_values(["centre_x", "centre_y"])
    )
    squared_distances = (
        (points[:, None] - clusters[["centre_x", "centre_y"]].to_numpy()) ** 2
    ).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)

    assert list(clusters.cluster_no) == list(range(1, 11))
    assert list(clusters.incidents) == list(np.bincount(assignments))
    assert list(clusters.squared_distance) == pytest.approx(
        np.bincount(assignments, squared_distances.min(axis=1))
    )
    within_cluster_sse = clusters.incidents @ [
        points[assignments == cluster_index].var(axis=0).sum()
        for cluster_index in range(10)
    ]
    assert (
        0.99 * clusters.squared_distance.sum()
        <= within_cluster_sse
        < points.var(axis=0).sum() * len(points) / 4
    )


@pytest.mark.parametrize("distinct_points", [1, 4, 10])
def test_each_point_is_a_centroid_with_at_most_k_distinct_points(
    spark, distinct_points
):
    points = [(0.1 * i, 41.3) for i in range(distinct_points)]
    rows = [{"x": x, "y": y} for x, y in points] * 3
    expected = [
        (cluster_no, *point, 3, 0.0) for cluster_no, point in enumerate(points, 1)
    ]
    assert (
        to_sorted_rows(location_clusters(make_df(spark, "incidents", rows))) == expected
    )
