"""K-means clustering of incident locations."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    expr,
    get,
    struct,
)

from beatbook.core.frames import checkpointed, create_local_df
from beatbook.functions.constants import typed_literal
from beatbook.functions.places import has_valid_coordinates
from beatbook.models.training import repartition_deterministically
from beatbook.operators.counting import counted
from beatbook.operators.splits import SEED

NUM_CLUSTERS = 10
ASSIGNMENT_TASKS = 4

# Centroids have converged once moving them to their cluster means would cut the cost by at most this fraction.
CONVERGENCE_TOLERANCE = 0.002
MAX_SETTLING_PASSES = 200

Point = tuple[float, float]


def location_clusters(
    incidents: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Return one row per centroid, west to east, with its ``incidents`` count and total ``squared_distance``.

    Points are deduplicated and weighted by incident count, so a high-volume address is a single row.
    """
    points = checkpointed(counted(incidents.filter(has_valid_coordinates()), "x", "y"))
    num_points = points.count()
    if num_points <= num_clusters:
        centroids = [(point.x, point.y) for point in points.collect()]
    else:
        partitioned = repartition_deterministically(
            points, num_points, ASSIGNMENT_TASKS
        )
        vectors = partitioned.select(
            array_to_vector(array("x", "y")).alias("features"), "incidents"
        )
        model = KMeans(k=num_clusters, weightCol="incidents", seed=seed).fit(vectors)
        centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    clusters = _refine_clusters(points, centroids, num_clusters) if centroids else []
    return create_local_df(
        incidents.sparkSession,
        [
            (number, *cluster.centre, cluster.incidents, cluster.cost)
            for number, cluster in enumerate(clusters, 1)
        ],
        "cluster_no int, centre_x double, centre_y double, incidents bigint, squared_distance double",
    )


def _refine_clusters(
    points: DataFrame, centroids: list[Point], num_clusters: int
) -> list[Row]:
    """Iterate to convergence, since MLlib may stop early, and reseed empty clusters from the farthest points."""
    for _ in range(MAX_SETTLING_PASSES):
        clusters = _summarize_clusters(points, centroids)
        active_centroids = [tuple(c.centre) for c in clusters]
        outliers = sorted(
            (c.farthest for c in clusters if c.farthest.distance > 0), reverse=True
        )
        if len(clusters) < num_clusters and outliers:
            centroids = active_centroids + [
                (point.x, point.y) for point in outliers[: num_clusters - len(clusters)]
            ]
            continue
        centroids = [
            (x + c.pull_x, y + c.pull_y)
            for (x, y), c in zip(active_centroids, clusters)
        ]
        cost_reduction = sum(
            c.incidents * (c.pull_x**2 + c.pull_y**2) for c in clusters
        )
        if (
            centroids == active_centroids
            or cost_reduction <= CONVERGENCE_TOLERANCE * sum(c.cost for c in clusters)
        ):
            return clusters
    raise RuntimeError(
        f"the centres have not settled after {MAX_SETTLING_PASSES} passes; try another seed"
    )


def _summarize_clusters(points: DataFrame, centroids: list[Point]) -> list[Row]:
    """Assign each point to its nearest centroid (the first on ties) and aggregate each non-empty cluster."""
    centroids = sorted(set(centroids))
    distances = array(
        *(expr(f"pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2)") for x, y in centroids)
    )
    nearest = get(
        typed_literal(centroids, "array<array<double>>"),
        array_position(distances, array_min(distances)) - 1,
    )
    weight = col("incidents")
    assigned = points.withColumns({"centre": nearest, "distance": array_min(distances)})
    cluster_stats = assigned.groupBy("centre").agg(
        F.sum(weight).alias("incidents"),
        F.sum(weight * col("distance")).alias("cost"),
        (F.sum(weight * (col("x") - get("centre", 0))) / F.sum(weight)).alias("pull_x"),
        (F.sum(weight * (col("y") - get("centre", 1))) / F.sum(weight)).alias("pull_y"),
        F.max(struct("distance", "x", "y")).alias("farthest"),
    )
    return sorted(cluster_stats.collect())
