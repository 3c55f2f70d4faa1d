"""Spatial aggregations of incidents by street, intersection, grid cell and hotspot region."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    when,
)

from beatbook.core.components import find_component_roots
from beatbook.core.frames import checkpointed
from beatbook.core.joins import lookup_join, with_group_aggregates
from beatbook.core.ranking import with_global_row_number
from beatbook.functions.measures import weighted_mode
from beatbook.functions.places import (
    CELLS_PER_DEGREE,
    grid_cell,
    has_valid_coordinates,
    extract_streets,
)
from beatbook.operators.counting import counted, summed, count_by_normalized_keys

# Cell ids pack cell_x in the high bits and cell_y, offset to be positive, in the low bits, so they sort by (x, y).
CELL_Y_BITS = 32
CELL_Y_OFFSET = 1 << (CELL_Y_BITS - 1)

LABEL_PROPAGATION_PASSES = 2


def street_frequency(incidents: DataFrame) -> DataFrame:
    """Count ``mentions`` per street. An intersection counts toward both of its streets."""
    mentions = count_by_normalized_keys(incidents, "address").withColumn(
        "street", explode(extract_streets(col("address")))
    )
    return summed(mentions, "street", name="mentions")


def crossing_frequency(incidents: DataFrame) -> DataFrame:
    """Return the count and top category per intersection of two distinct streets, ignoring street order."""
    street_pair = sort_array(extract_streets(col("address")))
    address_counts = count_by_normalized_keys(
        incidents.filter(col("address").contains("/")), "address", "category"
    )
    intersections = address_counts.withColumns(
        {"street_a": get(street_pair, 0), "street_b": get(street_pair, 1)}
    )
    counts = summed(
        intersections.filter(col("street_a") != col("street_b")),
        "street_a",
        "street_b",
        "category",
    )
    return _with_top_category(counts, "street_a", "street_b")


def district_conflicts(incidents: DataFrame) -> DataFrame:
    """Find addresses recorded in multiple districts, with the most common district and the incident count outside it."""
    counts = count_by_normalized_keys(incidents, "address", "pd_district").dropna()
    addresses = counts.groupBy("address").agg(
        count("*").alias("districts"),
        weighted_mode("pd_district").alias("usual_district"),
        F.sum("incidents").alias("incidents"),
        (F.sum("incidents") - F.max("incidents")).alias("elsewhere"),
    )
    return addresses.filter(col("districts") > 1)


def address_concentration(
    incidents: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90, 100)
) -> DataFrame:
    """Count the top ``addresses`` needed to cover each ``pct`` of the incidents.

    ``least_incidents`` is the count of the last address included. Addresses with equal counts are
    ranked as one tier, so n incidents produce at most about sqrt(2n) tiers.
    """
    tiers = (
        count_by_normalized_keys(incidents, "address")
        .dropna()
        .groupBy("incidents")
        .agg(count("*").alias("addresses"))
    )
    tiers = tiers.withColumn("covered", col("incidents") * col("addresses"))
    order = [desc("incidents")]
    ranked = with_global_row_number(
        with_global_row_number(tiers, order, "busier", size="addresses"),
        order,
        "covered_before",
        size="covered",
    )
    target_count = ceil(
        col("pct") * ranked.agg(F.sum("covered").cast("decimal(20, 0)")).scalar() / 100
    ).cast("bigint")
    remaining = target_count - col("covered_before")
    targets = ranked.withColumn("pct", explode(lit(list(percents)))).withColumn(
        "missing", remaining
    )
    return targets.filter(col("missing").between(1, col("covered"))).select(
        "pct",
        (col("busier") + ceil(col("missing") / col("incidents"))).alias("addresses"),
        col("incidents").alias("least_incidents"),
    )


def grid_hotspots(
    incidents: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return each non-empty cell's count, 3x3 neighborhood count (``nearby``) and top category."""
    counts = count_by_normalized_keys(
        incidents.filter(has_valid_coordinates()),
        *grid_cell(cells_per_degree),
        "category",
    )
    neighbor_pairs = (
        _with_top_category(counts, "cell_x", "cell_y")
        .withColumn("to_x", explode(_neighbor_range("cell_x")))
        .withColumn("to_y", explode(_neighbor_range("cell_y")))
    )
    is_same_cell = (col("to_x") == col("cell_x")) & (col("to_y") == col("cell_y"))
    cells = neighbor_pairs.groupBy("to_x", "to_y").agg(
        F.max(when(is_same_cell, col("incidents"))).alias("incidents"),
        F.sum("incidents").alias("nearby"),
        F.max(when(is_same_cell, col("top_category"))).alias("top_category"),
    )
    return cells.dropna(subset="incidents").withColumnsRenamed(
        {"to_x": "cell_x", "to_y": "cell_y"}
    )


def hotspot_regions(
    incidents: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Group cells with at least the mean count into regions connected by a side or corner.

    A region is identified by its minimum cell. A few label propagation passes over the grid's rows and
    columns first merge cells into patches, leaving a much smaller graph for connected components.
    """
    cell_counts = checkpointed(
        counted(incidents.filter(has_valid_coordinates()), *grid_cell(cells_per_degree))
    )
    dense_cells = cell_counts.filter(
        col("incidents") >= cell_counts.agg(avg("incidents")).scalar()
    )

    cells = dense_cells.withColumn(
        "patch", shiftleft("cell_x", CELL_Y_BITS) + col("cell_y") + CELL_Y_OFFSET
    )
    for _ in range(LABEL_PROPAGATION_PASSES):
        cells = _propagate_min_label(
            _propagate_min_label(cells, "cell_y", along="cell_x"),
            "cell_x",
            along="cell_y",
        )
    cells = checkpointed(cells)

    # The last pass merged neighbors within each grid column, so patches can only be adjacent across columns.
    east_neighbors = cells.select(
        (col("cell_x") + 1).alias("cell_x"),
        explode(_neighbor_range("cell_y")).alias("cell_y"),
        col("patch").alias("western_patch"),
    )
    roots = find_component_roots(
        cells.join(east_neighbors, ["cell_x", "cell_y"]).select(
            "patch", "western_patch"
        )
    )
    labeled = lookup_join(cells, roots.toDF("patch", "root"), ["patch"]).withColumn(
        "region", coalesce("root", "patch")
    )

    region_aggs = {
        "region_cells": (F.sum, lit(1)),
        "region_incidents": (F.sum, "incidents"),
    }
    return with_group_aggregates(labeled, ["region"], region_aggs).select(
        *cell_counts.columns,
        shiftright("region", CELL_Y_BITS).alias("region_x"),
        (pmod("region", lit(1 << CELL_Y_BITS)) - CELL_Y_OFFSET).alias("region_y"),
        *region_aggs,
    )


def _propagate_min_label(cells: DataFrame, partition_col: str, along: str) -> DataFrame:
    """Label each contiguous run in a grid row or column with its minimum patch id. Grid width bounds the window size."""
    run_id = col(along) - row_number().over(
        Window.partitionBy(partition_col).orderBy(along)
    )
    min_patch = F.min("patch").over(Window.partitionBy(partition_col, "run"))
    return cells.withColumn("run", run_id).withColumn("patch", min_patch).drop("run")


def _neighbor_range(axis: str) -> Column:
    return sequence(col(axis) - 1, col(axis) + 1)


def _with_top_category(counts: DataFrame, *group_cols: str) -> DataFrame:
    top_category = weighted_mode("category").alias("top_category")
    return counts.groupBy(*group_cols).agg(
        F.sum("incidents").alias("incidents"), top_category
    )
