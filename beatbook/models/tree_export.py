"""Export saved trees and forests as node tables and if/else text, with indices decoded to names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    col,
    concat,
    create_map,
    explode,
    format_string,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    repeat,
    reverse,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from beatbook.core.folders import join_path
from beatbook.core.frames import (
    repartition_small_scan,
    checkpointed,
    create_local_df,
    stage_to_disk,
)
from beatbook.functions.constants import typed_literal
from beatbook.models.categorical import Vocabulary, list_member_model_folders
from beatbook.sources.reports import format_itemset

NODE_SCHEMA = (
    "tree_no int, node_path string, feature string, left_terms array<string>, draws array<bigint>, "
    "incidents bigint, impurity double, predicted string"
)


def read_tree_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tree or forest saved in ``folder`` as one row per node. Trees are numbered from 1.

    ``node_path`` is "T" for a root, and children append "L" or "R". Incidents whose value of
    ``feature`` is in ``left_terms`` go left; all others, including rare and unseen values, go right.
    ``draws`` counts the training incidents that reach the node, per category in code-point order.
    """
    empty_df = create_local_df(spark, [], NODE_SCHEMA)
    data_paths = [
        join_path(model_dir, "data")
        for model_dir in list_member_model_folders(spark, folder)
    ]
    if not data_paths:
        return empty_df
    tree_no = (
        regexp_extract("_metadata.file_path", r"/(\d+)/data/[^/]*$", 1)
        .cast("int")
        .alias("tree_no")
    )
    raw_nodes = spark.read.parquet(*data_paths)
    raw_nodes = raw_nodes.select(
        "nodeData.*" if "nodeData" in raw_nodes.columns else "*", tree_no
    )
    if "leftChild" not in raw_nodes.columns:
        raise ValueError(f"the model in {folder} is neither a tree nor a forest")
    nodes = stage_to_disk(
        _decode_nodes(repartition_small_scan(raw_nodes), Vocabulary.load(spark, folder))
    )
    return nodes.join(_with_node_paths(nodes), ["tree_no", "id"]).select(
        empty_df.columns
    )


def format_trees(nodes: DataFrame) -> DataFrame:
    """Render each tree as if/else text, returning ordered (``tree_no``, ``line``) rows."""
    path = col("node_path")
    condition = format_string(
        "if %s in %s:", "feature", format_itemset(col("left_terms"))
    )
    prediction = format_string("predict %s (%d incidents)", "predicted", "incidents")
    # Sorting by path puts each if/else line directly before its subtree, and each leaf after its if/else line.
    branches = create_map(
        concat(path, lit("L")), condition, concat(path, lit("R")), lit("else:")
    )
    leaf = create_map(concat(path, lit(".")), prediction)
    line_cols = explode(when(col("feature").isNull(), leaf).otherwise(branches)).alias(
        "position", "text"
    )
    indent = repeat(lit("  "), length(path) - 1).alias("indent")
    lines = nodes.select("tree_no", indent, line_cols).orderBy("tree_no", "position")
    return lines.select("tree_no", concat("indent", "text").alias("line"))


def _decode_nodes(raw_nodes: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode feature, value and category indices. Swap children so the out-of-vocabulary bucket always goes right."""
    is_split = col("leftChild") >= 0
    left_indices = col("split.leftCategoriesOrThreshold").cast("array<int>")
    terms = get(
        typed_literal(list(vocabulary.terms.values()), "array<array<string>>"),
        "split.featureIndex",
    )
    should_swap = array_contains(left_indices, size(terms))
    right_indices = array_except(sequence(lit(0), size(terms)), left_indices)
    term_indices = when(should_swap, right_indices).otherwise(left_indices)
    children = array("leftChild", "rightChild")

    def get_elements(values: Column, indices: Column) -> Column:
        return transform(indices, lambda index: get(values, index))

    categories = vocabulary.categories
    category_order = typed_literal(
        sorted(range(len(categories)), key=categories.__getitem__), "array<int>"
    )
    node_size = aggregate("impurityStats", lit(0.0), lambda acc, count: acc + count)
    sum_squares = aggregate(
        "impurityStats", lit(0.0), lambda acc, count: acc + count * count
    )
    return raw_nodes.select(
        "tree_no",
        "id",
        when(is_split, when(should_swap, reverse(children)).otherwise(children)).alias(
            "children"
        ),
        get(lit(list(vocabulary.terms)), "split.featureIndex").alias("feature"),
        when(is_split, sort_array(get_elements(terms, term_indices))).alias(
            "left_terms"
        ),
        get_elements(col("impurityStats"), category_order)
        .cast("array<bigint>")
        .alias("draws"),
        node_size.cast("bigint").alias("incidents"),
        (1 - sum_squares / F.pow(node_size, 2)).alias("impurity"),
        get(
            typed_literal(categories, "array<string>"), col("prediction").cast("int")
        ).alias("predicted"),
    )


def _with_node_paths(nodes: DataFrame) -> DataFrame:
    """Compute each node's path from its root (id 0) by pointer jumping: each self-join doubles the resolved length."""
    children = nodes.select(
        "tree_no", col("id").alias("above"), posexplode("children").alias("side", "id")
    )
    edges = children.select(
        "tree_no", "id", "above", get(lit(["L", "R"]), "side").alias("node_path")
    )
    paths = checkpointed(
        edges.union(nodes.filter(col("id") == 0).select("tree_no", "id", "id", lit("")))
    )
    while not (unresolved := paths.filter(col("above") != 0)).isEmpty():
        extended = unresolved.join(
            paths.toDF("tree_no", "above", "further", "start"), ["tree_no", "above"]
        )
        extended = extended.select(
            "tree_no", "id", "further", concat("start", "node_path")
        )
        paths = checkpointed(paths.filter(col("above") == 0).union(extended))
    return paths.select(
        "tree_no", "id", concat(lit("T"), "node_path").alias("node_path")
    )
