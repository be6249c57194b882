"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, xxhash64

from wattshed.llm.skew import is_hot_key, look_up
from wattshed.llm.staging import stage_with_metrics


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node to the smallest parent of its parent, if there is one."""
    forward = edges.selectExpr("node", "parent", "0 AS children")
    reverse = edges.selectExpr("parent", "NULL", "1")
    nodes = (
        forward.union(reverse)
        .groupBy("node")
        .agg(expr("min(parent) AS lowest"), expr("sum(children) AS load"))
    )
    parents = nodes.filter(
        expr("load > 0 AND lowest IS NOT NULL") | is_hot_key()
    ).withColumnRenamed("node", "parent")
    return look_up(edges, parents, "parent", xxhash64("node")).selectExpr(
        "node",
        "coalesce(lowest, parent) AS parent",
        "lowest IS NOT NULL AS moved",
        "xxhash64(parent) AS spread",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    multi_parent = (
        edges.groupBy("node")
        .agg(expr("min(parent) AS lowest"), expr("count(*) AS load"))
        .filter("load > 1")
    )
    joined = look_up(edges, multi_parent, "node", col("spread")).withColumn(
        "lowest", coalesce("lowest", "parent")
    )
    new_edges = joined.selectExpr(
        "if(parent = lowest, node, parent) AS node",
        "lowest AS parent",
        "moved OR parent != lowest AS moved",
    )
    return new_edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return `node` and `component_id`, the smallest reachable id, for each node connected to a smaller id.

    `pairs` has two id columns in either order and may contain duplicates. The edge count never grows, the number
    of iterations is logarithmic in the longest path, and the edges of high-degree nodes are salted across several
    tasks to avoid skew.
    """
    oriented = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("parent")
    )
    edges, metrics = stage_with_metrics(
        oriented.filter("node != parent").distinct(), moved="count(*)"
    )
    while metrics["moved"]:
        edges, metrics = stage_with_metrics(
            _small_star(_large_star(edges)), moved="count_if(moved)"
        )
    return edges.selectExpr("node", "parent AS component_id")


def with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    """Add `component_id` by joining on the `node` column. Nodes missing from `components` use their own id."""
    joined = rows.join(components.withColumnRenamed("node", node), node, "left")
    return joined.withColumn("component_id", coalesce("component_id", node))
