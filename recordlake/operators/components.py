"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and a chain of n nodes converges in about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    greatest,
    ifnull,
    isnotnull,
    least,
)

from recordlake.operators.lookup import count_fits_broadcast, lookup_join
from recordlake.sources.scratch import materialize, release


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` linked to another, with its ``component`` (minimum node id) and component ``size``."""
    edges = links.select(
        greatest(src_col, dst_col).alias("child"),
        least(src_col, dst_col).alias("parent"),
    )
    previous_tables = ()
    while True:
        edges = materialize(edges.filter("child != parent").distinct())
        release(*previous_tables)
        nodes = materialize(
            edges.selectExpr("stack(2, child, parent, parent, NULL) AS (node, parent)")
            .groupBy("node")
            .agg(
                F.min("parent").alias("least"),
                expr("count(parent) > 0 AND count(*) > 1 AS unsettled"),
            )
        )
        num_nodes, num_unconverged = nodes.agg(
            count("*"), count_if("unsettled")
        ).first()
        can_broadcast = count_fits_broadcast(num_nodes)
        # Converged once every node is either a root or a leaf with a single edge to its root.
        if not num_unconverged:
            break
        previous_tables = edges, nodes
        edges = _small_star(_large_star(edges, nodes, can_broadcast), can_broadcast)

    release(edges)
    members = nodes.select("node", ifnull("least", "node").alias("component"))
    sizes = members.groupBy("component").agg(count("*").alias("size"))
    return lookup_join(members, sizes, ["component"], "inner", can_broadcast).select(
        "node", "component", "size"
    )


def _large_star(edges: DataFrame, nodes: DataFrame, can_broadcast: bool) -> DataFrame:
    """Reconnect each node's children to that node's minimum parent."""
    min_parents = nodes.filter(isnotnull("least")).selectExpr("node AS parent", "least")
    return lookup_join(
        edges, min_parents, ["parent"], "left", can_broadcast
    ).selectExpr("child", "ifnull(least, parent) AS parent")


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("least"))
    return lookup_join(
        edges, min_parents, ["child"], "inner", can_broadcast
    ).selectExpr("if(parent = least, child, parent) AS child", "least AS parent")
