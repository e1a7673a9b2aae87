"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

The algorithm converges in about log n iterations, even for a single long chain. A graph is a
DataFrame of distinct edges ``(high, low)``, where ``high > low``. Nodes can be any orderable type.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.operators.skew import join_lookup
from doorstep.sources.scratch import advance_state, materialise


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single edge to a root."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _with_lowest_neighbour(directed_edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum of ``node`` and its neighbours, to each ``(node, other)``."""
    node_stats = directed_edges.groupBy("node").agg(
        F.expr("least(node, min(other)) AS lowest"), F.count("*").alias("key_rows")
    )
    return join_lookup(directed_edges, node_stats, ["node"], spread_by=["other"])


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_edges = links.selectExpr(
        "stack(2, high, low, low, high) AS (node, other)"
    )
    edges = _with_lowest_neighbour(bidirectional_edges)
    return (
        edges.filter("other > node")
        .selectExpr("other AS high", "lowest AS low")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges = _with_lowest_neighbour(links.selectExpr("high AS node", "low AS other"))
    return edges.selectExpr(
        "if(other = lowest, node, other) AS high", "lowest AS low"
    ).distinct()


def link_to_lowest(links: DataFrame) -> DataFrame:
    """Return an edge from each node to its component's minimum node, excluding self-loops."""
    links = materialise(links)
    while not _is_star_forest(links):
        links = advance_state(advance_state(links, _large_star), _small_star)
    return links
