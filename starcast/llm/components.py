"""Connected components over integer node ids (Liu and Tarjan, 2019).

Each iteration runs two joins and two aggregations and checkpoints the result, so the graph is never
collected to the driver and losing an executor only recomputes part of one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, greatest, least, lit

from starcast.llm.tables import checkpoint_to_table
from starcast.operators.skew import NO_HOT_KEYS, HotKeys
from starcast.session import BROADCAST_ROWS, limit
from starcast.sources.scratch import IterationState


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``input_edges`` to ``root``, the smallest id in its component.

    In each iteration, a node's parent is its smallest neighbour, if smaller than the node itself.
    The edge to the parent is redirected to the grandparent, and the node's other edges are
    redirected to the parents of both endpoints. This converges in a polylogarithmic number of
    iterations, leaving every component as a star graph.
    """
    state = IterationState()
    edges = input_edges.toDF("a", "b").withColumn("moved", lit(True))
    while True:
        grouped_edges = edges.where("a != b").groupBy(
            greatest("a", "b"), least("a", "b")
        )
        edges = checkpoint_to_table(
            grouped_edges.agg(bool_or("moved")).toDF("a", "b", "moved"), state
        )
        n_edges, n_changed = edges.agg(count("*"), count_if("moved")).first()
        if not n_changed:
            return edges.selectExpr("a AS node", "b AS root")
        # All edges of a large component end at its root, so broadcast or salt to avoid join skew.
        must_shuffle = n_edges > limit(edges.sparkSession, BROADCAST_ROWS)
        hot_keys = HotKeys.find(edges, ["a", "b"]) if must_shuffle else NO_HOT_KEYS
        parents = edges.groupBy("a").agg(F.min("b"))
        for endpoint in "ab":
            edges = hot_keys.look_up(
                edges, parents.toDF(endpoint, f"above_{endpoint}"), endpoint, n_edges
            )
        edges = edges.selectExpr(
            "if(b = above_a, a, above_a) AS a",
            "coalesce(above_b, b) AS b",
            "b != above_a OR above_b IS NOT NULL AS moved",
        )
