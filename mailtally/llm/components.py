"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. It never
increases the edge count, and needs a roughly logarithmic number of iterations even for long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally.operators.skew import salted_join
from mailtally.storage.scratch import ScratchSpace


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum root, and connect its other roots to that minimum."""
    joined = salted_join(edges, _min_root_per_node(edges), ["node"])
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum root of its current root, if there is one."""
    parent_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, parent_roots, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _check_pending_steps(edges: DataFrame) -> tuple[bool, bool]:
    """Return whether any node has multiple roots, and whether any root has a root of its own."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count_if(F.col("side") == 0).alias("roots"), F.max("side").alias("is_root")
    )
    has_multiple_roots, has_chains = degrees.selectExpr(
        "any(roots > 1)", "any(roots > 0 AND is_root = 1)"
    ).first()
    return bool(has_multiple_roots), bool(has_chains)


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to ``root``, its component's minimum, given (``node``, ``other``) edges.

    Roots have no row of their own. The result is stored in ``scratch``, and intermediate results
    are released.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("root")
    edges = scratch.write(
        input_edges.filter("node != other").select(*endpoints).distinct()
    )
    while any(pending_steps := _check_pending_steps(edges)):
        has_multiple_roots, _ = pending_steps
        for step in (
            (_small_star, _large_star) if has_multiple_roots else (_large_star,)
        ):
            edges, previous_edges = scratch.write(step(edges)), edges
            scratch.release(previous_edges)
    return edges
