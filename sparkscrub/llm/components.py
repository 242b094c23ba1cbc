"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for every node of ``links`` that is not
    that node itself.

    ``links`` has two columns ``a`` and ``b`` of one ordered type; direction,
    repeats and links of a node to itself do not matter.  Returns ``node`` and
    ``root``.  Alternates two steps until the links no longer change: every
    node hands its larger neighbours to its smallest one, then its smaller
    neighbours too.  That ends with a star around each smallest node after a
    number of steps that grows with the logarithm of the largest component.
    Neighbours are never gathered: minima are combined before the shuffle."""
    edges = links.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct()
    edges = saved(edges, "links")
    size = _state(edges)
    while True:
        both = edges.unionAll(edges.selectExpr("b a", "a b"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) m")
        larger = both.where("b > a").join(smallest, "a").selectExpr("b a", "m b").where("a <> b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(smallest, "a")
        smaller = joined.selectExpr("b a", "m b").unionAll(smallest.selectExpr("a", "m b"))
        edges = saved(smaller.where("a <> b").distinct(), "links")
        before, size = size, _state(edges)
        if size == before:
            return edges.selectExpr("a node", "b root")


def _state(edges: DataFrame) -> tuple:
    """Count and hash sum of the links, to tell whether a step changed them."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
