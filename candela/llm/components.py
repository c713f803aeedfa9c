"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Each pass
    shrinks the paths to the smallest node, so the number of passes grows with
    the logarithm of a component's size. Each pass is two aggregates and two
    joins; a node with very many links is only ever met in a partial aggregate
    or in a join side that adaptive execution can split. Links from a node to
    itself and rows with a null end give no link, though such a node, when not
    null, is still returned.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    state = _drop_loops(links)
    before = None
    while True:
        both = state.union(state.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = _drop_loops(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        state = staged(_drop_loops(small.union(low)), "components")
        after = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return nodes.join(state.select(F.col("a").alias("node"), F.col("b").alias("c")), "node", "left").select(
        "node", F.coalesce("c", "node").alias("component")
    )


def _drop_loops(links: DataFrame) -> DataFrame:
    """Distinct links between different nodes, the larger node first."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
