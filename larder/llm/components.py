"""Connected components of a large graph, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from larder.llm.work import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: columns node, component.

    links: two columns of node ids of one type, in either order; repeated links,
    links of a node to itself and null ends do no harm. Nodes without a link to
    another node are not returned.

    Each round ties every node's larger neighbours to the smallest node around
    it, then every node's smaller neighbours likewise. Long chains halve in each
    round, so a few rounds do, and no round has more links than the first.
    The rounds end when the sum of all links stops changing.
    """
    a, b = links.columns
    edges = saved(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("to"))).distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.union(edges.select("to", "node"))
        edges = _to_smallest(both, larger_only=True)
        edges = saved(_to_smallest(edges, larger_only=False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.withColumnRenamed("to", "component")
        before = now


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of each node, and the node itself, to the smallest among them.

    With `larger_only`, only neighbours larger than the node are tied; otherwise
    edges lead from a node to smaller ones, and all of them are tied.
    """
    smallest = edges.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
    near = edges.join(smallest, "node")
    if larger_only:
        return near.where(F.col("to") > F.col("node")).select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
    return near.select(F.col("to").alias("node"), F.col("low").alias("to")).union(smallest).where("node != to").distinct()
