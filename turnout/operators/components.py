"""Connected components of the keyword co-occurrence graph.

Two keywords are linked when they occur in the same tag's keyword list. The
lists are turned into stars (every keyword linked to the list's smallest
keyword), which keeps the graph's connectivity with one edge per list element
instead of one per pair. Components are then found with the alternating
large-star / small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): each round is a grouped ``min`` and a join,
and the edge set shrinks to one star per component, centred on its smallest
keyword (UTF-8 byte order). Every round's edges are checkpointed to the shared
checkpoint folder, so lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.sources.scratch import checkpoint_root


def list_edges(clean_tags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) from (id, keywords) lists: edges link each keyword to its list's minimum."""
    lists = clean_tags.select(F.array_distinct("keywords").alias("kws")).where(F.size("kws") > 0)
    members = lists.select(F.array_min("kws").alias("root"), F.explode("kws").alias("kw"))
    nodes = members.select(F.col("kw").alias("node")).distinct()
    edges = members.where(F.col("kw") != F.col("root")).select(
        F.col("kw").alias("a"), F.col("root").alias("b")
    ).distinct()
    return nodes, edges


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        d.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    linked = d.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component, size): component is the smallest node reachable from ``node``."""
    checkpoint_root(edges.sparkSession)
    current = _canonical(edges).checkpoint(eager=True)
    while True:
        nxt = _canonical(_small_star(_large_star(current))).checkpoint(eager=True)
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    # At the fixpoint every component is a star around its smallest node.
    d = _both_ways(current)
    label = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    labelled = nodes.join(label.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")
