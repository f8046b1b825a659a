"""Communities of a weighted graph by modularity, moving many nodes at a time.

A round lets every node weigh the communities around it and moves a random half of those
that would gain, so that neighbours rarely swap places. When a level stops
improving, its communities become the nodes of a smaller graph, and the search goes on there.
Communities that fell apart on the way are split into their connected parts, and
parts that are better off together are joined. All of it is joins and aggregates;
the driver sees a few sums a round. The many rounds ask for merge joins, since each broadcast of nodes or
communities would pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.operators.graphs import connected_components
from harmonia.storage import saved

WORTHWHILE = 0.0001  # a gain in modularity below this ends a level
PATIENCE = 3  # rounds without such a gain


def _level(edges: DataFrame, nodes: DataFrame, total: float, settled: float) -> tuple[DataFrame, float]:
    """Best communities (node, k, community) of one graph, and their modularity.

    ``edges`` (src, dst, w) hold both directions and no loops, ``nodes`` (node, k) the summed weight of
    each node, ``total`` twice the weight of the whole graph, ``settled`` twice the weight within nodes.
    """
    labels = nodes.withColumn("community", F.col("node"))
    best, quality, idle, turn = labels, None, 0, 0
    while idle < PATIENCE:
        sums = labels.groupBy("community").agg(F.sum("k").alias("sum"))
        own = labels.select("node", "k", F.col("community").alias("own"))
        around = edges.join(labels.select(F.col("node").alias("dst"), "community").hint("merge"), "dst").select(F.col("src").alias("node"), "community", "w")
        around = around.unionByName(labels.select("node", "community", F.lit(0.0).alias("w"))).groupBy("node", "community").agg(F.sum("w").alias("w"))
        here = F.col("community") == F.col("own")
        rest = F.col("sum") - F.when(here, F.col("k")).otherwise(0.0)
        choices = around.join(sums.hint("merge"), "community").join(own.hint("merge"), "node").withColumn("gain", F.col("w") - F.col("k") * rest / total)
        decided = saved(choices.groupBy("node", "k", "own").agg(
            F.max(F.when(here, F.struct("gain", "w", "sum"))).alias("stay"),
            F.max(F.struct("gain", (-F.col("community")).alias("community"))).alias("go")), "community-moves")
        inside, expected = decided.agg(F.sum("stay.w"), F.sum(F.col("k") * F.col("stay.sum"))).first()
        now = (settled + inside) / total - expected / total ** 2
        idle = 0 if quality is None or now > quality + WORTHWHILE else idle + 1
        if quality is None or now > quality:
            best, quality = decided.select("node", "k", F.col("own").alias("community")), now
        moves = (F.col("go.gain") > F.col("stay.gain") + 1e-9) & (F.xxhash64("node", F.lit(turn)) % 2 == 0)
        labels = decided.select("node", "k", F.when(moves, -F.col("go.community")).otherwise(F.col("own")).alias("community"))
        turn += 1
    return best, quality


def _between(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Summed weights between different communities of (node, community)."""
    ends = edges.join(members.select(F.col("node").alias("src"), F.col("community").alias("a")).hint("merge"), "src").join(
        members.select(F.col("node").alias("dst"), F.col("community").alias("b")).hint("merge"), "dst")
    return ends.filter("a != b").groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("w").alias("w"))


def communities(pairs: DataFrame) -> DataFrame:
    """(node, community) for every node of distinct undirected pairs (a, b, weight), ids as long.

    A community is named after its smallest node and is connected. No two could be joined
    for a gain of more than ``WORTHWHILE``.
    """
    first = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("weight").cast("double").alias("w"))
    original = saved(first.unionByName(first.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")), "community-edges")
    strengths = saved(original.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("k")), "community-nodes")
    total = strengths.agg(F.sum("k")).first()[0]
    if total is None:
        return strengths.select("node", F.col("node").alias("community"))
    edges, nodes, settled, reached = original, strengths, 0.0, None
    members = strengths.select("node", F.col("node").alias("community"))
    while True:
        found, quality = _level(edges, nodes, total, settled)
        if reached is not None and quality <= reached + WORTHWHILE:
            break
        reached = quality
        higher = found.select(F.col("node").alias("community"), F.col("community").alias("higher"))
        members = saved(members.join(higher.hint("merge"), "community").select("node", F.col("higher").alias("community")), "community-members")
        edges = saved(_between(edges, found), "community-edges")
        nodes = saved(found.groupBy(F.col("community").alias("node")).agg(F.sum("k").alias("k")), "community-nodes")
        settled = total - (edges.agg(F.sum("w")).first()[0] or 0.0)
    return _joined(original, strengths, _connected(original, members), total)


def _connected(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Communities split into their connected parts, each named after its smallest node."""
    within = edges.filter("src < dst").join(members.toDF("src", "a").hint("merge"), "src").join(members.toDF("dst", "b").hint("merge"), "dst").filter("a = b")
    parts = connected_components(members.select(F.col("node").alias("v")), within.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return saved(parts.select(F.col("vertex").alias("node"), F.col("component").alias("community")), "community-members")


def _joined(edges: DataFrame, strengths: DataFrame, members: DataFrame, total: float) -> DataFrame:
    """Join communities as long as that is worthwhile; in each round, those that are each other's best partner."""
    between = saved(_between(edges, members), "community-edges")
    sums = saved(members.join(strengths.hint("merge"), "node").groupBy(F.col("community").alias("node")).agg(F.sum("k").alias("k")), "community-nodes")
    while True:
        known = between.join(sums.toDF("src", "k_a").hint("merge"), "src").join(sums.toDF("dst", "k_b").hint("merge"), "dst")
        gain = 2 * F.col("w") / total - 2 * F.col("k_a") * F.col("k_b") / total ** 2
        ends = [F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")]
        best = known.withColumn("gain", gain).filter(F.col("gain") > WORTHWHILE / 2).groupBy("src").agg(F.max(F.struct("gain", *ends)).alias("best"))
        mutual = saved(best.groupBy("best.low", "best.high").count().filter("count = 2").select("low", "high"), "community-joins")
        if mutual.isEmpty():
            return members
        names = mutual.select(F.col("high").alias("community"), "low")
        members = saved(members.join(names.hint("merge"), "community", "left").select("node", F.coalesce("low", "community").alias("community")), "community-members")
        renamed = sums.join(mutual.hint("merge"), F.col("node") == F.col("high"), "left").select("node", F.coalesce("low", "node").alias("community"), "k")
        between = saved(_between(between, renamed), "community-edges")
        sums = saved(renamed.groupBy(F.col("community").alias("node")).agg(F.sum("k").alias("k")), "community-nodes")
