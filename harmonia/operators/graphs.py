"""Iterative graph algorithms over link tables, as DataFrame rounds.

Each round is a join and an aggregate; the round state is cut from its
lineage with reliable checkpoints, so a lost executor recomputes one round
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.storage import checkpoint_dir, saved

ROUNDS_PER_WRITE = 5


def transitive_closure(edges: DataFrame) -> DataFrame:
    """(src, dst, depth) for every dst reachable from src by one or more edges.

    Breadth-first from all sources at once: the frontier of round k holds
    pairs first reached with k edges, so the first time a pair appears is its
    shortest distance. Pairs already known are removed from the frontier by
    an anti join, so every pair is expanded once. Cycles end because a pair
    is never rediscovered.
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col("src").alias("mid"), F.col("dst").alias("nxt")).distinct()
    e = e.checkpoint(eager=True)
    # a projection of the checkpointed edges: its lineage ends at that checkpoint
    known = e.select(F.col("mid").alias("src"), F.col("nxt").alias("dst"), F.lit(1).alias("depth"))
    frontier = known
    depth = 1
    pieces = [known]
    while True:
        depth += 1
        step = (frontier.select("src", F.col("dst").alias("mid")).join(e, "mid")
                .select("src", F.col("nxt").alias("dst")).distinct())
        all_known = pieces[0]
        for p in pieces[1:]:
            all_known = all_known.unionByName(p)
        new = step.join(all_known.select("src", "dst"), ["src", "dst"], "left_anti").withColumn(
            "depth", F.lit(depth)).checkpoint(eager=True)
        if new.isEmpty():
            break
        pieces.append(new)
        frontier = new
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, component) with component = smallest vertex id in its component.

    Alternates two steps until the edges stay as they are. The large-star step
    ties every neighbour above a vertex to the smallest vertex around it; the
    small-star step ties a vertex and its smaller neighbours to the smallest of
    them. Chains shrink by a factor each time, so long paths take a few rounds
    and end as stars around the component's smallest vertex. Minima are
    combined before the shuffle, and a hub's join partition can be split.
    """
    checkpoint_dir(vertices.sparkSession)
    pairs = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint(eager=True)
    seen = _edge_digest(pairs)
    while seen[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        near = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(near, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint(eager=True)
        now = _edge_digest(pairs)
        if now == seen:
            break
        seen = now
    found = pairs.groupBy("u").agg(F.min("v").alias("component"))
    return vertices.select(F.col("v").alias("vertex")).distinct().join(
        found, F.col("vertex") == F.col("u"), "left").select("vertex", F.coalesce("component", "vertex").alias("component"))


def _edge_digest(pairs: DataFrame) -> tuple:
    """Number and hash sum of the edges; equal for equal sets."""
    hashed = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(pairs.agg(F.count("*"), hashed).first())


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005) -> DataFrame:
    """(node, rank) of every node, each rank within ``tolerance`` of the exact one, relative to its size.

    Ranks of nodes without outgoing edges are spread evenly over all nodes, as is
    the share that isn't passed on. Both only scale the result, so the rounds
    leave them out and the ranks are divided by their sum at the end. Scores only
    grow from round to round; a few rounds run between two writes, and the rounds
    end once no score grew by more than the tolerance since the last write: what
    is still to come is less than that growth. Nodes are numbered first, since every round moves
    a number for each end of an edge, where names are many times as long.
    """
    names = saved(nodes.select(F.col("node").alias("name")).distinct().withColumn("number", F.monotonically_increasing_id()), "rank-nodes")
    base = names.select(F.col("number").alias("node"), F.lit(1.0).alias("score"))
    numbered = edges.filter("src != dst").select(F.col("src").alias("from"), F.col("dst").alias("to")).join(
        names.select(F.col("name").alias("from"), F.col("number").alias("src")), "from").join(
        names.select(F.col("name").alias("to"), F.col("number").alias("dst")), "to")
    pairs = saved(numbered.select("src", "dst").distinct(), "rank-pairs")
    shares = saved(pairs.join(pairs.groupBy("src").agg((damping / F.count("*")).alias("share")), "src"), "rank-edges")
    scores, grown = base, None
    while grown is None or grown > tolerance:
        later = scores
        for _ in range(ROUNDS_PER_WRITE):
            passed = shares.join(later, F.col("src") == F.col("node")).select(
                F.col("dst").alias("node"), (F.col("score") * F.col("share")).alias("score"))
            later = base.unionByName(passed).groupBy("node").agg(F.sum("score").alias("score"))
        later = saved(later, "rank-scores")
        before = scores.select("node", F.col("score").alias("before"))
        grown = later.join(before, "node").agg(F.max(1 - F.col("before") / F.col("score"))).first()[0] or 0.0
        scores = later
    total = scores.agg(F.sum("score")).first()[0]
    return scores.join(names, F.col("node") == F.col("number")).select(
        F.col("name").alias("node"), (F.col("score") / F.lit(total)).alias("rank"))
