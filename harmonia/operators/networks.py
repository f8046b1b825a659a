"""Cycles, triangles and cores of large graphs, as DataFrame rounds.

Every round is a join and an aggregate over all vertices at once; its result is
written to scratch storage, which cuts the lineage. Neighbours are counted before they
are gathered, so a hub never has all of them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.storage import saved

HASH_DIGITS = 16


def _digest(frame: DataFrame) -> tuple:
    """Number of rows and their hash sum; equal for equal sets."""
    return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64(*frame.columns).cast("decimal(38,0)"))).first())


def _least_source(edges: DataFrame) -> DataFrame:
    """(node, least): the smallest node from which each node can be reached, itself included.

    A round follows one edge, then takes over what the least node has found itself, so paths of
    many edges take few rounds.
    """
    labels = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct().withColumn("least", F.col("node"))
    labels, seen = saved(labels, "least-sources"), None
    while True:
        passed = edges.join(labels, F.col("src") == F.col("node")).select(F.col("dst").alias("node"), "least")
        near = labels.unionByName(passed).groupBy("node").agg(F.min("least").alias("least"))
        further = labels.select(F.col("node").alias("least"), F.col("least").alias("further"))
        labels = saved(near.join(further, "least").select("node", F.least("least", "further").alias("least")), "least-sources")
        now = _digest(labels)
        if now == seen:
            return labels
        seen = now


def cycles(edges: DataFrame) -> DataFrame:
    """(node, cycle, nodes) for every node that can reach itself over edges (src, dst), all strings.

    Nodes that reach each other share a cycle, named after the smallest of them.
    Nodes without a way in or out are dropped first. Then each node learns the smallest
    node that reaches it, and, along edges within such a class, the smallest node it reaches.
    Where both agree, it lies on that node's cycle. The other edges within a class go into the next pass.
    Nodes are compared by a hash first: in this random order a path falls into halves
    from pass to pass, where its own order could take one node off at a time.
    """
    def shuffled(name: str) -> Column:
        return F.concat(F.lpad(F.hex(F.xxhash64(name)), HASH_DIGITS, "0"), F.col(name)).alias(name)

    loops = saved(edges.filter("src = dst").select(F.col("src").alias("node")).distinct(), "self-loops")
    live, found, size = saved(edges.filter("src != dst").select(shuffled("src"), shuffled("dst")).distinct(), "cycle-edges"), None, None
    while True:
        kept = live.join(live.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
        live = saved(kept.join(kept.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"), "cycle-edges")
        left = live.count()
        if not left:
            break
        if size is not None and left < 0.9 * size or size is None:
            size = left
            continue
        above = _least_source(live)
        inside = (live.join(above.toDF("src", "a"), "src").join(above.toDF("dst", "b"), "dst").filter("a = b").select("src", "dst"))
        inside = saved(inside, "cycle-classes")
        below = _least_source(inside.toDF("dst", "src"))
        on_cycle = saved(above.join(below, ["node", "least"]).select("node", F.col("least").alias("cycle")), "cycle-nodes")
        found = on_cycle if found is None else found.unionByName(on_cycle)
        rest = inside.join(on_cycle.select(F.col("node").alias("src")), "src", "left_anti").join(
            on_cycle.select(F.col("node").alias("dst")), "dst", "left_anti")
        live, size = saved(rest.select("src", "dst"), "cycle-edges"), None
    if found is not None:
        found = found.select(F.substring("node", F.lit(HASH_DIGITS + 1), F.length("node")).alias("node"), F.col("cycle").alias("label"))
        several = found.groupBy("label").agg(F.min("node").alias("cycle"), F.count("*").alias("nodes")).filter("nodes > 1")
        found = saved(found.join(several, "label").select("node", "cycle", "nodes"), "cycles")
        loops = loops.join(found.select("node"), "node", "left_anti")
    alone = loops.select("node", F.col("node").alias("cycle"), F.lit(1).cast("long").alias("nodes"))
    return alone if found is None else found.unionByName(alone)


def triangles(pairs: DataFrame) -> DataFrame:
    """(node, triangles) for every node in a triangle, from distinct undirected pairs (a, b).

    Each pair points from the end with fewer partners to the one with more, so a node points
    to few others however many partners it has, and only pairs among those are looked up.
    """
    both = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degrees = both.groupBy("a").agg(F.count("*").alias("n"))
    ranked = pairs.join(degrees.toDF("a", "n_a"), "a").join(degrees.toDF("b", "n_b"), "b")
    first = F.struct(F.col("n_a").alias("n"), F.col("a").alias("v"))
    second = F.struct(F.col("n_b").alias("n"), F.col("b").alias("v"))
    arcs = saved(ranked.select(F.least(first, second)["v"].alias("u"), F.greatest(first, second).alias("to")), "arcs")
    wedges = arcs.select("u", F.col("to").alias("x")).join(arcs.select("u", F.col("to").alias("y")), "u").filter("x < y")
    closed = wedges.select("u", F.col("x.v").alias("v"), F.col("y.v").alias("w")).join(
        arcs.select(F.col("u").alias("v"), F.col("to.v").alias("w")), ["v", "w"], "left_semi")
    return closed.select(F.explode(F.array("u", "v", "w")).alias("node")).groupBy("node").agg(F.count("*").alias("triangles"))


def core_numbers(pairs: DataFrame) -> DataFrame:
    """(node, partners, core) from distinct undirected pairs (a, b).

    Every node starts with its number of partners and lowers it, round by round, to the
    largest k for which k partners still have k or more. What is left when nothing changes is the core number.
    """
    both = saved(pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))), "partners")
    degrees = saved(both.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("partners")), "degrees")
    cores, seen = degrees.withColumnRenamed("partners", "core"), None
    while True:
        known = both.join(cores.toDF("a", "own"), "a").join(cores.toDF("b", "other"), "b")
        counts = known.groupBy(F.col("a").alias("node"), F.least("own", "other").alias("core")).agg(F.count("*").alias("n"))
        from_top = F.sum("n").over(Window.partitionBy("node").orderBy(F.desc("core")))
        cores = saved(counts.select("node", F.least("core", from_top).alias("core")).groupBy("node").agg(F.max("core").alias("core")), "cores")
        now = _digest(cores)
        if now == seen:
            return degrees.join(cores, "node")
        seen = now
