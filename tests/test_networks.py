"""Cycles, triangles and cores equal plain graph algorithms on random graphs and on the catalogue."""

import collections
import random
from itertools import combinations

import pytest
from conftest import data_dir

from harmonia.operators.networks import core_numbers, cycles, triangles
from harmonia.plans import analytics
from harmonia.plans.knowledge import KnowledgeBase


def reachable(edges):
    """Nodes that each node reaches by one or more edges."""
    out = collections.defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    found = {}
    for start in {a for a, _ in edges}:
        seen, todo = set(), [start]
        while todo:
            for node in out.get(todo.pop(), ()):
                if node not in seen:
                    seen.add(node)
                    todo.append(node)
        found[start] = seen
    return found


def circles(edges):
    reach = reachable(edges)
    rows = set()
    for node, seen in reach.items():
        if node in seen:
            members = {x for x in seen if node in reach.get(x, ())}
            rows.add((node, min(members), len(members)))
    return rows


@pytest.mark.parametrize("nodes, count", [(60, 75), (200, 210), (5, 0)])
def test_cycles_of_random_graphs(spark, nodes, count):
    rnd = random.Random(nodes + count)
    edges = [(f"{rnd.randrange(nodes):03}", f"{rnd.randrange(nodes):03}") for _ in range(count)] * 2
    got = [tuple(r) for r in cycles(spark.createDataFrame(edges, "src string, dst string")).collect()]
    assert len(got) == len(set(got)) and set(got) == circles(edges)


def test_a_long_circle_and_a_long_path(spark):
    edges = [(f"{n:03}", f"{(n + 1) % 40:03}") for n in range(40)] + [(f"{n:03}", f"{n + 1:03}") for n in range(100, 140)]
    assert {tuple(r) for r in cycles(spark.createDataFrame(edges, "src string, dst string")).collect()} == circles(edges)


def cores_of(pairs):
    """(partners, triangles, core) of each node, by peeling."""
    near = collections.defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    core, left, k = {}, {v: set(n) for v, n in near.items()}, 0
    while left:
        v = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[v]))
        core[v] = k
        for u in left.pop(v):
            left[u].discard(v)
    return {v: (len(n), sum(b in near[a] for a, b in combinations(n, 2)), core[v]) for v, n in near.items()}


def test_cores_and_triangles_of_a_random_graph(spark):
    rnd = random.Random(4)
    pairs = {tuple(sorted(rnd.sample(range(60), 2))) for _ in range(260)} | {(0, n) for n in range(1, 90)}
    frame = spark.createDataFrame(list(pairs), "a long, b long")
    found = {r["node"]: r["triangles"] for r in triangles(frame).collect()}
    assert {r["node"]: (r["partners"], found.get(r["node"], 0), r["core"]) for r in core_numbers(frame).collect()} == cores_of(pairs)


@pytest.mark.parametrize("tables_set", ["sf0.01", "odd"])
def test_artists_and_links_of_the_catalogue(spark, tables_set):
    d = data_dir(tables_set)
    kb = KnowledgeBase(spark, d)
    credits = collections.defaultdict(set)
    for r in kb.cat.artist_credit_name.collect():
        credits[r.artist_credit].add(r.artist)
    pairs = {p for named in credits.values() for p in combinations(sorted(named), 2)}
    assert {r[0]: tuple(r)[1:] for r in analytics.artist_collaboration_cores(spark, d).collect()} == cores_of(pairs)
    graphs = collections.defaultdict(list)
    for r in kb.fused_links.collect():
        if r.link_table in analytics.SAME_KIND_TABLES:
            graphs[r.link_table, r.link_type].append((r.left, r.right))
    expected = {(*key, *row) for key, edges in graphs.items() for row in circles(edges)}
    got = [tuple(r) for r in analytics.relation_cycles(spark, d).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
