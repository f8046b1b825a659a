"""Communities reach the modularity of a plain search that moves one node at a time."""

import collections
import random
from itertools import combinations

import pytest
from conftest import data_dir

from harmonia.operators.communities import _between, communities
from harmonia.plans import analytics
from harmonia.plans.knowledge import KnowledgeBase


def modularity(pairs, community):
    total = sum(pairs.values())
    inside, sums = 0.0, collections.Counter()
    for (a, b), w in pairs.items():
        inside += w * (community[a] == community[b])
        sums[community[a]] += w
        sums[community[b]] += w
    return inside / total - sum(s * s for s in sums.values()) / (2 * total) ** 2


def plain_search(pairs):
    """Move single nodes to the neighbouring community that gains most, then treat communities as nodes."""
    total = sum(pairs.values())
    strength = collections.Counter()
    for (a, b), w in pairs.items():
        strength[a] += w
        strength[b] += w
    place, graph = {v: v for v in strength}, dict(pairs)
    while True:
        near = collections.defaultdict(collections.Counter)
        for (a, b), w in graph.items():
            near[a][b] += w
            near[b][a] += w
        label = {v: v for v in strength}
        sums, moved, any_move = collections.Counter(strength), True, False
        while moved:
            moved = False
            for v in sorted(near):
                weights = collections.Counter()
                for u, w in near[v].items():
                    weights[label[u]] += w
                own = label[v]
                sums[own] -= strength[v]
                best = max([own, *sorted(weights)], key=lambda c: weights[c] - strength[v] * sums[c] / (2 * total))
                gain = (weights[best] - weights[own]) - strength[v] * (sums[best] - sums[own]) / (2 * total)
                if gain > 1e-9:
                    label[v], moved, any_move = best, True, True
                sums[label[v]] += strength[v]
        if not any_move:
            return place
        place = {v: label[c] for v, c in place.items()}
        merged, strong = collections.Counter(), collections.Counter()
        for v, k in strength.items():
            strong[label[v]] += k
        for (a, b), w in graph.items():
            if label[a] != label[b]:
                merged[tuple(sorted((label[a], label[b])))] += w
        strength, graph = strong, merged


def check(pairs, found):
    assert set(found) == {v for pair in pairs for v in pair}
    quality = modularity(pairs, found)
    assert quality >= 0.95 * modularity(pairs, plain_search(pairs))
    members, near = collections.defaultdict(set), collections.defaultdict(set)
    for v, c in found.items():
        members[c].add(v)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    for c, group in members.items():
        assert c == min(group)
        seen, todo = {c}, [c]
        while todo:
            fresh = (near[todo.pop()] & group) - seen
            seen |= fresh
            todo += fresh
        assert seen == group
    total, sums, between = sum(pairs.values()), collections.Counter(), collections.Counter()
    for (a, b), w in pairs.items():
        sums[found[a]] += w
        sums[found[b]] += w
        between[tuple(sorted((found[a], found[b])))] += w
    assert all(w / total - sums[a] * sums[b] / (2 * total ** 2) <= 0.0001 for (a, b), w in between.items() if a != b)


def test_planted_groups(spark):
    rnd = random.Random(3)
    pairs = {}
    for _ in range(1500):
        a = rnd.randrange(200)
        b = a // 20 * 20 + rnd.randrange(20) if rnd.random() < 0.75 else rnd.randrange(200)
        if a != b:
            pairs[min(a, b), max(a, b)] = rnd.choice([1, 1, 2, 5])
    pairs |= {(0, n): 1 for n in range(300, 340)} | {(900, 901): 1}
    rows = communities(spark.createDataFrame([(a, b, w) for (a, b), w in pairs.items()], "a long, b long, weight long")).collect()
    assert len({r.node for r in rows}) == len(rows)
    check(pairs, {r.node: r.community for r in rows})


@pytest.mark.parametrize("tables_set", ["sf0.01", "odd"])
def test_artists(spark, tables_set):
    d = data_dir(tables_set)
    credits = collections.defaultdict(set)
    for r in KnowledgeBase(spark, d).cat.artist_credit_name.collect():
        credits[r.artist_credit].add(r.artist)
    pairs = collections.Counter(p for named in credits.values() for p in combinations(sorted(named), 2))
    check(pairs, {r.artist: r.community for r in analytics.artist_communities(spark, d).collect()})


def test_no_pairs(spark):
    assert communities(spark.createDataFrame([], "a long, b long, weight long")).count() == 0


def test_rounds_broadcast_nothing(spark, capsys):
    edges = spark.range(50).selectExpr("id as src", "id + 1 as dst", "1.0D as w")
    members = spark.range(51).selectExpr("id as node", "id div 5 as community")
    _between(edges, members).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
