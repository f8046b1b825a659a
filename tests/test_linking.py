"""Entity linking jobs equal plain-Python computations on the same tables."""

import collections
import re
import unicodedata

import numpy as np
import pytest
from conftest import data_dir

from harmonia.operators import graphs
from harmonia.plans import analytics, graph
from harmonia.plans.knowledge import KnowledgeBase

BASE = "http://catalogue.example/"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    d = data_dir(request.param)
    kb = KnowledgeBase(spark, d)
    return d, kb, {r for r in map(tuple, kb.membership.select("recording_id", "recording_group").collect())}


def test_merge_candidates_equal_python(spark, tables):
    d, kb, members = tables
    groups, rows, apart = collections.defaultdict(set), collections.defaultdict(set), collections.defaultdict(set)
    for recording, group in members:
        groups[recording].add(group)
    for r in kb.credits.collect():
        if r.folded_title is not None:
            key = unicodedata.normalize("NFC", re.sub(r"\s", "", r.folded_title))
            for group in groups[r.recording_id]:
                rows[r.artist, key, r.folded_title, group].add(r.recording_id)
                apart[r.artist, key].add((r.folded_title, group))
    several = {k for k, found in apart.items() if all(len(set(column)) > 1 for column in zip(*found))}
    got = {tuple(r)[:4]: r.recordings for r in analytics.recording_group_merge_candidates(spark, d).collect()}
    assert got == {k: len(ids) for k, ids in rows.items() if k[:2] in several}
    assert got


def test_page_rank_equals_exact_solution(spark):
    rng = np.random.default_rng(5)
    n = 60
    edges = {(int(a), int(b * b / n)) for a, b in rng.integers(0, n, (150, 2)) if a > 9} | {(58, 59), (59, 58), (20, 20)}
    links = np.zeros((n, n))
    for a, b in edges:
        links[b, a] = a != b
    out = links.sum(0)
    moves = np.where(out > 0, links / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    nodes = spark.range(n).withColumnRenamed("id", "node")
    pairs = spark.createDataFrame([*edges, *edges, (3, 1000)], "src long, dst long")
    got = {r.node: r["rank"] for r in graphs.page_rank(nodes, pairs).collect()}
    assert len(got) == n and all(abs(got[k] / exact[k] - 1) < 0.01 for k in range(n))


def test_rank_rounds_move_no_names(spark, monkeypatch):
    kept, save = {}, graphs.saved
    monkeypatch.setattr(graphs, "saved", lambda frame, purpose: kept.setdefault(purpose, save(frame, purpose)))
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("b", "c"), ("c", "a"), ("c", "elsewhere")], "src string, dst string")
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "node string")
    ranks = {r.node: r["rank"] for r in graphs.page_rank(nodes, edges, tolerance=2.0).collect()}
    assert set(ranks) == set("abcd") and abs(sum(ranks.values()) - 1) < 1e-9 and min(ranks, key=ranks.get) == "d"
    assert {"rank-edges", "rank-scores"} < set(kept)
    assert all("string" not in dict(frame.dtypes).values() for purpose, frame in kept.items() if purpose != "rank-nodes")


def test_changes_turn_one_graph_into_the_other(spark, tmp_path):
    cat = KnowledgeBase(spark, data_dir("sf0.001")).cat
    old = cat.with_tables(recording=cat.recording.filter("id % 10 != 0"), relationship=cat.relationship.filter("id % 10 != 1"))
    before, after = ({tuple(r) for r in graph.Graph(KnowledgeBase(spark, "", c)).all().collect()} for c in (old, cat))
    for _ in range(2):  # a second run replaces the files of the first
        changes = [tuple(r) for r in graph.publish_graph_changes(spark, old, cat, str(tmp_path)).collect()]
    assert {c[1:] for c in changes if c[0] == "added"} == after - before
    assert {c[1:] for c in changes if c[0] == "removed"} == before - after
    assert len(changes) == len(after ^ before)
    for change in ("added", "removed"):
        assert spark.read.text(f"{tmp_path}/{change}").count() == sum(c[0] == change for c in changes)
    assert graph.publish_graph_changes(spark, cat, cat).isEmpty()


def test_states_of_the_graph_are_compared_by_packed_pairs(spark, monkeypatch):
    compared = []
    whole = graph._in_one_state
    monkeypatch.setattr(graph, "_in_one_state", lambda old, new, *by: compared.append(dict(old.dtypes)) or whole(old, new, *by))
    cat = KnowledgeBase(spark, data_dir("sf0.001")).cat
    assert graph.publish_graph_changes(spark, cat, cat).isEmpty()
    assert compared[0] == {"release_group": "binary", "recording_group": "binary"}
