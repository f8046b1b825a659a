"""Triples of single links, their spans in time, and the stream that keeps the graph current."""

import collections
import contextlib
import datetime as dt
import random

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from harmonia.functions.text import packed_id
from harmonia.operators import links as link_tables
from harmonia.operators import mapping
from harmonia.operators.link_support import TRIPLE, LinkTriples, merged_spans
from harmonia.plans.graph import Graph
from harmonia.plans.knowledge import KnowledgeBase


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def catalogue(spark, request):
    kb = KnowledgeBase(spark, data_dir(request.param))
    graph = Graph(kb)
    return kb, graph, LinkTriples(kb.cat.relation_type, kb.end_maps(), graph.entities)


def test_triples_of_all_links_are_those_of_the_link_tables(catalogue):
    kb, graph, single = catalogue
    got = single.triples(kb.cat.relationship, ()).distinct()
    assert {tuple(r) for r in got.collect()} == {
        tuple(r) for r in mapping.link_triples(graph.entities, kb.fused_links).select(*TRIPLE).collect()}
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, graph.links().select(*TRIPLE).collect()))


def test_links_move_packed_ids_of_groups(catalogue):
    kb, _, single = catalogue
    groups = kb.recording_groups.select(packed_id(F.col("recording_group")).alias("id"))
    assert {r["size"] for r in single.ends.join(groups, "id", "left_semi").select(F.length("id").alias("size")).collect()} == {16}


def test_each_link_gives_what_it_gives_alone(catalogue):
    kb, graph, single = catalogue
    one_of_each = kb.cat.relationship.groupBy("link_type").agg(F.max("id").alias("id")).sort(F.xxhash64("id")).limit(4)
    for row in one_of_each.collect():
        alone = kb.cat.relationship.filter(F.col("id") == row["id"]).dropDuplicates(["id"])
        rows = link_tables.fused_link_rows(alone, kb.cat.relation_type, kb.end_maps())
        expected = collections.Counter(tuple(r) for r in mapping.link_triples(graph.entities, rows).select(*TRIPLE).distinct().collect())
        assert collections.Counter(tuple(r) for r in single.triples(alone, ()).collect()) == expected


def test_spans_merge_where_they_overlap_or_touch(spark):
    rnd, begin = random.Random(2), dt.datetime(2023, 12, 20)
    rows = [(rnd.choice("abc"), rnd.randint(0, 900), rnd.choice([3, 10, 60, None] if n % 9 == 0 else [3, 10])) for n in range(150)]
    rows += [("touch", 0, 5), ("touch", 5, 5), ("touch", 11, 1), ("touch", 11, 1), ("long", 0, 800), ("long", 400, 1), ("long", 799, None)]
    days = collections.defaultdict(set)
    for key, at, length in rows:
        days[key].update(range(at, at + length if length else 2000))
    expected = set()
    for key, held in days.items():
        for day in sorted(held):
            if day - 1 not in held:
                stop = next(d for d in range(day, 2001) if d not in held)
                expected.add((key, begin + dt.timedelta(day), None if stop == 2000 else begin + dt.timedelta(stop)))
    frame = spark.createDataFrame([(k, begin + dt.timedelta(a), n and begin + dt.timedelta(a + n)) for k, a, n in rows],
                                  "key string, valid_from timestamp, valid_to timestamp")
    got = [tuple(r) for r in merged_spans(frame, ("key",)).collect()]
    assert len(got) == len(expected) and set(got) == expected
