"""Link tables: the fused pass equals the per-table build; link triples equal
a plain-Python mapping of the link tables."""

import collections

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from harmonia.functions.text import forward_property, inverse_property
from harmonia.operators.links import LINK_TABLES
from harmonia.operators.mapping import DEFAULT_ENTITY_BASE as E
from harmonia.operators.mapping import DEFAULT_ONTOLOGY_BASE as O
from harmonia.plans import graph
from harmonia.plans.knowledge import KnowledgeBase

PATHS = {"Artist": "artist/", "ReleaseGroup": "release-group/", "RecordingGroup": "work/", "Place": "place/",
         "Area": "area/", "Label": "label/"}


@pytest.fixture(scope="module")
def properties(spark):
    """Property names of all labels and reverse phrases; what they must look like is in test_property_names."""
    types = spark.read.parquet(f"{data_dir('sf0.01')}/relation_type.parquet")
    rows = types.select("name", forward_property(F.col("name")), "reverse_phrase", inverse_property(F.col("reverse_phrase"))).collect()
    return {r[0]: r[1] for r in rows}, {r[2]: r[3] for r in rows}


@pytest.fixture(scope="module")
def kb(spark):
    return KnowledgeBase(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def per_table(kb):
    out = {}
    for t in LINK_TABLES:
        rows = kb.link_table(t.name).collect()
        out[t.name] = [(str(r[0]), str(r[1]), r[2], r[3], r[4]) for r in rows]
    return out


def test_fused_rows_equal_per_table_build(kb, per_table):
    fused = collections.Counter(
        (r.link_table, r.left, r.right, r.link_type, r.link_label, r.reverse_link) for r in kb.fused_links.collect())
    expected = collections.Counter((name, *row) for name, rows in per_table.items() for row in rows)
    assert fused == expected


def test_link_triples_equal_python_mapping(spark, kb, per_table, properties):
    c = kb.cat
    keys = {
        "Artist": {str(r.id): E + "artist/" + r.gid for r in c.artist.collect()},
        "ReleaseGroup": {r.gid: E + "release-group/" + r.gid for r in c.release_group.collect()},
        "RecordingGroup": {r.recording_group: E + "work/" + r.recording_group
                           for r in kb.recording_groups.collect()},
        "Area": {str(r.id): E + "area/" + str(r.id) for r in c.area.collect()},
        "Place": {str(r.id): E + "place/" + str(r.id) for r in c.establishment.collect() if r.kind == "place"},
        "Label": {str(r.id): E + "label/" + str(r.id) for r in c.establishment.collect() if r.kind == "label"},
    }
    fwd, inv = set(), set()
    for t in LINK_TABLES:
        for left, right, _, label, reverse in per_table[t.name]:
            if left in keys[t.left_class] and right in keys[t.right_class]:
                s, o = keys[t.left_class][left], keys[t.right_class][right]
                fwd.add((s, O + properties[0][label], o, "iri", None, None))
                if reverse is not None:
                    inv.add((o, O + properties[1][reverse], s, "iri", None, None))
    d = data_dir("sf0.01")
    got_fwd = [tuple(r) for r in graph.link_triples(spark, d).collect()]
    got_inv = [tuple(r) for r in graph.inverse_link_triples(spark, d).collect()]
    assert len(got_fwd) == len(set(got_fwd)) and set(got_fwd) == fwd
    assert len(got_inv) == len(set(got_inv)) and set(got_inv) == inv


def test_bridge_spec_has_forward_and_inverse_rows(spark, per_table, properties):
    spec = graph.bridge_spec(spark, data_dir("sf0.01")).collect()
    keys = collections.Counter((r.link_table, r.link_type, r.inverse) for r in spec)
    assert all(n == 1 for n in keys.values())
    expected = set()
    for t in LINK_TABLES:
        for _, _, lt, label, reverse in per_table[t.name]:
            expected.add((t.name, lt, properties[0][label], False, t.left_class, t.right_class))
            if reverse is not None:
                expected.add((t.name, lt, properties[1][reverse], True, t.right_class, t.left_class))
    assert {tuple(r) for r in spec} == expected


def test_property_names(spark):
    df = spark.createDataFrame([("design/artwork", "{additional} guest & co/x"), ("a b", "{a} {b}")], "l string, r string")
    got = df.select(forward_property(F.col("l")), inverse_property(F.col("r"))).collect()
    assert [tuple(r) for r in got] == [("design_artwork", "_guest___co_x"), ("a_b", "_")]


def test_tables_cut_from_fused_rows_equal_per_table_build(kb):
    from harmonia.operators.links import link_table_from_fused
    for t in LINK_TABLES:
        direct = kb.link_table(t.name)
        cut = link_table_from_fused(kb.fused_links, t)
        assert cut.schema == direct.schema, t.name
        assert collections.Counter(map(tuple, cut.collect())) == collections.Counter(map(tuple, direct.collect())), t.name


def test_fused_rows_read_relationships_once_per_end_combination(kb):
    # kept-kept, kept-mapped and mapped-mapped ends: three reads, never one per table or source
    plan = kb.fused_links._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.split("\n") if "Relation [" in line and "entity0" in line]
    assert len(scans) == 3


def test_work_links_meet_each_group_once(spark):
    from harmonia.operators.links import EndMap, EndMaps

    groups = spark.createDataFrame([(n, "g", 7) for n in range(50)], "recording_id long, recording_group string, work_id long")
    works = EndMaps(groups, None, None).frame(EndMap("work"))
    assert [tuple(r) for r in works.collect()] == [(7, "g")]
