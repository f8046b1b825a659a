"""Triples of classes, names, areas, makers and containment, worked out from the raw tables."""

import re

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from harmonia.plans import analytics, graph
from harmonia.plans.knowledge import KnowledgeBase
from harmonia.sources.catalogue import Catalogue

BASE = "http://catalogue.example/"
CLASSES = {
    "artist": "http://purl.org/ontology/mo/MusicArtist",
    "release-group": "http://purl.org/ontology/mo/SignalGroup",
    "work": "http://purl.org/ontology/mo/MusicalWork",
    "place": "http://www.w3.org/2003/01/geo/wgs84_pos#SpatialThing",
    "area": "http://www.w3.org/2003/01/geo/wgs84_pos#SpatialThing",
    "label": "http://purl.org/ontology/mo/Label",
}
MAKER = "http://xmlns.com/foaf/0.1/maker"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    d = data_dir(request.param)
    kb = KnowledgeBase(spark, d)
    members = {tuple(r) for r in kb.membership.select("recording_id", "recording_group").collect()}
    return d, kb.cat, members, {r.recording_group: r.name for r in kb.recording_groups.collect()}


def triples(frame):
    rows = [tuple(r) for r in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def names(cat, groups):
    """(path of the class, key in the IRI): name of every entity."""
    out = {("work", g): name for g, name in groups.items()}
    out |= {("artist", r.gid): r.name for r in cat.artist.collect()}
    out |= {("release-group", r.gid): r.name for r in cat.release_group.collect()}
    out |= {("area", r.id): r.name for r in cat.area.collect()}
    return out | {(r.kind, r.id): r.name for r in cat.establishment.collect() if r.kind in ("place", "label")}


def test_types_and_names(spark, tables):
    d, cat, _, groups = tables
    entities = names(cat, groups)
    uris = {r.uri for r in graph.entity_uri_map(spark, d).collect()}
    assert uris == {f"{BASE}{path}/{key}" for path, key in entities}
    assert triples(graph.class_type_triples(spark, d)) == {
        (f"{BASE}{path}/{key}", "http://www.w3.org/1999/02/22-rdf-syntax-ns#type", CLASSES[path], "iri", None, None)
        for path, key in entities}
    assert triples(graph.name_literal_triples(spark, d)) == {
        (f"{BASE}{path}/{key}", "http://www.w3.org/2000/01/rdf-schema#label", name, "literal",
         None if path == "artist" else "http://www.w3.org/2001/XMLSchema#string", None)
        for (path, key), name in entities.items() if name is not None}


def test_makers(spark, tables):
    d, cat, members, groups = tables
    artists = {r.id: r.gid for r in cat.artist.collect()}
    credits = [(r.artist_credit, artists[r.artist]) for r in cat.artist_credit_name.collect() if r.artist in artists]
    credit_of = {r.id: r.artist_credit for r in cat.recording.collect()}
    made = {}
    for recording, group in members:
        made.setdefault(credit_of.get(recording), set()).add(f"work/{group}")
    for r in cat.release_group.collect():
        made.setdefault(r.artist_credit, set()).add(f"release-group/{r.gid}")
    want = {(BASE + what, MAKER, f"{BASE}artist/{gid}", "iri", None, None) for credit, gid in credits for what in made.get(credit, ())}
    assert triples(graph.maker_triples(spark, d)) == want


def test_containment(spark, tables):
    d, cat, members, groups = tables
    recordings = {r.id for r in cat.recording.collect()}
    gids = {r.id: r.gid for r in cat.release_group.collect()}
    release = {r.id: gids.get(r.release_group) for r in cat.release.collect()}
    of_recording = {}
    for recording, group in members:
        of_recording.setdefault(recording, set()).add(group)
    pairs = {(f"{BASE}release-group/{release[t.release]}", f"{BASE}work/{group}") for t in cat.track.collect()
             if t.recording in recordings and release.get(t.release) for group in of_recording.get(t.recording, ())}
    want = {(a, f"{BASE}ontology/contains", b, "iri", None, None) for a, b in pairs}
    want |= {(b, f"{BASE}ontology/contained_in", a, "iri", None, None) for a, b in pairs}
    assert triples(graph.containment_triples(spark, d)) == want


def test_degrees_come_from_one_pass_over_the_graph(spark, capsys):
    d = data_dir("sf0.001")
    degrees = analytics.entity_degree(spark, d)
    degrees.explain()
    assert len(re.findall(r"FileScan parquet \[recording#\d+L?,release#\d+L?\]", capsys.readouterr().out)) == 1
    want = {}
    for r in graph.graph_triples(spark, d).collect():
        want.setdefault(r.subject, [0, 0, 0])[r.object_kind != "iri"] += 1
        if r.object_kind == "iri":
            want.setdefault(r.object, [0, 0, 0])[2] += 1
    assert {r.iri: [r.out_links, r.out_literals, r.in_links] for r in degrees.collect()} == want


def test_link_named_like_containment_gives_no_triple_twice(spark):
    cat = Catalogue(spark, data_dir("sf0.001"))
    named = cat.with_tables(relation_type=cat.relation_type.withColumn("name", F.lit("contains")).withColumn("reverse_phrase", F.lit("contained in")))
    found = triples(graph.Graph(KnowledgeBase(spark, "", named)).all())
    assert {p for _, p, *_ in found if p.startswith(f"{BASE}ontology/")} == {f"{BASE}ontology/{p}" for p in ("contains", "contained_in", "sm_area")}
