"""Reports without reference SQL equal a plain-Python computation on the same inputs."""

import collections
import math

import pytest
from conftest import data_dir

from harmonia.plans import analytics
from harmonia.plans.knowledge import KnowledgeBase


@pytest.mark.parametrize("tables_set", ["sf0.01", "odd"])
def test_length_spread_equals_python(spark, tables_set):
    d = data_dir(tables_set)
    kb = KnowledgeBase(spark, d)
    members = collections.defaultdict(set)
    for r in kb.membership.collect():
        members[r.recording_group].add(r.recording_id)
    length = {r.id: r.length_ms for r in kb.cat.recording.select("id", "length_ms").collect()}
    names = {r.recording_group: r.name for r in kb.recording_groups.collect()}
    got = {r.recording_group: r for r in analytics.recording_group_length_spread(spark, d).collect()}
    assert set(got) == set(names)
    for g, name in names.items():
        recs = [m for m in members.get(g, ()) if m in length]
        timed = sorted(length[m] for m in recs if length[m] is not None)
        row = got[g]
        assert (row.name, row.recordings, row.timed) == (name, len(recs), len(timed))
        if not timed:
            assert row.shortest_ms is None and row.median_ms is None and row.longest_ms is None
            continue
        lower_median = timed[math.ceil(len(timed) * 0.5) - 1]
        assert (row.shortest_ms, row.median_ms, row.longest_ms) == (timed[0], lower_median, timed[-1])
        if timed[0] > 0:
            assert row.spread == pytest.approx(timed[-1] / timed[0])
        else:
            assert row.spread is None


@pytest.mark.parametrize("tables_set", ["sf0.01", "odd"])
def test_area_ancestors_equal_breadth_first_search(spark, tables_set):
    d = data_dir(tables_set)
    edges = collections.defaultdict(set)
    for r in KnowledgeBase(spark, d).link_table("area_area").collect():
        edges[r.area_id].add(r.area_id2)
    expected = {}
    for start in edges:
        frontier, depth, seen = {start}, 0, {}
        while frontier:
            depth += 1
            nxt = set()
            for v in frontier:
                for w in edges.get(v, ()):
                    if w not in seen:
                        seen[w] = depth
                        nxt.add(w)
            frontier = nxt
        for w, k in seen.items():
            expected[(start, w)] = k
    got = [(r.area_id, r.ancestor, r.depth) for r in analytics.area_ancestors(spark, d).collect()]
    assert len(got) == len({(a, b) for a, b, _ in got})
    assert {(a, b): k for a, b, k in got} == expected


@pytest.mark.parametrize("tables_set", ["sf0.01", "odd"])
def test_artist_components_equal_union_find(spark, tables_set):
    d = data_dir(tables_set)
    kb = KnowledgeBase(spark, d)
    ids = {r.id for r in kb.cat.artist.select("id").collect()}
    parent = {v: v for v in ids}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for r in kb.link_table("artist_artist").collect():
        if r.artist in ids and r.artist2 in ids:
            a, b = find(r.artist), find(r.artist2)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for v in ids:
        members[find(v)].append(v)
    expected = {v: min(vs) for vs in members.values() for v in vs}
    got = {r.artist: r.component for r in analytics.artist_components(spark, d).collect()}
    assert got == expected


@pytest.fixture(scope="module")
def small_graph(spark):
    from harmonia.plans import graph
    return [tuple(r) for r in graph.graph_triples(spark, data_dir("sf0.001")).collect()]


def test_entity_degree_equals_python(spark, small_graph):
    out_links, out_literals, in_links = (collections.Counter() for _ in range(3))
    iris = set()
    for s, _, o, kind, _, _ in small_graph:
        iris.add(s)
        if kind == "iri":
            iris.add(o)
            out_links[s] += 1
            in_links[o] += 1
        else:
            out_literals[s] += 1
    expected = {i: (out_links[i], out_literals[i], in_links[i]) for i in iris}
    got = {r.iri: (r.out_links, r.out_literals, r.in_links)
           for r in analytics.entity_degree(spark, data_dir("sf0.001")).collect()}
    assert got == expected


def test_predicate_stats_equal_python(spark, small_graph):
    triples, subjects, objects = collections.Counter(), collections.defaultdict(set), collections.defaultdict(set)
    for s, p, o, kind, dt, lang in small_graph:
        triples[p] += 1
        subjects[p].add(s)
        objects[p].add((o, kind, dt, lang))
    expected = {p: (triples[p], len(subjects[p]), len(objects[p])) for p in triples}
    d = data_dir("sf0.001")
    got = {r.predicate: (r.triples, r.subjects, r.objects) for r in analytics.predicate_stats(spark, d).collect()}
    assert got == expected
    approx = {r.predicate: r for r in analytics.approx_predicate_stats(spark, d).collect()}
    assert set(approx) == set(expected)
    for p, (n, subj, obj) in expected.items():
        assert approx[p].triples == n
        for exact, est in ((subj, approx[p].subjects), (obj, approx[p].objects)):
            assert est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact


def test_surface_index_and_ambiguity_equal_python(spark):
    from harmonia.plans import graph
    d = data_dir("sf0.01")
    kb = KnowledgeBase(spark, d)
    forms = [(r.kind, r.uri, list(r.surfaces)) for r in graph.entity_surface_forms(kb).collect()]
    index = collections.Counter()
    for kind, uri, surfaces in forms:
        for s in surfaces:
            if s != "":
                index[(s.lower(), kind, uri)] += 1
    got = {(r.surface_key, r.kind, r.uri): r.occurrences for r in graph.surface_form_index(spark, d).collect()}
    # Python and the JVM agree on lower case for these texts; a key that differs would show here
    assert got == dict(index)
    per_key = collections.defaultdict(lambda: [set(), set(), 0])
    for (key, kind, uri), n in index.items():
        per_key[key][0].add(uri)
        per_key[key][1].add(kind)
        per_key[key][2] += n
    expected = {k: (len(u), len(kd), n) for k, (u, kd, n) in per_key.items() if len(u) >= 2}
    amb = {r.surface_key: (r.entities, r.kinds, r.occurrences)
           for r in graph.surface_form_ambiguity(spark, d).collect()}
    assert amb == expected


@pytest.mark.parametrize("tables_set", ["sf0.01", "odd"])
def test_group_reports_equal_python(spark, tables_set):
    d = data_dir(tables_set)
    kb = KnowledgeBase(spark, d)
    c = kb.cat
    members = collections.defaultdict(set)
    for r in kb.membership.collect():
        members[r.recording_group].add(r.recording_id)
    artists = collections.defaultdict(set)
    for r in kb.recording_group_artist.collect():
        artists[r.recording_group].add(r.artist)
    tracks = collections.defaultdict(set)
    for r in c.track.select("id", "recording").collect():
        tracks[r.recording].add(r.id)
    rgs = collections.defaultdict(set)
    for r in kb.release_group_recording_group.collect():
        rgs[r.recording_group].add(r.release_group)
    names = {r.recording_group: r.name for r in kb.recording_groups.collect()}
    expected = {}
    for g, name in names.items():
        t = set().union(*(tracks.get(m, set()) for m in members.get(g, ())))
        expected[g] = (name, len(members.get(g, ())), len(artists.get(g, ())), len(t), len(rgs.get(g, ())))
    got = {r.recording_group: (r.name, r.recordings, r.artists, r.tracks, r.release_groups)
           for r in analytics.recording_group_stats(spark, d).collect()}
    assert got == expected
    order = sorted(expected, key=lambda g: (-expected[g][3], g.encode()))[:100]
    top = [(r.rank, r.recording_group, r.name, r.tracks)
           for r in analytics.top_recording_groups_by_tracks(spark, d).orderBy("rank").collect()]
    assert top == [(i + 1, g, expected[g][0], expected[g][3]) for i, g in enumerate(order)]


@pytest.mark.parametrize("tables_set", ["sf0.01", "odd"])
def test_credit_reports_equal_python(spark, tables_set):
    d = data_dir(tables_set)
    kb = KnowledgeBase(spark, d)
    credits = [tuple(r) for r in kb.credits.collect()]
    recs, rows = collections.defaultdict(set), collections.Counter()
    per_artist_recs, per_artist_titles = collections.defaultdict(set), collections.defaultdict(set)
    for rec, artist, title in credits:
        recs[(artist, title)].add(rec)
        rows[(artist, title)] += 1
        per_artist_recs[artist].add(rec)
        if title is not None:
            per_artist_titles[artist].add(title)
    got = {(r.artist, r.folded_title): (r.recordings, r.credit_rows)
           for r in analytics.grouping.credit_title_groups(kb.credits).collect()}
    assert got == {k: (len(v), rows[k]) for k, v in recs.items()}

    def order_key(k):
        artist, title = k
        return (-len(recs[k]), artist, title is not None, (title or "").encode("utf-8"))

    top = sorted(recs, key=order_key)[:100]
    hh = [(r.rank, r.artist, r.folded_title, r.recordings)
          for r in analytics.folded_title_heavy_hitters(spark, d).orderBy("rank").collect()]
    assert hh == [(i + 1, a, t, len(recs[(a, t)])) for i, (a, t) in enumerate(top)]
    approx = {r.artist: (r.recordings, r.titles) for r in analytics.approx_titles_per_artist(spark, d).collect()}
    assert set(approx) == set(per_artist_recs)
    for a, (n, titles) in approx.items():
        exact = len(per_artist_titles[a])
        assert n == len(per_artist_recs[a])
        assert titles == exact if exact <= 100 else abs(titles - exact) <= 0.05 * exact


@pytest.mark.parametrize("tables_set", ["sf0.01", "odd"])
def test_work_versions_equal_python(spark, tables_set):
    d = data_dir(tables_set)
    kb = KnowledgeBase(spark, d)
    seeds = collections.defaultdict(set)
    for r in kb.seeds.collect():
        seeds[r.work_id].add(r.recording_id)
    groups_of = collections.defaultdict(set)
    for r in kb.membership.collect():
        groups_of[r.recording_id].add(r.recording_group)
    artists_of = collections.defaultdict(set)
    for rec, artist, _ in (tuple(r) for r in kb.credits.collect()):
        artists_of[rec].add(artist)
    names = {r.id: r.name for r in kb.cat.composition.collect()}
    expected = {}
    for w, rs in seeds.items():
        g = set().union(*(groups_of.get(r, set()) for r in rs))
        a = set().union(*(artists_of.get(r, set()) for r in rs))
        expected[w] = (names[w], len(rs), len(g), len(a))
    got = {r.work_id: (r.name, r.recordings, r.groups, r.artists) for r in analytics.work_versions(spark, d).collect()}
    assert got == expected


def test_surface_collisions_by_kind_equal_python(spark):
    from harmonia.plans import graph
    d = data_dir("sf0.01")
    index = [(r.surface_key, r.kind, r.uri) for r in graph.surface_form_index(spark, d).collect()]
    per_key = collections.defaultdict(lambda: collections.defaultdict(set))
    for key, kind, uri in index:
        per_key[key][kind].add(uri)
    expected = {k: (len(kinds), len(kinds.get("artist", ())), len(kinds.get("recording_group", ())),
                    len(kinds.get("release_group", ())))
                for k, kinds in per_key.items() if len(kinds) >= 2}
    got = {r.surface_key: (r.kinds, r.artist_entities, r.recording_group_entities, r.release_group_entities)
           for r in graph.surface_form_collisions_by_kind(spark, d).collect()}
    assert got == expected
    assert expected


@pytest.mark.parametrize("tables_set", ["sf0.01", "odd"])
def test_artists_by_area_equal_a_walk_down_the_hierarchy(spark, tables_set):
    d = data_dir(tables_set)
    kb, below, expected = KnowledgeBase(spark, d), collections.defaultdict(set), collections.Counter()
    for r in kb.link_table("area_area").collect():
        below[r.area_id2].add(r.area_id)
    artists = collections.Counter(r.area for r in kb.cat.artist.select("area").collect() if r.area is not None)
    for r in kb.cat.area.collect():
        reached, todo = {r.id}, [r.id]
        while todo:
            new = below[todo.pop()] - reached
            reached |= new
            todo += new
        expected[(r.id, r.name, artists[r.id], sum(artists[a] for a in reached))] += 1
    got = analytics.artists_by_area_rollup(spark, d).collect()
    assert collections.Counter(map(tuple, got)) == expected
