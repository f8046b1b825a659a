"""N-Triples lines: exact round trip, label read-back and the bounded dump."""

import collections

import pytest
from conftest import data_dir
from harmonia.plans import graph
from harmonia.storage import scratch_dir

TRIPLE_SCHEMA = "subject string, predicate string, object string, object_kind string, datatype string, lang string"

# Made-up literal texts that exercise every escape and the literal suffixes.
TRICKY = [
    'plain', 'with "quotes"', 'back\\slash', 'ends with backslash \\', '\\n is not a newline',
    'line\nbreak', 'cr\rhere', 'tab\there', '"^^<http://x>', 'a "quoted"^^<y> inside', '', '\\\\"',
    'Ωμέγα ΛΥΡΑΣ', 'next\x85line', 'line\u2028separator', 'paragraph\u2029separator', 'é decomposed', '  spaced  ',
]


@pytest.fixture(scope="module")
def dump(spark):
    d = data_dir("sf0.001")
    path = scratch_dir(spark, "test-dump")
    lines = graph.export_ntriples_lines(spark, d)
    blanks = spark.createDataFrame([("",), ("   ",), ("\t",)], "value string")
    lines.unionByName(blanks).write.text(path)
    return path


def test_label_forms_of_written_lines(spark, tmp_path):
    label = "<http://www.w3.org/2000/01/rdf-schema#label>"
    lines = [f'<http://e/area/1> {label} "Old Town"^^<http://t> .', f'<http://e/place/7> {label} "A  B \\"C\\""^^<http://t> .',
             f'<http://e/artist/2> {label} "Nobody"^^<http://t> .', "", "one two", '<http://e/area/3> <http://p> "x"^^<http://t> .']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{tmp_path}/dump")
    got = graph.label_forms_from_dump(spark, f"{tmp_path}/dump", f"{tmp_path}/labels").collect()
    assert {tuple(r) for r in got} == {("area", "http://e/area/1", "Old Town"), ("place", "http://e/place/7", 'A  B \\"C\\"')}
    assert [r.value for r in spark.read.text(f"{tmp_path}/labels/kind=area").collect()] == ["http://e/area/1\tOld Town"]
    assert [r.value for r in spark.read.text(f"{tmp_path}/labels/kind=place").collect()] == ['http://e/place/7\tA  B \\"C\\"']


def test_surface_lines_are_written(spark, tmp_path):
    rows = graph.artist_surface_forms(spark, data_dir("sf0.001"), output_dir=f"{tmp_path}/lines").collect()
    written = "\n".join(r.value for r in spark.read.text(f"{tmp_path}/lines").collect())
    assert sorted(written.split("\n")) == sorted("\n".join("\t".join([r.uri, *r.surfaces]) for r in rows).split("\n"))


def test_limited_dump_keeps_min_n_k_per_predicate(spark):
    d = data_dir("sf0.001")
    full = [r.value for r in graph.export_ntriples_lines(spark, d).collect()]
    per_pred = collections.Counter(v.split(" ")[1] for v in full)
    first = [r.value for r in graph.limited_ntriples_dump(spark, d, per_predicate=5).collect()]
    second = [r.value for r in graph.limited_ntriples_dump(spark, d, per_predicate=5).collect()]
    assert sorted(first) == sorted(second)
    assert len(first) == len(set(first)) and set(first) <= set(full)
    kept = collections.Counter(v.split(" ")[1] for v in first)
    assert kept == {p: min(n, 5) for p, n in per_pred.items()}


def test_extract_surface_forms_writes_all_outputs(spark):
    d = data_dir("sf0.001")
    out = scratch_dir(spark, "test-surface")
    rows = graph.extract_surface_forms(spark, d, out).collect()
    kinds = collections.Counter(r.kind for r in rows)
    assert set(kinds) == {"artist", "recording_group", "release_group", "area", "place"}
    lines = spark.read.text(f"{out}/surface_forms").count()
    assert lines == kinds["artist"] + kinds["recording_group"] + kinds["release_group"]
    labels = spark.read.text(f"{out}/labels")
    assert {r.kind for r in labels.select("kind").distinct().collect()} == {"area", "place"}
