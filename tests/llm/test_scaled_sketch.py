import hashlib

import pyarrow as pa
import pytest
from tables import as_tables, documents

from harmonia.llm.scaled_sketch import as_text, document_fingerprints, likeness, merged, sketches


def fingerprint(text):
    return as_text(sketches(pa.array([text], pa.string()))[0])


def numbers(a, b):
    return " ".join(f"word{n}" for n in range(a, b))


def test_edits_and_neighbours_match_the_plain_procedure(spark, tmp_path):
    rows = [(7 * n % 101, numbers(40 * n, 40 * n + n), "en", "s") for n in range(101)]
    rows += [(500, None, None, None), (501, "é" * 5, "fr", "s"), (502, "", "en", "s"), (503, numbers(0, 40_000), "en", "s"),
             (504, numbers(0, 40_000), "en", "s")]
    got = {r["doc_id"]: r for r in document_fingerprints(spark, as_tables(documents(spark, rows, "part"), tmp_path / "t")).collect()}
    order = sorted(((i, t or "") for i, t, _, _ in rows), reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = got[i]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (row["fingerprint"], row["edited_fingerprint"]) == (fingerprint(text), fingerprint(edited))
        assert row["near_edited"] == likeness(fingerprint(text), fingerprint(edited))
        assert row["near_next"] == likeness(fingerprint(text), fingerprint(after))
    assert got[504]["near_next"] == 1
    assert 0.45 < got[503]["near_edited"] < 0.55


def test_likeness_estimates_containment_of_unequal_texts():
    short, long = fingerprint(numbers(0, 2000)), fingerprint(numbers(1000, 60_000))
    assert likeness(short, long) == pytest.approx(0.5, abs=0.12)
    assert fingerprint(numbers(0, 2000)) == short
    assert likeness(fingerprint("a b"), fingerprint("a c")) == 0


def test_fingerprints_merge():
    a, b = numbers(0, 3000), numbers(2900, 6000)
    assert likeness(merged(fingerprint(a), fingerprint(b)), fingerprint(numbers(0, 6000))) == 1


def test_short_texts_are_found_whole_in_a_long_one(spark, tmp_path):
    long, short = numbers(0, 3000), [numbers(20 * n, 20 * n + 8) for n in range(40)]
    rows = [row for n, text in enumerate(short) for row in ((2 * n + 1, text, "en", "s"), (2 * n, long, "en", "s"))]
    got = document_fingerprints(spark, as_tables(documents(spark, rows), tmp_path / "t")).collect()
    assert [r["in_next"] for r in got if r["doc_id"] % 2] == [1.0] * len(short)
    assert {merged(fingerprint(text), fingerprint(long)) for text in short} == {fingerprint(long)}


@pytest.mark.parametrize("rows", [[], [(4, "only one text here", "en", "s")]])
def test_small_tables(spark, tmp_path, rows):
    got = document_fingerprints(spark, as_tables(documents(spark, rows), tmp_path / "t")).collect()
    assert [(r["doc_id"], r["near_next"]) for r in got] == [(i, 1.0) for i, *_ in rows]
