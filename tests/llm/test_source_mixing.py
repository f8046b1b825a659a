import random
import re

import pytest
from tables import as_tables, documents

from harmonia.llm.source_mixing import document_mix, mix


def expected_targets(sizes: dict) -> dict:
    """Share by weight, take out what is over three times a source's size, and share again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {s: n % 3 + 1 for n, s in enumerate(names)}
    left, open_sources, out = float(sum(sizes.values())), set(names), {}
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 3 * sizes[s]}
        if not full:
            return out | {s: level * weights[s] for s in open_sources}
        for s in full:
            out[s] = 3.0 * sizes[s]
            left -= out[s]
        open_sources -= full
    return out


def test_targets_and_copies_match_the_plain_procedure(spark, tmp_path):
    rnd = random.Random(3)
    sources = ["b", "a", None, "é", "z", "Z", "tiny"]
    rows = [(n, " ".join(["w"] * rnd.randint(0, 40)) + " x", "en", rnd.choice(sources[:6])) for n in range(900)]
    rows += [(2000, None, None, "a"), (2001, "", None, None), (2002, "one\ttwo\x0bthree", "en", "tiny")]
    got = {r["doc_id"]: r for r in document_mix(spark, as_tables(documents(spark, rows, "size"), tmp_path / "t")).collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _, _ in rows}
    sums = {s: sum(size[i] for i, _, _, x in rows if x == s) for s in sources}
    targets = expected_targets(sums)
    assert len(got) == len(rows)
    for i, _, _, s in rows:
        assert (got[i]["size"], got[i]["source_size"]) == (size[i], sums[s])
        assert got[i]["target"] == pytest.approx(targets[s])
        rate = targets[s] / sums[s]
        assert got[i]["taken"] in {size[i] * int(rate), size[i] * min(3, int(rate) + 1)}
    for s in sources[:6]:
        assert sum(got[i]["taken"] for i, _, _, x in rows if x == s) == pytest.approx(targets[s], rel=0.25)


def test_mix_repeats_rows_and_keeps_their_columns(spark):
    frame = documents(spark, [(n, "a b c", "en", "abc"[n % 3]) for n in range(300)], "mix")
    mixed = mix(frame)
    assert mixed.columns == frame.columns
    assert mixed.count() == pytest.approx(300, rel=0.2)
    assert sorted(r[0] for r in mixed.collect()) == sorted(r[0] for r in mix(frame).collect())


def test_tables_without_words(spark):
    assert mix(documents(spark, [])).count() == 0
    assert mix(documents(spark, [(1, None, None, None), (2, " ", None, "a")])).count() == 0
