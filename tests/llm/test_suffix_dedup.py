import hashlib
import random
from collections import Counter

from tables import as_tables, documents

from harmonia.llm import suffix_dedup
from harmonia.llm.suffix_dedup import document_repeats, remove_repeats


def plain(rows):
    raw = {i: (t or "").encode() for i, t, _, _ in rows}
    seen = Counter(r[k:k + 200] for r in raw.values() for k in range(len(r) - 199))
    out = {}
    for i, r in raw.items():
        gone = [False] * len(r)
        for k in range(len(r) - 199):
            if seen[r[k:k + 200]] > 1:
                gone[k:k + 200] = [True] * 200
        spans = sum(g and not b for g, b in zip(gone, [False, *gone]))
        out[i] = (len(r), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(r, gone) if not g)).hexdigest())
    return out


def cases():
    rnd = random.Random(11)
    letters = "abcdé \n"

    def text(n):
        return "".join(rnd.choice(letters) for _ in range(n))

    passages = [text(n) for n in (190, 199, 230, 400, 900)]
    rows = []
    for n in range(120):
        parts = [text(rnd.randint(0, 300))]
        for _ in range(rnd.randint(0, 3)):
            passage = rnd.choice(passages)
            cut = rnd.randint(0, len(passage) // 2)
            parts += [passage[cut:cut + rnd.randint(150, 900)], text(rnd.randint(0, 9))]
        rows.append((n, "".join(parts), "en", "s"))
    whole = text(700)
    return rows + [(500 + n, whole[:650 + n], "en", "s") for n in range(30)] + [
        (600, None, None, None), (601, "", "en", "s"), (602, "x" * 900, "en", "s"), (603, "ab" * 300 + "c", "en", "s"),
        (604, passages[4] + text(50) + passages[4], "en", "s"), (605, text(200), "en", "s"), (606, "\0" * 250 + "a" + "\0" * 220, "en", "s")]


def test_equals_counting_all_strings(spark, tmp_path, monkeypatch):
    rows = cases()
    tables = as_tables(documents(spark, rows, "spans"), tmp_path / "t")
    expected = plain(rows)
    assert {r[0]: tuple(r)[1:] for r in document_repeats(spark, tables).collect()} == expected


def test_common_phrases_in_differing_texts_are_spread(spark, tmp_path, monkeypatch):
    rnd = random.Random(3)

    def text(n):
        return "".join(rnd.choice("abcdefgh ") for _ in range(n))

    phrases, rows = [text(n) for n in (60, 130, 230)], []
    for n in range(400):
        own = [text(170), phrases[n % 2], text(170), phrases[2], text(170)]
        rows += [(2 * n, "".join(own), "en", "s"), (2 * n + 1, "".join([text(20), own[0][40:], *own[1:3], text(20)]), "en", "s")]
    sort = suffix_dedup._sort_bucket

    def bounded(bucket):
        assert bucket.num_rows < 300
        return sort(bucket)

    monkeypatch.setattr(suffix_dedup, "_sort_bucket", bounded)
    monkeypatch.setattr(suffix_dedup, "BUCKET_ROWS", 100)
    found = document_repeats(spark, as_tables(documents(spark, rows), tmp_path / "t"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain(rows)


def test_pieces_of_long_texts_hold_the_same_strings(monkeypatch):
    import numpy as np

    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    starts = [(a - k, int(h)) for h, a, f, n in zip(*(suffix_dedup.anchors(data)[c] for c in ("anchor", "at", "far", "near"))) for k in range(n, f + 1)]
    assert sorted(s for s, _ in starts) == list(range(5000 - 199))
    part = suffix_dedup.anchors(data[1000:2000])
    own = {a + 1000 - k: int(h) for h, a, f, n in zip(*(part[c] for c in ("anchor", "at", "far", "near"))) for k in range(n, f + 1)}
    assert own == {s: h for s, h in starts if s in own} and len(own) == 801


def test_cleaned_documents_keep_their_columns(spark):
    frame = documents(spark, cases(), "id")
    cleaned = remove_repeats(frame)
    assert cleaned.columns == frame.columns
    got = {r["doc_id"]: r for r in cleaned.collect()}
    assert got[600]["text"] is None and got[601]["text"] == ""
    assert 602 not in got and 510 not in got
    assert got[605]["n_chars"] == len(got[605]["text"]) == 200
    assert remove_repeats(documents(spark, [])).count() == 0


def test_rows_with_one_id_or_none_lose_only_their_own_passages(spark):
    rnd = random.Random(9)
    own = ["".join(rnd.choice("abcdefgh ") for _ in range(900)) for _ in range(4)]
    passage = "".join(rnd.choice("ijklmnop ") for _ in range(300))
    rows = [(1, own[0], "en", "s"), (1, own[1][:400] + "1" + passage + "2" + own[1][400:], "en", "s"), (None, own[2] + "3" + passage, "en", "s"), (None, own[3], "en", "s")]
    got = sorted(len(r["text"]) for r in remove_repeats(documents(spark, rows)).collect())
    assert got == [900, 900, 901, 902]
