"""Phrase search and name lookup equal plain scans of all titles and names."""

import collections
import random
import unicodedata

import pytest
from pyspark.sql import functions as F
from harmonia.operators.phrase_index import PhraseIndex, write_phrase_index


def words(text):
    """Runs of letters, marks and numbers."""
    out, run = [], ""
    for c in unicodedata.normalize("NFC", (text or "").lower()) + " ":
        if unicodedata.category(c)[0] in "LMN":
            run += c
        elif run:
            out.append(run)
            run = ""
    return out


def scan(phrases, entries):
    """First ten entries of each phrase by weight, and the number of all."""
    hits = collections.defaultdict(list)
    sizes = {len(p.split(" ")) for p in phrases}
    for i, text, weight in entries:
        w = words(text)
        for phrase in {" ".join(w[at:at + n]) for n in sizes for at in range(len(w) - n + 1)} & phrases:
            hits[phrase].append((-weight, i))
    return {(p, n, len(found), i, -weight) for p, found in hits.items() for n, (weight, i) in enumerate(sorted(found)[:10], 1)}


def test_phrases_of_few_words_and_parts_read(spark, tmp_path):
    rnd = random.Random(1)
    entries = [(n, " ".join(rnd.choice("aabcdé") for _ in range(rnd.randint(0, 9))), n % 7) for n in range(400)] + [(900, None, 1), (901, "-", 1)]
    frame = spark.createDataFrame(entries, "id long, text string, weight long")
    write_phrase_index(frame.limit(3), str(tmp_path))
    write_phrase_index(frame, str(tmp_path))
    index = PhraseIndex(spark, str(tmp_path))
    phrases = {" ".join(rnd.choice("aabcdéx") for _ in range(n)) for n in (1, 1, 2, 2, 3, 4, 5, 6) for _ in range(9)}
    asked = spark.createDataFrame([(p,) for p in phrases] + [("",), (None,)], "phrase string")
    assert {tuple(r) for r in index.search(asked).collect()} == scan(phrases, entries)
    parts = index.places(spark.createDataFrame([(5,)], "bucket int"))
    assert all("bucket=5/" in r[0] for r in parts.select(F.input_file_name()).distinct().collect())


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
