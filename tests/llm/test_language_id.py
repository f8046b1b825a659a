from collections import Counter
from math import exp, isclose, log

import numpy as np
from conftest import data_dir
from tables import documents
from pyspark.sql import functions as F

from harmonia.llm import language_id
from harmonia.llm.texts import mixed


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    found = language_id.document_languages(spark, data_dir("sf0.01")).join(docs.select("doc_id", "lang"), "doc_id")
    right, rows = found.filter("held_out and lang is not null").agg(
        F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 200
    assert right / rows > 0.97


def test_odd_texts(spark):
    rows = [(n, "the cat and the hat " * 3, "en", "s") for n in range(20)]
    rows += [(100 + n, "der hund und die katze " * 3, "de", "s") for n in range(20)]
    rows += [(300, None, "en", "s"), (301, "", "de", "s"), (302, "12 !? 34", "en", "s"), (303, "the hat " * 200_000, None, None)]
    frame = documents(spark, rows, "found")
    model = language_id.train(frame)
    assert model.languages == ["de", "en"]
    got = {r["doc_id"]: r["p"] for r in frame.select("doc_id", language_id.identify(model, F.col("text")).alias("p")).collect()}
    assert {got[i]["lang_pred"] for i in (300, 301, 302)} == {"und"}
    assert got[0]["lang_pred"] == got[303]["lang_pred"] == "en" and got[100]["lang_pred"] == "de"
    assert all(0 <= x["score"] <= 1 for x in got.values())
    kept = language_id.keep_identified(frame)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == set(got) - {300, 301, 302}


def test_nothing_to_learn_from(spark):
    empty = documents(spark, [])
    assert language_id.keep_identified(empty).count() == 0
    assert language_id.train(empty).predict(["text"])[0] == ["und"]


def test_long_texts_in_pieces_have_the_same_grams(monkeypatch):
    text = "Ein langer Text, mit Wörtern und 12 Zahlen."
    whole = sorted(g for _, grams in language_id._grams([text]) for g in grams)
    monkeypatch.setattr(language_id, "CHUNK", 5)
    assert sorted(g for _, grams in language_id._grams([text]) for g in grams) == whole


def plain_grams(text):
    """Buckets of a text's letters, pairs that start with a letter, and triples around one."""
    signs = [ord(c) if c.isalpha() else 32 for c in f" {text.lower()} "]
    grams = []
    for before, letter, after in zip(signs, signs[1:], signs[2:]):
        if letter != 32:
            two = letter | after << 21
            grams += [letter, (two + (1 << 63)) % 2 ** 64, (two | before << 42) % 2 ** 64]
    return [int(h) >> 48 for h in mixed(np.array(grams, np.uint64))]


def test_equals_naive_bayes_in_plain_python(spark):
    texts = [("en", "The cat sat on the mat."), ("de", "Der Hund läuft über die Straße!"), ("en", "a hat, 12 cats"), ("fr", "Où est l'été ?")]
    asked = ["the dog", "die Katze", "été", "l'hat über 3"]
    counts = {lang: Counter(g for own, t in texts if own == lang for g in plain_grams(t)) for lang in ("de", "en", "fr")}
    model = language_id.train(documents(spark, [(n, t, lang, "s") for n, (lang, t) in enumerate(texts)]))
    for text, lang, score in zip(asked, *model.predict(asked)):
        sums = {k: sum(log((c[g] + 0.5) / (c.total() + 0.5 * language_id.BUCKETS)) for g in plain_grams(text)) for k, c in counts.items()}
        best = max(sums, key=sums.get)
        assert lang == best
        assert isclose(score, 1 / sum(exp(x - sums[best]) for x in sums.values()), rel_tol=1e-3)
