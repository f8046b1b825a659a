import random

import numpy as np
import pyarrow as pa
from conftest import data_dir
from pyspark.sql import functions as F
from tables import documents

from harmonia.llm.weak_labels import classify, document_quality, label_model, measures, votes


def test_agrees_with_labels_it_never_saw(spark):
    labels = spark.read.parquet(data_dir("sf0.01") + "/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    found = document_quality(spark, data_dir("sf0.01")).join(labels, "doc_id")
    shares = {r["label"]: r["share"] for r in found.groupBy("label").agg(
        F.avg((F.col("keep").cast("int") == F.col("label")).cast("int")).alias("share")).collect()}
    assert shares[1] > 0.97 and shares[0] > 0.85


def test_label_model_finds_each_labellers_accuracy():
    rnd, right = np.random.default_rng(1), np.array([0.95, 0.9, 0.8, 0.7])
    truth = rnd.random(20_000) < 0.8
    cast = np.where(rnd.random((20_000, 4)) < right, truth[:, None], ~truth[:, None]) * 2 - 1
    patterns, at, counts = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    good = label_model(patterns.astype(np.int8), counts.astype(float))[at.ravel()] > 0.5
    assert (good == truth).mean() > 0.95


def test_measures_of_plain_texts():
    texts = pa.array(["two words", None, "", "go go go go", "A | B | C", "%%% ok###"])
    found = measures(texts)
    assert found[1].tolist() == found[2].tolist() == [0.0] * 6
    assert found[0].tolist() == [1.0] * 6
    assert found[3][[1, 4]].tolist() == [0.25, 0.25]
    assert round(found[4][5], 3) == 0.6 and found[5][3] == 0
    assert votes(texts).shape == (6, 6)


def test_odd_rows(spark):
    rnd = random.Random(2)
    rows = [(n, " ".join(rnd.sample(["some", "plain", "words", "here", "and", "there", "with", "no", "marks"], 9)), "en", "s") for n in range(60)]
    rows += [(100 + n, "BUY!! ### " * 30, "en", "s") for n in range(20)]
    rows += [(200, None, None, None), (201, "", "en", "s"), (202, "long text of words " * 50_000, "en", "s")]
    got = {r["doc_id"]: r for r in classify(documents(spark, rows, "votes")).collect()}
    assert len(got) == len(rows)
    assert [got[i]["keep"] for i in (200, 201)] == [False, False]
    assert not got[100]["keep"] and got[0]["keep"]
    assert classify(documents(spark, [])).count() == 0
