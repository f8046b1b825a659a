"""Quality classifier without labelled data: heuristic labellers, their accuracies, and a linear scorer.

Overlapping heuristics vote on each document. Expectation-maximisation finds
how far each can be trusted from how they agree, and the resulting
probabilities train a linear model on hashed shape n-grams, which then
scores every document, also those on which no heuristic has an opinion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.texts import ODD, SPACE, flat_bytes, mixed, slices, word_hashes
from harmonia.sources.catalogue import table_path

#: Name, and the values at which a measure speaks for and against a text (between them it abstains).
LABELLERS = (
    ("letters among visible characters", 0.93, 0.85),
    ("words that differ from the word before", 0.97, 0.90),
    ("letters that are small", 0.90, 0.60),
    ("words without symbols", 0.97, 0.80),
    ("distinct words, for the text's length", 0.75, 0.40),
    ("words that aren't a lone bar or dash", 0.99, 0.90),
)
HASH_BITS = 11
FEATURES = (1 << HASH_BITS) + 1  # the first counts words that repeat the last one
TRAINING_ROWS = 4000
SLICE_BYTES = 1 << 20

_UPPER, _LOWER, _DIGIT = (np.zeros(256, bool) for _ in range(3))
_UPPER[65:91] = _LOWER[97:123] = _DIGIT[48:58] = True
_LOWER[128:] = True  # bytes of letters beyond ASCII
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?'\"()-")] = True
_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[_LOWER], _SHAPE[_UPPER], _SHAPE[_DIGIT], _SHAPE[SPACE] = 97, 65, 48, 32


def _by_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return sums[ends[1:]] - sums[ends[:-1]]


def measures(texts: pa.Array) -> np.ndarray:
    """One row per text with the measure of each labeller, all 0 for texts without words."""
    data, ends = flat_bytes(texts)
    words, first = word_hashes(data, ends)
    solid = ~SPACE[data]
    heads = np.flatnonzero(solid & np.concatenate([[True], ~solid[:-1]])[:len(data)] | np.isin(np.arange(len(data)), ends[:-1]) & solid)
    symbol = solid & ~(_LOWER | _UPPER | _DIGIT | _MARK)[data]
    within = np.add.reduceat(symbol, heads) if len(heads) else np.zeros(0)
    length = np.add.reduceat(solid, heads) if len(heads) else np.zeros(0)
    visible, letters = _by_text(solid, ends), _by_text((_LOWER | _UPPER)[data], ends)
    n = np.diff(first).astype(float)
    changes = np.concatenate([[True], words[1:] != words[:-1]])[:len(words)]
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    kinds = np.unique(mixed(words + owner.astype(np.uint64) * ODD), return_index=True)[1]
    distinct = np.bincount(owner[kinds], minlength=len(texts)).astype(float)
    lone = np.isin(data[heads], list(b"|-")) & (length == 1) if len(heads) else np.zeros(0)
    parts = [letters / np.maximum(visible, 1), _by_text(changes, first) / np.maximum(n, 1),
             _by_text(_LOWER[data], ends) / np.maximum(letters, 1), 1 - _by_text(within > 0, first) / np.maximum(n, 1),
             distinct / np.maximum(n, 1) * np.maximum(n / 100, 1) ** 0.3, 1 - _by_text(lone, first) / np.maximum(n, 1)]
    return np.where(n[:, None] > 0, np.stack(parts, axis=1), 0.0)


def votes(texts: pa.Array) -> np.ndarray:
    """1 for, -1 against, 0 no opinion: one row per text, one column per labeller."""
    found = measures(texts)
    good, bad = (np.array([x[k] for x in LABELLERS]) for k in (1, 2))
    return (found >= good).astype(np.int8) - (found < bad).astype(np.int8)


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text of each vote pattern is good, by expectation-maximisation.

    Labellers are taken to err independently, each at its own rate for good
    and for bad texts. The first guess takes a text for bad if any labeller speaks against it.
    """
    if not len(patterns):
        return np.zeros(0)
    good = np.where((patterns < 0).any(axis=1), 0.1, 0.9)
    cast = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        log_odds = np.log((counts @ good + 1) / (counts @ (1 - good) + 1))
        rates = [np.log(np.einsum("p,plv->lv", counts * side, cast) + 1) - np.log(counts @ side + 3) for side in (good, 1 - good)]
        good = 1 / (1 + np.exp(-np.clip(log_odds + np.einsum("plv,lv->p", cast, rates[0] - rates[1]), -30, 30)))
    return good


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text of each feature, hashed features): shapes of 4 characters, and words that repeat the last one."""
    data, ends = flat_bytes(texts)
    shape = _SHAPE[data]
    grams = np.zeros(max(0, len(shape) - 3), np.uint64)
    for k in range(4 if len(grams) else 0):
        grams = (grams << np.uint64(8)) | shape[k:k + len(grams)]
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    inside = owner[:len(grams)] == owner[3:]
    words, first = word_hashes(data, ends)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    same = np.flatnonzero((words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])) + 1 if len(words) else np.zeros(0, np.int64)
    hashed = (mixed(grams[inside]) >> np.uint64(64 - HASH_BITS)).astype(np.int64) + 1
    return (np.concatenate([owner[:len(grams)][inside], np.repeat(text_of[same], 6)]),
            np.concatenate([hashed, np.zeros(6 * len(same), np.int64)]))


def shares(texts: pa.Array) -> np.ndarray:
    """Share of each hashed feature among a text's features, under a square root."""
    owner, feature = features(texts)
    sums = np.bincount(owner * FEATURES + feature, minlength=len(texts) * FEATURES).reshape(len(texts), FEATURES)
    return np.sqrt(sums / np.maximum(sums.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def fit_scorer(rows: np.ndarray, good: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic model, its intercept last, fitted to probabilities by gradient steps."""
    x, good = np.concatenate([rows, np.ones((len(rows), 1), np.float32)], axis=1), good.astype(np.float32)
    weights, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(rounds if len(rows) else 0):
        error = good - 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        speed = 0.9 * speed + error @ x / np.float32(len(x)) - np.float32(1e-4) * weights
        weights += 2 * speed
    return weights


def classify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_rows: int = TRAINING_ROWS,
             least: float = 0.5) -> DataFrame:
    """(id, votes, weak_label, quality, keep) per document; kept are those with a quality of at least ``least``.

    Accuracies are estimated from the votes on all documents. The scorer is
    fitted on about ``training_rows`` documents, picked by a hash of their ids.
    Null and empty texts have quality 0 and aren't kept.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    base = 3 ** np.arange(len(LABELLERS))

    @F.arrow_udf("int")
    def pattern(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch([texts], ["text"])
        codes = [(votes(part.column(0)) + 1) @ base for part in slices(batch, 0, SLICE_BYTES)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *codes]), pa.int32())

    voted = texts.withColumn("pattern", pattern("text"))
    counted = voted.filter(F.length("text") > 0).groupBy("pattern").count().toPandas()  # at most 3 to the number of labellers
    known = counted["pattern"].to_numpy(np.int64)
    good = label_model((known[:, None] // base % 3 - 1).astype(np.int8), counted["count"].to_numpy(float))
    label = np.full(3 ** len(LABELLERS), 0.5)
    label[known] = good

    total = max(1, int(counted["count"].sum()))
    rate = int(min(1.0, training_rows / total) * 1_000_003)
    sample = voted.filter((F.length("text") > 0) & (F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < rate))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, SLICE_BYTES):
                rows = [r.tobytes() for r in shares(part.column(0)).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), part.column(1)], ["shares", "pattern"])

    fitted: pd.DataFrame = sample.select("text", "pattern").mapInArrow(described, "shares binary, pattern int").toPandas()
    rows = np.frombuffer(b"".join(fitted["shares"]), np.float16).reshape(-1, FEATURES).astype(np.float32)
    weights = fit_scorer(rows, label[fitted["pattern"].to_numpy(np.int64)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                column = part.column(1)
                cast, filled = votes(column), np.array([bool(t) for t in pa.compute.binary_length(column).fill_null(0).to_pylist()])
                quality = np.where(filled, 1 / (1 + np.exp(-(shares(column) @ weights[:-1] + weights[-1]))), 0.0).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(cast.astype(np.int32).tolist(), pa.list_(pa.int32())),
                     pa.array(np.where(filled, label[(cast + 1) @ base], 0.0)), pa.array(quality), pa.array(filled & (quality >= least))],
                    ["id", "votes", "weak_label", "quality", "keep"])

    kind = f"id {texts.schema['id'].dataType.simpleString()}, votes array<int>, weak_label double, quality double, keep boolean"
    return texts.mapInArrow(score, kind).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, and whether to keep it."""
    return classify(spark.read.parquet(table_path(tables_dir, "documents")))
