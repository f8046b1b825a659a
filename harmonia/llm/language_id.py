"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.texts import mixed, unused_name
from harmonia.sources.catalogue import table_path

BUCKETS = 1 << 16
UNKNOWN = "und"
TRAINING_ROWS = 20_000
CHUNK = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """(text index, buckets of its 1-, 2- and 3-grams) in pieces of bounded length.

    Every n-gram starts at a letter or, for 3-grams, one character before it;
    other characters count as spaces. Pieces overlap so that none is lost.
    """
    for n, text in enumerate(texts):
        low = (text or "").lower()
        for at in range(0, len(low), CHUNK):
            piece = low[max(0, at - 1):at + CHUNK + 1]
            codes = np.frombuffer(f" {piece} ".encode("utf-32-le", "replace"), np.uint32)
            is_letter = _letters()[codes]
            codes = np.where(is_letter, codes, 32).astype(np.uint64)
            here = np.flatnonzero(is_letter)
            here = here[(here >= (2 if at else 1)) & (here < len(codes) - (2 if at + CHUNK < len(low) else 1))]
            one = codes[here]
            two = one | codes[here + 1] << np.uint64(21)
            three = two | codes[here - 1] << np.uint64(42)
            grams = np.concatenate([one, two + np.uint64(1 << 63), three])
            yield n, (mixed(grams) >> np.uint64(48)).astype(np.int64)


class LanguageModel:
    """Log-probabilities of hashed n-grams for each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.log_p = np.log(smooth / smooth.sum(axis=0)).astype(np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Best language of each text and its share of the probability; ties go to the first name.

        Null texts and texts without letters are ``und`` with score 0, and so
        is every text when no language was learned.
        """
        totals, seen = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), bool)
        for n, grams in _grams(texts):
            if len(grams) and self.languages:
                seen[n] = True
                used, counts = np.unique(grams, return_counts=True) if len(grams) > BUCKETS else (grams, None)
                rows = self.log_p[used]
                totals[n] += rows.sum(axis=0, dtype=np.float64) if counts is None else counts @ rows
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = totals.argmax(axis=1)
        score = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        return ([self.languages[b] if s else UNKNOWN for b, s in zip(best, seen, strict=True)],
                np.where(seen, score, 0.0))


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          rows_per_language: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from rows with a text and a language; others are ignored.

    Of a language with more than ``rows_per_language`` rows, about that many
    are used, picked by a hash of their ids, so training costs the same on
    any corpus while rare languages keep all their rows.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
                           ).filter("text is not null and lang is not null")
    known = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(known)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    rate = F.element_at(F.create_map(*[F.lit(x) for k, n in known.items() for x in (k, rows_per_language / n)]),
                        F.col("lang"))
    picked = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < rate * 1_000_003).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            of = [languages.index(x) for x in batch.column(1).to_pylist()]
            for n, grams in _grams(batch.column(0).to_pylist()):
                sums[of[n]] += np.bincount(grams, minlength=BUCKETS)
        lang, bucket = sums.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(sums[lang, bucket])],
                                         ["lang", "bucket", "n"])

    sums = picked.mapInArrow(count, "lang long, bucket long, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros((BUCKETS, len(languages)))
    counts[sums["bucket"], sums["lang"]] = sums["n"]
    return LanguageModel(languages, counts)


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct of lang_pred and score for a text column, by the model's broadcast matrix."""

    @F.arrow_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            langs, scores = model.predict(texts.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return predicted(text)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that training never sees."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose language is recognised; same columns.

    A document goes if its text is null or has no letters, or if no language
    takes at least ``least_score`` of the probability.
    """
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    found = unused_name(docs, "found")
    return docs.withColumn(found, identify(model, F.col("text"))).filter(
        (F.col(found).lang_pred != UNKNOWN) & (F.col(found).score >= least_score)).drop(found)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "lang")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       identify(model, F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")
