"""Finds passages of benchmark items in documents by an FM-index of each shard.

A passage is a run of ten words of an item, or a whole item of fewer. A shard is
a few megabytes of neighbouring documents. Its words become symbols, and words that no
passage has become separators; runs between separators that are too short for any
passage are left out, since nothing can match there. The index holds the last column of the
sorted suffixes in a wavelet tree, whose ranks extend all passages backwards at once, word by
word. Occurrences are located by steps to the nearest suffix whose position was sampled, and
overlapping ones merge into spans.

Passages reach the tasks in blocks of ``BLOCK``, however many the benchmark has; a
document passes through one search a block. A word is told from others by 64 bits of hash.

Null and empty texts have no words and no hits. Items without words are never found. Items
that repeat under one id count once, and an item without an id is searched but not listed. Every
row is judged alone, so repeated rows get equal results. Other columns of documents are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.texts import flat_bytes, slices, unused_name, word_hashes
from harmonia.sources.catalogue import table_path
from harmonia.storage import saved

WINDOW = 10
BLOCK = 200_000
SHARD_BYTES = 1 << 22
SHARD_WORDS = 1 << 19
SAMPLED = 8
FOUND = "struct<n_words:long,n_hit:long,spans:array<struct<begin:int,stop:int>>,items:array<string>>"

# words are ASCII letters and digits and all characters beyond ASCII; every other byte becomes a space
FOLDED = np.full(256, 0x20, np.uint8)
FOLDED[0x30:0x3A] = np.arange(0x30, 0x3A)
FOLDED[0x61:0x7B] = FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)
FOLDED[0x80:] = np.arange(0x80, 0x100)


def passages_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, words) for every run of ten words of each item."""
    for batch in batches:
        data, ends = flat_bytes(batch.column(1))
        words, first = word_hashes(FOLDED[data], ends)
        items, found = [], []
        for item, begin, end in zip(batch.column(0).to_pylist(), first[:-1], first[1:]):
            for at in range(begin, max(end - WINDOW, begin if end > begin else begin - 1) + 1):
                items.append(item)
                found.append(words[at:min(at + WINDOW, end)].astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(found, pa.list_(pa.int64()))], ["item", "words"])


class Passages:
    """A block of distinct passages as rows of symbols, with the items that hold each."""

    def __init__(self, rows: list[tuple[list[int], list[str]]]):
        hashes = np.array([h for words, _ in rows for h in words], np.int64).astype(np.uint64)
        self.vocabulary, symbols = np.unique(hashes, return_inverse=True)
        self.lengths = np.array([len(words) for words, _ in rows], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.symbols = symbols + 1
        self.items = [items for _, items in rows]

    def symbols_of(self, words: np.ndarray) -> np.ndarray:
        """Symbols of hashed words, 0 for those in no passage."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0)


class WaveletTree:
    """Ranks of symbols in a sequence; each level keeps one bit of every symbol, the zeros of a level first on the next."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(~ones, out=before[1:])
            self.levels.append((bit, before))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        begins = np.zeros(len(ends), np.int64)
        for bit, before in self.levels:
            ones = (symbols >> bit & 1).astype(bool)
            ends = np.where(ones, before[-1] + ends - before[ends], before[ends])
            begins = np.where(ones, before[-1] + begins - before[begins], before[begins])
        return ends - begins


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix array of symbols, by doubling the compared length; every 0 is a separator of its own, in order of place."""
    rank = text + np.count_nonzero(text == 0)
    rank[text == 0] = np.arange(np.count_nonzero(text == 0))
    step = 1
    while True:
        order = np.argsort(rank, kind="stable")
        ranked = rank[order]
        new = np.empty(len(text), np.int64)
        new[order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
        if new[order[-1]] == len(text) - 1:
            return order
        rank = new * (len(text) + 1)
        rank[:-step] += new[step:] + 1
        step *= 2


class FMIndex:
    """An FM-index of symbols that begin and end with the separator 0."""

    def __init__(self, text: np.ndarray, symbols: int):
        order = sorted_suffixes(text)
        self.last = text[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 1))])
        self.tree = WaveletTree(self.last)
        kept = (order % SAMPLED == 0) | (self.last == 0)  # steps never cross a separator
        self.sample = np.where(kept, np.cumsum(kept) - 1, -1)
        self.positions = order[kept]

    def before(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self.smaller[symbols] + self.tree.rank(symbols, rows)

    def search(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """(passage, position) of every occurrence."""
        which = np.arange(len(passages.lengths))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.last), np.int64)
        done = []
        for step in range(1, int(passages.lengths.max()) + 1):
            symbols = passages.symbols[passages.begins[which] + passages.lengths[which] - step]
            low, high = self.before(symbols, low), self.before(symbols, high)
            alive = low < high
            ended = alive & (passages.lengths[which] == step)
            done.append((which[ended], low[ended], high[ended]))
            alive &= ~ended
            which, low, high = which[alive], low[alive], high[alive]
        which, low, high = (np.concatenate(parts) for parts in zip(*done))
        count = high - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(which, count), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows of the suffix array."""
        found, steps, open_ = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            sample = self.sample[rows]
            known = sample >= 0
            found[open_[known]] = self.positions[sample[known]] + steps
            open_, rows, steps = open_[~known], rows[~known], steps + 1
            rows = self.before(self.last[rows], rows)
        return found


def occurrences(words: np.ndarray, first: np.ndarray, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(passage, word) where a passage begins at a word; ``first`` holds each document's first word and the end."""
    symbols = passages.symbols_of(words)
    known = np.flatnonzero(symbols)
    if not len(known):
        return
    begins = np.concatenate([[True], np.diff(known) > 1]) | np.isin(known, first)
    run = np.cumsum(begins) - 1
    lengths = np.bincount(run)
    known, run = known[lengths[run] >= passages.lengths.min()], run[lengths[run] >= passages.lengths.min()]
    for at in range(0, len(known), SHARD_WORDS):
        # parts overlap by one word less than a passage; each occurrence counts where it begins
        part = slice(at, at + SHARD_WORDS + WINDOW - 1)
        gaps = np.concatenate([[1], np.diff(run[part]) > 0]).cumsum()
        places = np.arange(len(gaps)) + gaps
        text = np.zeros(len(gaps) + gaps[-1] + 1, np.int64)
        text[places] = symbols[known[part]]
        origin = np.zeros(len(text), np.int64)
        origin[places] = np.arange(len(gaps))
        which, position = FMIndex(text, len(passages.vocabulary)).search(passages)
        own = origin[position] < SHARD_WORDS
        yield which[own], known[at + origin[position[own]]]


def hits(texts: pa.Array, earlier: list[dict | None], passages: Passages) -> list[dict]:
    """What was found in each text: word counts, merged spans of bytes, and items; ``earlier`` finds of other passages are kept."""
    data, ends = flat_bytes(texts)
    folded = FOLDED[data]
    words, first = word_hashes(folded, ends)
    change = np.zeros(len(words) + 1, np.int64)
    items: list[set] = [set() for _ in earlier]
    for which, at in occurrences(words, first, passages):
        np.add.at(change, at, 1)
        np.add.at(change, at + passages.lengths[which], -1)
        document = np.searchsorted(first, at, "right") - 1
        for one, passage in np.unique(np.stack([document, which]), axis=1).T:
            items[one].update(passages.items[passage])
    hit = np.cumsum(change)[:-1] > 0
    counts = np.diff(np.concatenate([[0], np.cumsum(hit)])[first])
    found = []
    for n, old in enumerate(earlier):
        spans, total = [], int(counts[n])
        if total or old and old["spans"]:
            solid = np.concatenate([[False], folded[ends[n]:ends[n + 1]] != 0x20, [False]])
            edges = np.flatnonzero(solid[1:] != solid[:-1])
            begins, stops = edges[::2], edges[1::2]
            covered = hit[first[n]:first[n + 1]].copy()
            for span in old["spans"] if old else ():
                covered[np.searchsorted(begins, span["begin"]):np.searchsorted(begins, span["stop"])] = True
            turns = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]])))
            spans = [{"begin": int(begins[a]), "stop": int(stops[b - 1])} for a, b in zip(turns[::2], turns[1::2])]
            total = int(covered.sum())
        names = sorted(items[n].union(old["items"] if old else ()))
        found.append({"n_words": int(first[n + 1] - first[n]), "n_hit": total, "spans": spans, "items": names})
    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, name: str = "found") -> DataFrame:
    """Documents (any columns, with text) and a struct of n_words, n_hit, spans and items; spans are byte offsets in the text."""
    spark = docs.sparkSession
    windows = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").mapInArrow(passages_of, "item string, words array<long>")
    windows = saved(windows.groupBy("words").agg(F.collect_set("item").alias("items")), "passages")
    blocks = max(1, -(-windows.count() // BLOCK))
    docs = docs.withColumn(name, F.lit(None).cast(FOUND))
    text, result = docs.columns.index("text"), docs.columns.index(name)
    for block in range(blocks):
        rows = windows.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        passages = spark.sparkContext.broadcast(Passages([(r["words"], r["items"]) for r in rows]) if rows else None)

        def search(batches: Iterator[pa.RecordBatch], passages=passages) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text, SHARD_BYTES):
                    found = hits(part.column(text), part.column(result).to_pylist(), passages.value or NOTHING)
                    yield part.set_column(result, part.schema.field(result), pa.array(found, part.schema.field(result).type))

        docs = docs.mapInArrow(search, docs.schema)
    return docs


NOTHING = Passages([([0], [])])


def without_spans(text: Column, spans: Column) -> Column:
    """A text without the given spans of bytes."""
    data = F.encode(text, "UTF-8")
    begins = F.concat(F.array(F.lit(0)), spans["stop"])
    stops = F.concat(spans["begin"], F.array(F.octet_length(text)))
    kept = F.zip_with(begins, stops, lambda begin, stop: F.decode(F.substring(data, begin + 1, stop - begin), "UTF-8"))
    return F.when(text.isNotNull(), F.array_join(kept, ""))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, their passages of the benchmark cut out."""
    name = unused_name(docs, "found")
    return find_passages(docs, benchmark, name).withColumn("text", without_spans(F.col("text"), F.col(name)["spans"])).drop(name)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and of which items."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    items = F.col("found.items")
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))
