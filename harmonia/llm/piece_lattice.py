"""SentencePiece encoding as joins: a lattice of pieces for each distinct word, and its best path.

Texts are cut where no piece of the vocabulary can reach across, so each distinct
word is encoded once, however often it occurs. All its substrings are joined to the
piece table, and an aggregate over the matches keeps the path of the highest total
score. Documents then look their words up and can be decoded again.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.texts import flat_bytes, slices, unused_name, with_row_number
from harmonia.sources.catalogue import table_path
from harmonia.storage import saved

SPACE = "▁"
WORDS = rf"{SPACE}*[\p{{L}}\p{{M}}]+|{SPACE}*[^\p{{L}}\p{{M}}{SPACE}]+|{SPACE}+"
SPACED_WORDS = rf"{SPACE}*[^{SPACE}]+|{SPACE}+"
PART_DOCUMENTS = 10_000
HELD_WORDS = 500_000
LATTICE_WORDS = 100_000
SLICE_BYTES = 1 << 20
CHUNK = 1024
LATE_BYTES = 1024
BLOCK = "part long, docs array<long>, data binary, sizes binary"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores, and how text is cut before the lookup."""

    pieces: tuple[tuple[str, int, float], ...]
    byte_ids: tuple[int, ...]
    unknown_id: int
    surfaces: tuple[bytes, ...]
    pattern: str
    prefixed: bool

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_path, "rb") as file:
            model.ParseFromString(file.read())
        kind = model.SentencePiece
        pieces = tuple((p.piece, n, p.score) for n, p in enumerate(model.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED))
        in_bytes = {int(p.piece[3:5], 16): n for n, p in enumerate(model.pieces) if p.type == kind.BYTE}
        surfaces = tuple(bytes([int(p.piece[3:5], 16)]) if p.type == kind.BYTE else b"" if p.type == kind.CONTROL else
                         " ⁇ ".encode() if p.type == kind.UNKNOWN else p.piece.replace(SPACE, " ").encode() for p in model.pieces)
        whole = all(regex.fullmatch(WORDS, p) for p, _, _ in pieces)
        return cls(pieces, tuple(in_bytes[b] for b in range(256)) if len(in_bytes) == 256 else (),
                   next(n for n, p in enumerate(model.pieces) if p.type == kind.UNKNOWN), surfaces,
                   WORDS if whole else SPACED_WORDS, model.normalizer_spec.add_dummy_prefix)

    def words(self, text: str | None) -> list[str]:
        """The text's pieces-to-be, in order; white space other than the blank is kept as it is."""
        escaped = (text or "").replace(" ", SPACE)
        return regex.findall(self.pattern, SPACE + escaped if escaped and self.prefixed else escaped)

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefixed else text


def _best_path(edges: Column, longest: int) -> Column:
    """Packed ids on the path of the highest total score through (end, length, score, ids) edges.

    Edges come by end, the longest first, so the state needs the best path to each of the
    last ``longest`` places only; of equal scores the longer last piece wins. A path
    moves its ids from ``late`` to ``early`` now and then, so that a step copies few of them.
    """
    def extended(start: Column, edge: Column) -> Column:
        full = F.octet_length(start["late"]) >= LATE_BYTES
        return F.struct((start["score"] + edge["score"]).alias("score"), edge["length"].alias("length"),
                        F.when(full, edge["ids"]).otherwise(F.concat(start["late"], edge["ids"])).alias("late"),
                        F.when(full, F.concat(start["early"], start["late"])).otherwise(start["early"]).alias("early"))

    def step(paths: Column, edge: Column) -> Column:
        # the newest place comes first; an edge to a place that has a path already starts one further back
        fresh = edge["end"] > paths["end"]
        start = F.element_at(paths["best"], edge["length"] + F.when(fresh, 0).otherwise(1))
        found = F.transform(F.array(start), lambda s: extended(s, edge))
        best = (F.when(fresh, F.concat(found, F.slice(paths["best"], 1, longest)))
                .when(start["score"] + edge["score"] > paths["best"][0]["score"], F.concat(found, F.slice(paths["best"], 2, longest)))
                .otherwise(paths["best"]))
        return F.struct(best.alias("best"), edge["end"].alias("end"))

    empty = F.lit(b"")
    none = F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("length"), empty.alias("late"), empty.alias("early")))
    return F.aggregate(F.sort_array(edges), F.struct(none.alias("best"), F.lit(0).alias("end")), step,
                       lambda paths: F.concat(paths["best"][0]["early"], paths["best"][0]["late"]))


def _keyed(words: DataFrame) -> DataFrame:
    """Words with a key of 128 bits, which stands for them where rows are many."""
    return words.withColumns({"key1": F.xxhash64("word"), "key2": F.xxhash64(F.lit(1), "word")})


def _paths(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(of, ids): packed ids of each word; ``words`` has word, key1, key2 and ``of``, what the result shall carry.

    Only the first edge of a word brings ``of`` along. Long words are cut into overlapping
    chunks before their substrings, so that these cost the same at every place.
    """
    packed = [(p, struct.pack("<i", n), s) for p, n, s in vocabulary.pieces]
    pieces = words.sparkSession.createDataFrame(packed, "piece string, id binary, piece_score double")
    longest = max(len(p) for p, _, _ in vocabulary.pieces)
    least = min(s for _, _, s in vocabulary.pieces) - 10
    chunks = words.select("*", F.explode(F.sequence(F.lit(0), F.length("word") - 1, F.lit(CHUNK))).alias("from")).select(
        "key1", "key2", "of", "from", F.substring("word", F.col("from") + 1, F.lit(CHUNK + longest - 1)).alias("chunk"))
    begins = chunks.select("*", F.explode(F.sequence(F.lit(0), F.least(F.lit(CHUNK), F.length("chunk")) - 1)).alias("at")).select(
        "key1", "key2", "of", (F.col("from") + F.col("at")).alias("begin"), F.substring("chunk", F.col("at") + 1, F.lit(longest)).alias("tail"))
    ends = begins.filter("tail != ''").select("*", F.explode(F.sequence(F.lit(1), F.length("tail"))).alias("length"))
    parts = ends.withColumn("piece", F.substring(F.col("tail"), F.lit(1), F.col("length")))
    digits = F.hex(F.encode("piece", "utf-8"))
    in_bytes = F.aggregate(F.sequence(F.lit(1), F.length(digits), F.lit(2)), F.lit(b""), lambda done, at: F.concat(done, F.element_at(
        F.array(*[F.lit(struct.pack("<i", n)) for n in vocabulary.byte_ids]), F.conv(F.substring(digits, at, F.lit(2)), 16, 10).cast("int") + 1)))
    unknown = in_bytes if vocabulary.byte_ids else F.lit(struct.pack("<i", vocabulary.unknown_id))
    # the piece table is the model's own and doesn't grow with the texts
    matched = parts.join(F.broadcast(pieces), "piece", "left").filter(F.col("id").isNotNull() | (F.col("length") == 1))
    edge = F.struct((F.col("begin") + F.col("length")).alias("end"), (-F.col("length")).alias("back"), F.col("length"),
                    F.coalesce("piece_score", F.lit(least)).alias("score"), F.coalesce("id", unknown).alias("ids"))
    first = F.when((F.col("begin") == 0) & (F.col("length") == 1), F.col("of"))
    return matched.select("key1", "key2", first.alias("of"), edge.alias("edge")).groupBy("key1", "key2").agg(
        F.first("of", ignorenulls=True).alias("of"), F.collect_list("edge").alias("edges")).select(
        "of", _best_path(F.col("edges"), longest).alias("ids"))


def encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(word, ids) for distinct non-empty words.

    A character that is no piece becomes its UTF-8 bytes, or the unknown id if
    the vocabulary has no bytes, at a score below that of any piece.
    """
    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(i.as_py(), "<i4") for i in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["word", "ids"])

    keyed = _keyed(words.select("word")).withColumn("of", F.struct("word")).repartition("key1", "key2")
    return _paths(keyed, vocabulary).select("of.word", "ids").mapInArrow(unpacked, "word string, ids array<int>")


def _block(part: int, docs: list | None, data: bytes, sizes: np.ndarray) -> pa.RecordBatch:
    """One compressed row of several strings of bytes; words without ``docs``, texts with them."""
    squeeze = zstandard.ZstdCompressor(level=3)
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int64()), pa.array([docs], pa.list_(pa.int64())), pa.array([squeeze.compress(data)], pa.binary()),
         pa.array([squeeze.compress(sizes.astype("<i4").tobytes())], pa.binary())], ["part", "docs", "data", "sizes"])


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, same): the piece ids of every text, and whether decoding them gives the text back.

    Neighbouring rows of the input make a part. Each part gets the encoded
    words that it uses, ahead of its documents, and streams through both, so a task
    holds one part's words and no more. Null and empty texts have no ids; ids may repeat or be null.
    """
    row = unused_name(docs, "row")
    numbered = with_row_number(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), row)
    file, place = F.shiftright(row, 40), F.col(row).bitwiseAND((1 << 40) - 1)
    rows = numbered.select((F.shiftleft(file, 40) + F.floor(place / PART_DOCUMENTS)).alias("part"), "id", "text")

    def used_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed() -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_arrays([pa.array([current] * len(held), pa.int64()), pa.array(list(held), pa.string())], ["part", "word"])

        held, current = set(), None
        for batch in batches:
            for part, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if part != current or len(held) > HELD_WORDS:
                    yield from listed()
                    held, current = set(), part
                held.update(vocabulary.words(text))
        yield from listed()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, 2, SLICE_BYTES):
                parts = some.column(0).to_numpy()
                borders = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
                for begin, end in zip(borders, borders[1:]):
                    data, ends = flat_bytes(some.column(2).slice(begin, end - begin))
                    yield _block(parts[begin], some.column(1).slice(begin, end - begin).to_pylist(), data.tobytes(), np.diff(ends))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encoded words as one block for each part that uses some of them."""
        for batch in batches:
            uses = batch.column(2)
            words, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            row = np.repeat(np.arange(len(words)), uses.value_lengths().to_numpy())
            part = uses.flatten().to_numpy()
            order = np.argsort(part, kind="stable")
            part, row = part[order], row[order]
            borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for begin, end in zip(borders, borders[1:]):
                of = row[begin:end].tolist()
                own, paths = [words[k].encode() for k in of], [ids[k] for k in of]
                yield _block(part[begin], None, b"".join([*own, *paths]), np.array([*map(len, own), *map(len, paths)]))

    # a lattice is many times its words, so these are dealt into more partitions than the texts
    used = saved(rows.select("part", "text").mapInArrow(used_words, "part long, word string"), "words")
    lattices = 4 * (1 + used.agg(F.approx_count_distinct("word")).first()[0] // LATTICE_WORDS)
    # dealt by the first key, which is added after the shuffle: so it isn't moved, and grouping by the keys needs no other one
    listed = _keyed(used.repartition(lattices, F.xxhash64("word"))).groupBy("key1", "key2").agg(
        F.first("word").alias("word"), F.collect_set("part").alias("parts"))
    encoded = _paths(listed.select("*", F.struct("word", "parts").alias("of")), vocabulary)
    known = encoded.select("of.word", "ids", "of.parts").mapInArrow(dealt, BLOCK)
    texts = rows.mapInArrow(packed, BLOCK)

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, ids_of, current = zstandard.ZstdDecompressor(), {}, None
        for batch in batches:
            for part, docs, data, sizes in zip(*(batch.column(k) for k in range(4))):
                if part.as_py() != current:
                    ids_of, current = {}, part.as_py()
                data, stops = unpack.decompress(data.as_py()), np.cumsum(np.frombuffer(unpack.decompress(sizes.as_py()), "<i4"), dtype=np.int64).tolist()
                found = [data[begin:end] for begin, end in zip([0, *stops], stops)]
                if docs.is_valid:
                    yield documents(docs.values, found, ids_of)
                else:
                    half = len(found) // 2
                    ids_of.update(zip([w.decode() for w in found[:half]], found[half:]))

    def documents(docs: pa.Array, texts: list[bytes], ids_of: dict[str, bytes]) -> pa.RecordBatch:
        found, same = [], []
        for text in texts:
            plain = text.decode()
            found.append(np.frombuffer(b"".join(map(ids_of.__getitem__, vocabulary.words(plain))), "<i4"))
            same.append(vocabulary.decode(found[-1].tolist()) == plain)
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
        return pa.RecordBatch.from_arrays([docs, ids, pa.array(same, pa.bool_())], ["id", "ids", "same"])

    together = known.unionByName(texts).repartition("part").sortWithinPartitions("part", F.col("docs").isNotNull())
    return together.mapInArrow(looked_up, "id long, ids array<int>, same boolean")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    found = encode(spark.read.parquet(table_path(tables_dir, "documents")), Vocabulary.load(model_path or default_model()))
    return found.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_pieces"), "ids", F.col("same").alias("decodes"))
