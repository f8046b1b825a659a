"""Token ids as word-aligned binary files: several ids to each 64-bit word.

A file is a run of blocks, each followed by ``MARK``. A block is a header of
int64 values (documents, ids, words, escapes, ids before it in its part), the
documents' ids and lengths as int64, the packed words, and the escaped ids as
uint32, padded to 8 bytes. All values are little-endian, so that a whole
file can be mapped as 64-bit words. A part of the documents takes as many files as it
needs at ``FILE_BLOCKS`` blocks each, so that a reader can hold any file whole.

The top 4 bits of a packed word pick a row of ``LAYOUTS``; the other 60 hold
that many ids of that width. An id too wide for the common layouts is stored
as ``ESCAPE``, and its value in the block's list of escapes.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.texts import slices
from harmonia.sources.catalogue import table_path
from harmonia.storage import scratch_dir

MARK = b"IDBLOCK\n"
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15))
ESCAPE = (1 << 15) - 1
HEADER = 5
BLOCK_BYTES = 1 << 20
FILE_BLOCKS = 128
KNOWN_WORDS = 600_000
MARKS = ".,;:!?|%$#&*"
#: Normaliser and cutting of the tokenizers whose words can be encoded one by one.
WORDWISE = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
#: The signs by which a byte-level vocabulary writes bytes 0 to 255: visible Latin-1 characters stand for themselves, others follow from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = dict(zip((b for b in range(256) if b not in _VISIBLE), range(256, 512)))


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed 64-bit words and escaped ids of a run of ids below 2**32."""
    ids = np.asarray(ids, np.uint64)
    wide = ids >= ESCAPE
    small = np.where(wide, np.uint64(ESCAPE), ids)
    n = len(small)
    padded = np.concatenate([small, np.zeros(60, np.uint64)])
    choice = np.full(n, len(LAYOUTS) - 1, np.int8)
    for k, (count, bits) in reversed(list(enumerate(LAYOUTS[:-1]))):
        too_wide = np.concatenate([[0], np.cumsum(padded >> np.uint64(bits) != 0)])
        choice[too_wide[count:count + n] == too_wide[:n]] = k
    steps = np.array([c for c, _ in LAYOUTS])[choice].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    picked = choice[starts]
    words = picked.astype(np.uint64) << np.uint64(60)
    for k, (count, bits) in enumerate(LAYOUTS):
        rows = np.flatnonzero(picked == k)
        for slot in range(count if len(rows) else 0):
            words[rows] |= padded[starts[rows] + slot] << np.uint64(slot * bits)
    return words, ids[wide].astype(np.uint32)


def unpack(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The n ids of a packed run, all words of one layout at a time."""
    layout = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in LAYOUTS])[layout]
    starts = np.cumsum(counts) - counts
    out = np.zeros(n + 60, np.uint32)
    for k, (count, bits) in enumerate(LAYOUTS):
        rows = np.flatnonzero(layout == k)
        # later words overwrite the padding of the last one only
        for slot in range(count if len(rows) else 0):
            out[starts[rows] + slot] = words[rows] >> np.uint64(slot * bits) & np.uint64((1 << bits) - 1)
    out = out[:n]
    out[np.flatnonzero(out == ESCAPE)] = escapes
    return out


def block_bytes(doc_ids: list[int], lengths: list[int], ids: np.ndarray, before: int) -> bytes:
    words, escapes = pack(ids)
    header = np.array([len(doc_ids), len(ids), len(words), len(escapes), before, *doc_ids, *lengths], "<i8")
    return b"".join([header.tobytes(), words.astype("<u8").tobytes(), escapes.astype("<u4").tobytes(),
                     b"\0" * (len(escapes) % 2 * 4)])


def block_headers(content: bytes) -> Iterator[tuple[int, list[int]]]:
    """(where its body begins, header values) of each block of a file, without decoding any."""
    at = 0
    while at < len(content):
        header = np.frombuffer(content, "<i8", HEADER, at).tolist()
        docs, _, words, escapes, _ = header
        yield at + HEADER * 8, header
        at += 8 * (HEADER + 2 * docs + words + (escapes + 1) // 2)
        if content[at:at + 8] != MARK:
            raise ValueError(f"no end mark at byte {at}: not a file of packed ids")
        at += 8


def read_blocks(content: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids before the block in its part, document ids, lengths, token ids) of each block of a file."""
    for at, (docs, n, words, escapes, before) in block_headers(content):
        head = np.frombuffer(content, "<i8", 2 * docs, at)
        packed = np.frombuffer(content, "<u8", words, at + 16 * docs)
        escaped = np.frombuffer(content, "<u4", escapes, at + 16 * docs + 8 * words)
        yield before, head[:docs], head[docs:], unpack(packed, escaped, n)


class WordEncoder:
    """Encodes texts, where the tokenizer allows it piece by piece between spaces, and remembers the ids of each piece.

    A tokenizer with the settings of ``WORDWISE`` drops white space and never merges across
    it, so the ids of a text are those of its pieces in order. Plain words in small letters are
    what its normaliser and its cutting leave alone, so they go to its model
    directly, which takes a third of the time. Any other tokenizer gets whole texts.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        with open(tokenizer_path, encoding="utf-8") as file:
            settings = json.load(file)
        spaced = any(re.search(r"\s", token["content"]) for token in settings["added_tokens"])
        self.wordwise = not spaced and all(settings[name] == value for name, value in WORDWISE.items())
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian uint32."""
        if not self.wordwise:
            return self._whole(text or "")
        pieces = (text or "").replace("\n", " ").split(" ")
        known = self.known
        if len(known) > KNOWN_WORDS:
            known = self.known = {"": b""}
        for piece in set(pieces).difference(known):
            word = piece.rstrip(MARKS)
            if not word.isalpha():
                known[piece] = self._whole(piece)
                continue
            marks, small = piece[len(word):], word.lower() if word.isascii() else word
            for part in (small, marks):
                if part not in known:
                    known[part] = self._plain(part) if part is small else self._whole(part)
            # the tokenizer always cuts between a letter and a mark
            known[piece] = known[small] + known[marks]
        return b"".join(map(known.__getitem__, pieces))

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _plain(self, word: str) -> bytes:
        if not word.isascii():
            if word != word.lower() or not is_normalized("NFC", word):
                return self._whole(word)
            word = word.encode().decode("latin-1").translate(BYTE_SIGNS)
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()


@lru_cache(maxsize=1)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that it keeps the words it knows."""
    return WordEncoder(tokenizer_path)


def write_packed(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode the documents and write their ids to ``folder``, in ascending id order.

    Every document ends with ``end_id``; null and empty texts hold nothing
    else. Rows of one id stay next to each other, in any order. Spark's own
    writer puts the blocks into files, so lost tasks leave no half files.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, before, end = word_encoder(tokenizer_path), 0, struct.pack("<I", end_id)
        for batch in batches:
            for part in slices(batch, 1, BLOCK_BYTES):
                texts = [encoder.encode(text) + end for text in part.column(1).to_pylist()]
                ids = np.frombuffer(b"".join(texts), "<u4")
                block = block_bytes(part.column(0).to_pylist(), [len(t) // 4 for t in texts], ids, before)
                before += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
                          ).repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(blocks, "block binary").select(F.col("block").cast("string")).write.option(
        "lineSep", MARK.decode()).option("maxRecordsPerFile", FILE_BLOCKS).text(folder)


def _file_order(path: str) -> tuple[int, int]:
    """Numbers of a file's part and of the file within it, which follow the order of the documents."""
    part, file = re.search(r"part-(\d+)-.*-c(\d+)[^/]*$", path).groups()
    return int(part), int(file)


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in a folder of packed files.

    start counts the ids of all documents before it, earlier files included;
    the files' totals, one number each, are summed up on the driver.
    """
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [[h for _, h in block_headers(c.as_py())] for c in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([sum(h[1] for h in x) for x in heads], pa.int64())],
                                             ["file", "ids"])

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    before, total = {}, 0
    sizes = dict(map(tuple, files.mapInArrow(totals, "file string, ids long").toLocalIterator()))
    for name, n in sorted(sizes.items(), key=lambda f: _file_order(f[0])):
        before[name] = total
        total += n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                first = None
                for in_part, doc_ids, lengths, ids in read_blocks(content.as_py()):
                    first = in_part if first is None else first
                    ends = np.cumsum(lengths)
                    raw, at = ids.astype("<u4").tobytes(), [0, *(4 * ends).tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids), pa.array(before[path] + in_part - first + ends - lengths), pa.array(lengths),
                         pa.array([zlib.crc32(raw[a:b]) for a, b in zip(at, at[1:])], pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, end_id: int = 1,
                    output_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents as packed files and list each document as read back from them."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = output_dir or scratch_dir(spark, "packed-ids")
    write_packed(spark.read.parquet(table_path(tables_dir, "documents")), folder, path, end_id)
    return read_packed(spark, folder)
