"""SimHash near-duplicates: fingerprints, and links between those a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.texts import mixed, slices, unused_name
from harmonia.operators.graphs import connected_components
from harmonia.sources.catalogue import table_path
from harmonia.storage import checkpoint_dir, saved

SHINGLE_WORDS = 4
MAX_BITS = 4
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SLICE_BYTES = 1 << 20
BUCKET_VARIANTS = 1 << 22


def _shingle_hashes(text: str | None, size: int) -> list[int]:
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    joined, starts, at = b" ".join(words), [], 0
    for word in words:
        starts.append(at)
        at += len(word) + 1
    ends = [s - 1 for s in [*starts[size:], at]] if len(words) >= size else [len(joined)] * bool(words)
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], 42) for a, b in zip(starts, ends)]


def fingerprints(texts: list[str | None], size: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text: a bit is set if over half of the shingles' hashes have it (no words: 0)."""
    out = np.zeros(len(texts), np.uint64)
    for n, text in enumerate(texts):
        ones, hashes = np.zeros(64, np.int64), _shingle_hashes(text, size)
        for at in range(0, len(hashes), SLICE_BYTES // 8):
            part = np.array(hashes[at:at + SLICE_BYTES // 8], ">u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
        out[n] = np.packbits(2 * ones > len(hashes)).view(">u8")[0]
    return out


def with_fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS
                     ) -> DataFrame:
    """(id, fingerprint) per document, the fingerprint as a signed long; null texts count as empty."""
    def simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                found = fingerprints(part.column(1).to_pylist(), size)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(simhash, "id long, fingerprint long")


def _flips(bits: int, most: int, shift: int = 0) -> np.ndarray:
    """Masks of up to ``most`` set bits among ``bits``, fewest first."""
    return np.array([sum(1 << b + shift for b in c) for k in range(most + 1) for c in combinations(range(bits), k)],
                    np.uint64)


def _collisions(prints: np.ndarray, distance: np.ndarray, prefix: int, half: int, most: int) -> np.ndarray:
    """Pairs of fingerprints that share a variant in one bucket and differ in at most ``most`` bits.

    Variants are generated here, next to each other: sorting their hashes with
    the fingerprint's number in the low bits brings equal ones together. All
    fingerprints of one variant are tied to the first, which links them as
    well as all pairs would; where the first is too far from one of them (an
    odd distance, or two variants of one hash), all pairs are compared.
    """
    low = max(1, int(len(prints) - 1).bit_length())
    masks = [_flips(64 - prefix, half - d) for d in range(half + 1)]
    total = sum(int((distance == d).sum()) * len(m) for d, m in enumerate(masks))
    rounds = -(-total // (2 * BUCKET_VARIANTS))
    kept = (1 << 64 - prefix) - 1
    out = [np.zeros((0, 2), np.int64)]
    for part in range(rounds):
        keys = []
        for d, mask in enumerate(masks):
            rows = np.flatnonzero(distance == d)
            for block in np.array_split(rows, 1 + len(rows) * len(mask) // BUCKET_VARIANTS):
                variants = mixed((prints[block] & np.uint64(kept))[:, None] ^ mask[None, :])
                own = (variants >> np.uint64(low) << np.uint64(low)) | block.astype(np.uint64)[:, None]
                keys.append(own[variants % np.uint64(rounds) == part] if rounds > 1 else own.ravel())
        keys = np.sort(np.concatenate(keys))
        value = keys >> np.uint64(low)
        again = np.flatnonzero(value[1:] == value[:-1]) + 1
        if not len(again):
            continue
        breaks = np.flatnonzero(np.diff(again, prepend=-2) != 1)
        first = np.repeat(again[breaks] - 1, np.diff(breaks, append=len(again)))
        number = (keys & np.uint64((1 << low) - 1)).astype(np.int64)
        a, b = number[first], number[again]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= most
        out.append(np.unique(np.stack([a[near], b[near]], axis=1), axis=0))
        for run in np.unique(first[~near]):
            members = number[run:again[first == run].max() + 1]
            out += [np.array([(x, y) for x, y in combinations(members, 2)
                              if np.bitwise_count(prints[x] ^ prints[y]) <= most], np.int64).reshape(-1, 2)]
    return prints[np.unique(np.concatenate(out), axis=0)]


def near_links(prints: DataFrame, column: str = "fingerprint", most: int = MAX_BITS) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints ``most`` or fewer bits apart.

    Every fingerprint stands for its variants with up to half that many bits
    flipped; two near fingerprints have one in common. Variants are dealt out by
    their leading bits: a fingerprint goes to each bucket that holds some of
    them, and the bucket's task generates the rest of the bits. More
    fingerprints give more buckets, so none outgrows its task.
    """
    distinct = prints.select(F.col(column).alias("fingerprint")).distinct()
    half = (most + 1) // 2
    variants = distinct.count() * sum(comb(64, k) for k in range(half + 1))
    prefix = min(24, max(4, (variants // BUCKET_VARIANTS).bit_length()))
    flips = _flips(prefix, half, 64 - prefix)
    targets = F.explode(F.array(*[F.struct(F.lit(f).alias("flip"), F.lit(d).alias("distance"))
                                  for f, d in zip(flips.view(np.int64).tolist(), np.bitwise_count(flips).tolist())]))
    sent = distinct.select("fingerprint", targets.alias("to")).select(
        F.shiftrightunsigned(F.col("fingerprint").bitwiseXOR(F.col("to.flip")), 64 - prefix).alias("bucket"),
        "fingerprint", F.col("to.distance").alias("distance"))

    def link(bucket: pa.Table) -> pa.Table:
        numbers = bucket.column("fingerprint").to_numpy().astype(np.int64).view(np.uint64)
        pairs = _collisions(numbers, bucket.column("distance").to_numpy(), prefix, half, most).view(np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return sent.groupBy("bucket").applyInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                          most: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id): documents linked by near fingerprints, named by their smallest id.

    Equal fingerprints are one vertex, so thousands of copies cost one row
    when links are sought. Texts without words have fingerprint 0 and are
    linked like any other; an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    found = with_fingerprint(docs, id_col, text_col, size).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = connected_components(distinct.select(F.col("fingerprint").alias("v")), near_links(distinct, most=most))
    named = distinct.join(groups, distinct["fingerprint"] == groups["vertex"]).checkpoint()
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    members = named.join(smallest, "component").select(F.col("fingerprint").alias("vertex"), "component_id")
    return found.join(members, found["fingerprint"] == members["vertex"]).select("id", "fingerprint", "component_id")


def hex_digits(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, that of the smallest id; same columns.

    Rows are numbered and written first, so that one of several rows with the
    same id can be kept. A null id comes after all others.
    """
    row = unused_name(docs, "row")
    numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicate_groups(numbered, row).select(F.col("id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = numbered.select("doc_id", row).join(groups, row).groupBy("component_id").agg(F.min(order).alias("first"))
    return numbered.join(kept.select(F.col("first").getField(row).alias(row)), row, "left_semi").select(*[numbered[c] for c in docs.columns])


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")))
    return groups.select(F.col("id").alias("doc_id"), hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")
