"""Document fingerprints: all five-word shingle hashes below a fixed threshold.

Because the threshold is the same for every text, the fingerprint of two
texts together follows from theirs, and the share of a short text found in a
very long one can be read from the two fingerprints alone. Only a text so short
that none of its hashes is below the threshold has to be compared itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.texts import ODD, flat_bytes, mixed, range_cuts, slices, word_hashes
from harmonia.sources.catalogue import table_path

SHINGLE_WORDS = 5
KEPT_SHARE = 1 / 8
DIGITS = 12
SLICE_BYTES = 1 << 20


def sketches(texts: pa.Array, size: int = SHINGLE_WORDS, share: float = KEPT_SHARE) -> list[np.ndarray]:
    """Sorted distinct shingle hashes below the threshold, for each text.

    Words are split at ASCII white space; a text of fewer words is one shingle.
    A text with no hash below the threshold keeps its smallest one, so
    that short texts are told apart. Null texts and texts without words
    have an empty sketch.
    """
    words, first = word_hashes(*flat_bytes(texts))
    hashes = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size if len(hashes) else 0):
        hashes = hashes * ODD + words[k:k + len(hashes)]
    hashes = mixed(hashes)
    most = np.uint64(int(share * 2 ** 64) - 1)
    out = []
    for begin, end in zip(first.tolist(), first[1:].tolist()):
        own = hashes[begin:end - size + 1]
        if end - begin < size:
            own = np.zeros(int(end > begin), np.uint64)
            for word in words[begin:end]:
                own = own * ODD + word
            own = mixed(own + np.uint64(end - begin)) if len(own) else own
        kept = own[own <= most]
        out.append(np.unique(kept if len(kept) else own[own.argmin():][:1] if len(own) else own))
    return out


def as_text(sketch: np.ndarray) -> str:
    """The hashes as fixed-length hex digits, joined in order."""
    return "".join(f"{h:012x}" for h in (np.unique(sketch >> np.uint64(64 - 4 * DIGITS))).tolist())


def _hashes(fingerprint: str) -> set[str]:
    return {fingerprint[i:i + DIGITS] for i in range(0, len(fingerprint), DIGITS)}


def _below(hashes: set[str]) -> set[str]:
    """Those of a fingerprint's hashes that are below the threshold."""
    return {h for h in hashes if int(h, 16) < KEPT_SHARE * 16 ** DIGITS}


def likeness(a: str, b: str) -> float:
    """Estimated share of the first text's shingles that the second has too (equal fingerprints: 1).

    A first text without a hash below the threshold gives no estimate, as
    longer texts drop the one it keeps; ``text_likeness`` compares such texts.
    """
    if a == b:
        return 1.0
    own = _hashes(a)
    return len(own & _hashes(b)) / len(own) if own else 0.0


def text_likeness(text: str, other: str, a: str, b: str) -> float:
    """``likeness`` of two texts with fingerprints a and b; exact if the first has no hash below the threshold."""
    if not a or _below({a[:DIGITS]}):
        return likeness(a, b)
    own, others = sketches(pa.array([text, other], pa.large_string()), share=1)
    return float(np.isin(own, others).mean())


def merged(a: str, b: str) -> str:
    """The fingerprint of two texts together."""
    both = _hashes(a) | _hashes(b)
    return "".join(sorted(_below(both)) or sorted(both)[:1])


def beside_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(part, guest, id, text) sorted so that each row is followed by the next document, by descending id.

    Ids are cut into ranges. The last document of a range is followed by a
    guest row, a copy of the first document of the next range, and that of
    the last range by the very first document. Each text is shuffled once,
    and the driver sees only the ranges' borders.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    cuts = range_cuts(rows, "id", int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    @F.arrow_udf("int")
    def part_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False)), pa.int32())

    tops = sorted(rows.select("id", part_of("id").alias("part")).groupBy("part").agg(F.max("id")).collect())
    after = {top: [part] for (_, top), (part, _) in zip(tops, tops[1:] + tops[:1])}

    @F.arrow_udf("array<struct<part int, guest boolean>>")
    def places(ids: pa.Array) -> pa.Array:
        own = np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False)).tolist()
        kind = pa.list_(pa.struct([("part", pa.int32()), ("guest", pa.bool_())]))
        return pa.array([[{"part": p, "guest": False}, *({"part": g, "guest": True} for g in after.get(i, ()))]
                         for i, p in zip(ids.to_pylist(), own, strict=True)], kind)

    placed = rows.select(F.explode(places("id")).alias("place"), "id", "text").select("place.*", "id", "text")
    return placed.repartition("part").sortWithinPartitions("part", "guest", F.desc("id"))


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how alike they and the next document are.

    The edited copy ends with the beginning of the next document's text in
    place of its own second half. ``near_edited`` and ``near_next`` follow from the
    fingerprints alone; ``in_next`` compares the texts where the fingerprint is too short for that.
    Null texts count as empty. Ids are distinct; rows that repeat an id are compared with each other.
    """
    kind = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double, in_next double")
    names = [c.split()[0] for c in kind.split(", ")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row, until the one after it is known
        for batch in batches:
            for rows in slices(batch, 3, SLICE_BYTES):
                texts = [t or "" for t in rows.column(3).to_pylist()]
                prints = [as_text(s) for s in sketches(pa.array(texts, pa.large_string()))]
                lines = list(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), rows.column(2).to_pylist(),
                                 texts, prints, strict=True))
                lines = lines if held is None else [held, *lines]
                held = lines[-1]
                pairs = [(a, b) for a, b in zip(lines, lines[1:]) if not a[1]]
                edited = [a[3][:len(a[3]) - len(a[3]) // 2] + b[3][:len(a[3]) // 2] for a, b in pairs]
                changed = [as_text(s) for s in sketches(pa.array(edited, pa.large_string()))]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip((
                    [a[2] for a, _ in pairs], [len(a[3]) for a, _ in pairs],
                    [hashlib.sha256(e.encode()).hexdigest() for e in edited], [a[4] for a, _ in pairs], changed,
                    [likeness(a[4], c) for (a, _), c in zip(pairs, changed)], [likeness(a[4], b[4]) for a, b in pairs],
                    [text_likeness(a[3], b[3], a[4], b[4]) for a, b in pairs]),
                    (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.float64()))], names)

    return beside_next(docs, id_col, text_col).mapInArrow(compare, kind)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy and with the next document."""
    return compare_with_next(spark.read.parquet(table_path(tables_dir, "documents")))
