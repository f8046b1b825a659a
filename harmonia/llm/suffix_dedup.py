"""Remove long passages that repeat anywhere in the corpus, found with suffix arrays.

Every 200-byte string has an anchor: of the 48-byte strings that begin in its
first part, the one with the smallest hash. Equal strings have equal anchors at
one place, so only text around anchors that occur twice can repeat. Such
surroundings are brought together by anchor, equal ones as one row, and a suffix
array of each bucket sorts them, so that what they share shows between neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.suffix_array import suffix_array
from harmonia.llm.texts import ODD, flat_bytes, mixed, unused_name, with_row_number
from harmonia.sources.catalogue import table_path
from harmonia.storage import saved

LENGTH = 200
ANCHOR = 48
STARTS = LENGTH - ANCHOR + 1  # places in a string where its anchor can begin
PIECE = 1 << 18
BUCKET_ROWS = 40_000
MIDDLE = (LENGTH - ANCHOR) // 2
BLOCKS = 4

_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * ODD)
_POWERS = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(PIECE + 2 * LENGTH, ODD)]))
_INVERSE = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(PIECE + 2 * LENGTH, np.uint64(pow(int(ODD), -1, 2 ** 64)))]))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def _running_sums(data: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * _POWERS[:len(data)])])


def _string_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """A hash of every string of ``length`` bytes, from the running sums of a text."""
    return mixed((sums[length:] - sums[:-length]) * _INVERSE[:len(sums) - length])


def anchors(data: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of all strings that begin in a piece of at most PIECE + LENGTH bytes.

    For each: its hash, its place, the first and last distance before it at
    which strings of this anchor begin, and a hash of all they cover.
    """
    sums = _running_sums(data)
    own = _string_hashes(sums, ANCHOR)
    least = _smallest(own, STARTS)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], len(least)) - 1
    # a hash that occurs twice within reach has runs around each place; the first place in reach of a run's first string is taken
    reach = own[np.minimum(first[:, None] + np.arange(STARTS), len(own) - 1)] == least[first][:, None]
    at = first + reach.argmax(axis=1)
    # strings of a run that begin after that place have their anchor at the next equal hash
    late = np.flatnonzero(last > at)
    while len(late):
        begin, end = at[late] + 1, last[late]
        last[late] = at[late]
        reach = own[np.minimum(begin[:, None] + np.arange(STARTS), len(own) - 1)] == least[begin][:, None]
        first, last, at = (np.concatenate([a, b]) for a, b in ((first, begin), (last, end), (at, begin + reach.argmax(axis=1))))
        late = np.flatnonzero(last > at)
    covered = mixed((sums[last + LENGTH] - sums[first]) * _INVERSE[first] + (last - first).astype(np.uint64) * ODD
                    + (at - first).astype(np.uint64))
    return {"anchor": own[at].view(np.int64), "content": covered.view(np.int64), "at": at, "far": at - first, "near": at - last}


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, ends = flat_bytes(batch.column(1))
        for doc_id, begin, end in zip(batch.column(0).to_pylist(), ends.tolist(), ends[1:].tolist()):
            for piece in range(begin, end - LENGTH + 1, PIECE):
                found = anchors(data[piece:min(end, piece + PIECE + LENGTH - 1)])
                found["at"] = found["at"] + (piece - begin)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found["at"]), doc_id)), pa.array(found["anchor"]), pa.array(found["content"]),
                     pa.array(found["at"].astype(np.int64)), pa.array(found["far"].astype(np.int16)),
                     pa.array(found["near"].astype(np.int16))], ["id", "anchor", "content", "at", "far", "near"])


def repeated_starts(anchor: np.ndarray, times: np.ndarray, far: np.ndarray, near: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For each surroundings and distance before the anchor: does the string that begins there occur twice?

    The suffix array sorts the surroundings by what follows their anchor. Two
    strings at one distance are equal if all neighbours between them agree for
    long enough after the anchor, and the bytes before it are the same too.
    """
    n, width = len(texts), LENGTH - ANCHOR
    after, ahead = np.zeros((n, width), np.uint8), np.zeros((n, STARTS - 1), np.uint8)
    for row, (text, f) in enumerate(zip(texts, far.tolist())):
        tail = text[f + ANCHOR:]
        after[row, :len(tail)] = np.frombuffer(tail, np.uint8)
        ahead[row, :f] = np.frombuffer(text[:f][::-1], np.uint8)
    blocks = np.unique(after.reshape(-1, width // BLOCKS).view(f"S{width // BLOCKS}").ravel(), return_inverse=True)[1]
    names = np.unique(anchor, return_inverse=True)[1]
    symbols = np.concatenate([names[:, None] + n * BLOCKS, blocks.reshape(n, BLOCKS)], axis=1).ravel()
    sorted_at = suffix_array(symbols)
    order = sorted_at[sorted_at % (BLOCKS + 1) == 0] // (BLOCKS + 1)

    after, ahead, names, times, far, near = after[order], ahead[order], names[order], times[order], far[order], near[order]
    differs = np.concatenate([after[1:] != after[:-1], np.ones((max(0, n - 1), 1), bool)], axis=1)
    shared = np.concatenate([[-1], np.where(names[1:] == names[:-1], ANCHOR + differs.argmax(axis=1), -1)])
    found, before = np.zeros((n, STARTS), bool), np.zeros(n, np.uint64)
    for distance in range(STARTS):
        if distance:
            before = before * ODD + ahead[:, distance - 1] + np.uint64(1)
        rows = np.flatnonzero((near <= distance) & (distance <= far))
        alike = np.cumsum(shared < LENGTH - distance).astype(np.uint64)
        keys = mixed(mixed(before[rows]) + alike[rows] * ODD)
        by_key = np.argsort(keys)
        heads = np.flatnonzero(np.concatenate([[True], keys[by_key][1:] != keys[by_key][:-1]])[:len(rows)])
        if len(heads):
            total = np.add.reduceat(times[rows[by_key]], heads)
            found[rows[by_key], distance] = np.repeat(total > 1, np.diff(heads, append=len(rows)))
    out = np.zeros_like(found)
    out[order] = found
    return out


def _runs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first, last) of every run of true values."""
    edges = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, first = np.nonzero(edges == 1)
    return row, first, np.nonzero(edges == -1)[1] - 1


def _sort_bucket(bucket: pa.Table) -> pa.Table:
    anchor, content, times, far, near = (bucket.column(c).to_numpy() for c in ("anchor", "content", "times", "far", "near"))
    row, first, last = _runs(repeated_starts(anchor, times, far.astype(np.int64), near.astype(np.int64), bucket.column("around").to_pylist()))
    return pa.table({"anchor": anchor[row], "content": content[row], "first": first, "last": last})


def packed_texts(docs: DataFrame) -> DataFrame:
    """(id, body) for (id, text): compressed texts, which make joins move half as much."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            bodies = [squeeze.compress((t.as_py() or "").encode()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bodies, pa.binary())], ["id", "body"])

    return docs.select("id", "text").mapInArrow(pack, "id long, body binary")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Surroundings of the anchors listed for each text."""
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        for body, listed in zip(batch.column(0), batch.column(1)):
            raw, spots = unpack.decompress(body.as_py()), listed.as_py()
            around = [raw[s["at"] - s["far"]:s["at"] - s["near"] + LENGTH] for s in spots]
            yield pa.RecordBatch.from_arrays(
                [pa.array([s[c] for s in spots], t) for c, t in (("anchor", pa.int64()), ("content", pa.int64()), ("times", pa.int64()),
                                                                 ("far", pa.int16()), ("near", pa.int16()))] + [pa.array(around, pa.binary())],
                ["anchor", "content", "times", "far", "near", "around"])


def _sides(around: DataFrame) -> DataFrame:
    """Each surroundings as two rows: strings that begin at most MIDDLE bytes before the anchor, and all others.

    The former hold the MIDDLE bytes after the anchor, the latter those before
    it. Rows with different bytes there, hashed as ``shared``, have no string in common.
    """
    def side(near: Column, far: Column, begin: Column) -> Column:
        text = F.col("around").substr(F.col("far") - far + 1, far - near + LENGTH)
        shared = F.xxhash64("anchor", F.col("around").substr(begin, F.lit(MIDDLE)))
        return F.struct(far.cast("short").alias("far"), near.cast("short").alias("near"), text.alias("around"), shared.alias("shared"))

    near, far = F.col("near").cast("int"), F.col("far").cast("int")
    both = F.array(side(near, F.least(far, F.lit(MIDDLE)), far + ANCHOR + 1),
                   side(F.greatest(near, F.lit(MIDDLE + 1)), far, far - MIDDLE + 1))
    return around.select("anchor", "content", "times", F.explode(both).alias("side")).select(
        "anchor", "content", "times", "side.*").filter("near <= far")


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all strings in each surroundings, the farthest before the anchor first."""
    for batch in batches:
        found = [_string_hashes(_running_sums(np.frombuffer(a.as_py(), np.uint8)), LENGTH) for a in batch.column("around")]
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        hashes = pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("anchor", "content", "times", "far")),
                                          pa.ListArray.from_arrays(ends, hashes)], ["anchor", "content", "times", "far", "strings"])


def _counted_repeats(around: DataFrame) -> DataFrame:
    """(anchor, content, first, last) of repeated strings, found by counting the hash of every string.

    This moves more rows than sorting does, but no task has to hold all that share an anchor.
    """
    strings = saved(around.mapInArrow(_strings, "anchor long, content long, times long, far short, strings array<long>"), "strings")
    each = strings.select("*", F.posexplode("strings").alias("place", "string")).select(
        "anchor", "content", "times", (F.col("far") - F.col("place")).alias("distance"), "string")
    key = ["anchor", "distance", "string"]
    # written first, so that the join can split a string that very many surroundings have
    twice = saved(each.groupBy(key).agg(F.sum("times").alias("total")).filter("total > 1").select(key), "strings")
    found = each.join(twice, key).groupBy("anchor", "content").agg(F.sort_array(F.collect_set("distance")).alias("d"))
    first = F.filter("d", lambda x: ~F.array_contains("d", x - 1))
    last = F.filter("d", lambda x: ~F.array_contains("d", x + 1))
    return found.select("anchor", "content", F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("run")).select(
        "anchor", "content", F.col("run").getField("first").cast("long").alias("first"), F.col("run").getField("last").cast("long").alias("last"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(id, spans) for (id, text): byte ranges [begin, end) that begin with or continue a repeated string.

    Documents without repeats are left out. Anchors are counted before their
    surroundings are cut from the texts, one copy of each; a passage shared by
    thousands of documents is one row with its number of copies. Where an anchor
    has more places than a bucket should have rows, its surroundings are dealt out by the
    bytes beside it too; where even those are that common, strings are counted.
    """
    found = docs.mapInArrow(_anchored, "id long, anchor long, content long, at long, far short, near short")
    twice = found.groupBy("anchor").count().filter("count > 1").select("anchor", (F.col("count") > BUCKET_ROWS).alias("common"))
    hits = saved(found.join(twice, "anchor"), "anchors")
    bodies = packed_texts(docs)

    def surroundings(hits: DataFrame) -> DataFrame:
        spot = F.min(F.struct("id", "at", "far", "near"))
        kinds = hits.groupBy("anchor", "content").agg(F.count("*").alias("times"), spot.alias("spot"))
        wanted = kinds.groupBy(F.col("spot.id").alias("wanted_id")).agg(F.collect_list(F.struct(
            "anchor", "content", "times", "spot.at", "spot.far", "spot.near")).alias("spots"))
        return bodies.join(wanted, bodies["id"] == wanted["wanted_id"]).select("body", "spots").mapInArrow(
            _cut, "anchor long, content long, times long, far short, near short, around binary")

    around = surroundings(hits.filter("not common")).withColumn("shared", F.col("anchor"))
    counted = None
    if not hits.filter("common").isEmpty():
        sides = saved(_sides(surroundings(hits.filter("common"))), "sides")
        crowded = F.broadcast(sides.groupBy("shared").count().filter(F.col("count") > BUCKET_ROWS).select("shared"))
        around = around.unionByName(sides.join(crowded, "shared", "left_anti"))
        counted = _counted_repeats(sides.join(crowded, "shared", "left_semi"))
    buckets = 1 + hits.count() // BUCKET_ROWS
    repeats = around.withColumn("bucket", F.pmod("shared", F.lit(buckets))).groupBy("bucket").applyInArrow(
        _sort_bucket, "anchor long, content long, first long, last long")
    repeats = repeats.union(counted) if counted else repeats
    spans = F.struct((F.col("at") - F.col("last")).alias("begin"), (F.col("at") - F.col("first") + LENGTH).alias("end"))
    return hits.join(repeats, ["anchor", "content"]).groupBy("id").agg(F.collect_list(spans).alias("spans"))


def merged_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Overlapping and touching byte ranges as one, in order."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def without(raw: bytes, spans: list[tuple[int, int]]) -> bytes:
    ends = [0, *(x for s in spans for x in s), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2]))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and the hash of what is left without it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(F.col("doc_id").alias("id"), "text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for body, listed in zip(batch.column(1), batch.column(2)):
                raw, spans = unpack.decompress(body.as_py()), merged_spans(listed.as_py())
                rows.append((len(raw), sum(b - a for a, b in spans), len(spans), hashlib.sha256(without(raw, spans)).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return packed_texts(docs).join(repeated_passages(docs), "id", "left").select("id", "body", "spans").mapInArrow(
        clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without passages that repeat in the corpus; same columns.

    What is cut in the middle of a character goes with the whole character. A
    document that is left without any text is dropped, null and empty texts
    that had nothing to lose are kept; n_chars follows the new text. Rows are
    told apart by their place in the input, so ids may repeat or be null.
    """
    columns, row = docs.columns, unused_name(docs, "row")
    docs = with_row_number(docs, row)
    spans = repeated_passages(docs.select(F.col(row).alias("id"), "text"))

    @F.arrow_udf("string")
    def kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([without((t.as_py() or "").encode(), merged_spans(s.as_py())).decode("utf-8", "ignore") if s.is_valid else t.as_py()
                         for t, s in zip(texts, spans)], pa.string())

    joined = docs.join(spans, docs[row] == spans["id"], "left")
    text, changed = kept(docs["text"], spans["spans"]), spans["spans"].isNotNull()
    new = {"text": text, "n_chars": F.when(changed, F.length(text)).otherwise(docs["n_chars"])}
    flag = unused_name(docs, "changed")
    done = joined.select(*[new.get(c, docs[c]).alias(c) for c in columns], changed.alias(flag))
    return done.filter(~F.col(flag) | (F.trim("text") != "")).drop(flag)
