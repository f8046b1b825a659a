"""Text columns as flat numpy arrays, shared by the vectorised operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harmonia.storage import saved

ODD = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the frame has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_number(frame: DataFrame, name: str) -> DataFrame:
    """The frame with a number of its own for every row, the same each time it is read.

    The number is the row's place in its Parquet file, above 40 bits the file's own. A frame that isn't
    read straight from Parquet is written first.
    """
    try:
        frame.select("_metadata.row_index")
    except AnalysisException:
        frame = saved(frame, "rows")
    file, number = unused_name(frame, "file"), unused_name(frame, "number")
    placed = frame.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(name))
    files = placed.select(file).distinct().withColumn(number, F.row_number().over(Window.orderBy(file)).cast("long"))
    return placed.join(F.broadcast(files), file).withColumn(name, F.shiftleft(number, 40) + F.col(name)).drop(file, number)


def range_cuts(frame: DataFrame, column: str, parts: int) -> np.ndarray:
    """Values that cut a long column into about ``parts`` ranges of equal size; fewer where values repeat."""
    shares = [k / parts for k in range(1, parts)]
    return np.unique(np.array(frame.approxQuantile(column, shares, 0.2 / parts) if shares else [], np.int64))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and len(texts) + 1 offsets (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[ends[0]:ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, column: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``most_bytes`` of text, at least one row each."""
    _, ends = flat_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + most_bytes, "right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can pick or order them."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word between ASCII white space, and each text's first word.

    The second array has one entry more than there are texts.
    """
    solid = ~SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = ends[:-1][ends[:-1] < len(data)]
    begins[heads] = solid[heads]
    at = np.flatnonzero(solid)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    first = np.flatnonzero(begins[at])
    lengths = np.diff(first, append=len(at))
    powers = np.full(int(lengths.max()), ODD, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    within = np.arange(len(at)) - np.repeat(first, lengths)
    values = (data[at].astype(np.uint64) + np.uint64(1)) * powers[within]
    return mixed(np.add.reduceat(values, first)), np.searchsorted(at[first], ends)
