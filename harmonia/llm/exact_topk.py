"""Exact top-k search by inner product with vector-approximation files.

A vector's approximation holds one byte for each component: the number of its cell. Queries scan
the approximations alone, which bound every score from both sides. Exact vectors are then read in
the order of their bounds: first those that promise most, then whatever can still beat the kth score
found. All other exact vectors stay unread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from harmonia.sources.catalogue import table_path
from harmonia.storage import saved

CELLS = 256
BLOCK_ROWS = 16_384
QUERY_ROWS = 4096
QUERIES_AT_ONCE = 64


def scaled_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
                   ) -> DataFrame:
    """(id, vector) with floor(scale * x) for each component; nulls and non-finite values rule a vector out."""
    finite = F.forall(F.col("v"), lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).filter(
        F.col("id").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        "id", F.transform("v", lambda x: F.floor(x * scale)).alias("vector"))


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def approximations(vectors: DataFrame, width: int) -> DataFrame:
    """(id, low, step, cells): a component in cell c lies between low + step * c and step - 1 above that.

    Every vector has its own cells, so one with very large components doesn't
    blur the others. Vectors shorter than ``width`` are padded with zeros.
    """
    def quantised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact = _matrix(batch.column(1), width)
            low = exact.min(axis=1, initial=0)
            step = (exact.max(axis=1, initial=0) - low) // CELLS + 1
            cells = ((exact - low[:, None]) // step[:, None]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(low), pa.array(step), pa.array([c.tobytes() for c in cells], pa.binary())],
                ["id", "low", "step", "cells"])

    return vectors.select("id", "vector").mapInArrow(quantised, "id long, low long, step long, cells binary")


def _promising(block: pa.Table, asked: pa.Table, width: int, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(query, id, least score, highest score) of a block's rows that can be among the k best of the block."""
    ids = block.column("id").to_numpy()
    low, step = (block.column(c).to_numpy().astype(np.float64)[:, None] for c in ("low", "step"))
    cells = np.frombuffer(b"".join(block.column("cells").to_pylist()), np.uint8).reshape(len(ids), width).astype(np.float64)
    query_ids, queries = asked.column("id").to_numpy(), _matrix(asked.column("vector"), width).astype(np.float64)
    for at in range(0, len(query_ids), QUERIES_AT_ONCE):
        part = queries[at:at + QUERIES_AT_ONCE].T
        size = np.abs(part).sum(axis=0)
        base = low * part.sum(axis=0) + step * (cells @ part)
        rounding = (np.abs(low) + CELLS * step) * size * ((width + 8) * 2.0 ** -51)
        most = base + (step - 1) * np.maximum(part, 0).sum(axis=0) + rounding
        least = base + (step - 1) * np.minimum(part, 0).sum(axis=0) - rounding
        for n, query in enumerate(query_ids[at:at + QUERIES_AT_ONCE].tolist()):
            rows = np.flatnonzero(ids != query)
            if len(rows) > k:
                rows = rows[most[rows, n] >= np.partition(least[rows, n], -k)[-k]]
            yield np.full(len(rows), query), ids[rows], least[rows, n], most[rows, n]


def candidates(cells: DataFrame, queries: DataFrame, width: int, k: int) -> DataFrame:
    """(query_id, vec_id, place, most): all rows whose bound can reach a query's k best, best bound first.

    Blocks of approximations meet blocks of queries, which bounds every task.
    """
    blocks = [max(1, -(-frame.count() // rows)) for frame, rows in ((cells, BLOCK_ROWS), (queries, QUERY_ROWS))]

    def dealt(frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return frame.select("*", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other))

    def scan(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = list(_promising(block, asked, width, k)) if len(block) and len(asked) else []
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 4
        return pa.table({name: pa.array(c, kind) for c, (name, kind) in zip(columns, (
            ("query_id", pa.int64()), ("vec_id", pa.int64()), ("least", pa.float64()), ("most", pa.float64())))})

    scanned = dealt(cells, "block", blocks[0], "part", blocks[1]).groupBy("block", "part").cogroup(
        dealt(queries, "part", blocks[1], "block", blocks[0]).groupBy("block", "part")).applyInArrow(
        scan, "query_id long, vec_id long, least double, most double")
    own = Window.partitionBy("query_id")
    by_least = F.row_number().over(own.orderBy(F.desc("least"), "vec_id"))
    kth = F.min(F.when(F.col("n") <= k, F.col("least"))).over(own)
    return scanned.withColumn("n", by_least).withColumn("kth", kth).filter("most >= kth").select(
        "query_id", "vec_id", F.row_number().over(own.orderBy(F.desc("most"), "vec_id")).alias("place"), "most")


def _product(a: Column, b: Column) -> Column:
    """Inner product of two arrays of whole numbers; the shorter one counts as padded with zeros."""
    terms = F.zip_with(a, b, lambda x, y: F.coalesce(x * y, F.lit(0).cast("long")))
    return F.aggregate(terms, F.lit(0).cast("long"), lambda total, x: total + x)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query, ties to the smaller id.

    Both frames hold (id, vector of whole numbers); a query never finds its own
    id, and shorter vectors count as padded with zeros. Repeated rows count once. Of equal
    vectors only the k + 1 smallest ids can be found, so the others are left out before
    the search.
    """
    by_vector = Window.partitionBy("vector").orderBy("id")
    distinct = vectors.distinct().withColumn("n", F.row_number().over(by_vector)).filter(F.col("n") <= k + 1)
    exact, asked = saved(distinct.drop("n"), "vectors"), saved(queries.distinct(), "queries")
    width = max(frame.agg(F.max(F.size("vector"))).first()[0] or 0 for frame in (exact, asked))
    found = saved(candidates(saved(approximations(exact, width), "cells"), asked, width, k), "candidates")

    def scores(pairs: DataFrame) -> DataFrame:
        read = pairs.join(exact.select(F.col("id").alias("vec_id"), "vector"), "vec_id")
        return read.join(asked.select(F.col("id").alias("query_id"), F.col("vector").alias("query")), "query_id").select(
            "query_id", "vec_id", _product(F.col("query"), F.col("vector")).alias("score"))

    first = saved(scores(found.filter(F.col("place") <= k)), "scores")
    reached = first.groupBy("query_id").agg(F.min("score").alias("reached"))
    rest = scores(found.filter(F.col("place") > k).join(reached, "query_id").filter("most >= reached"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.union(rest).withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k most similar vectors for every 50th embedding, searched among all others."""
    vectors = scaled_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return top_k(vectors, vectors.filter(F.col("id") % every == 0), k)
