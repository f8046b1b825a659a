import math
import random

import pytest

from harmonia.llm import exact_topk


def brute_force(rows, k):
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in rows
               if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in vectors:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize("block", [8192, 60])
def test_equals_brute_force(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(exact_topk, "BLOCK_ROWS", block)
    monkeypatch.setattr(exact_topk, "QUERY_ROWS", 3)
    rnd = random.Random(block)
    rows = [(n, [rnd.gauss(0, 0.3) for _ in range(8)]) for n in range(400)]
    rows += [(n, [0.5] * 8) for n in range(400, 500)]
    rows += [(500, None), (550, [0.1, None] + [0.0] * 6), (600, [float("nan")] * 8), (650, [float("inf")] * 8),
             (700, []), (750, [0.25, -0.5]), (801, [-1.0] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    rows = [(r[0], r[1]) for r in frame.collect()]
    frame.selectExpr("*", "1 as rank", "'x' as vector").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = exact_topk.nearest_vectors(spark, str(tmp_path))
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 5)


def test_very_large_components_and_few_rows(spark):
    frame = spark.createDataFrame([(0, [2 ** 29, 1]), (1, [2 ** 29, 3]), (2, [2 ** 29, 2])], "id long, vector array<long>")
    got = exact_topk.top_k(frame, frame.filter("id = 0"), 5).collect()
    assert [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 2 ** 58 + 3), (2, 2 ** 58 + 2)]
    assert exact_topk.top_k(frame.limit(0), frame.limit(0)).count() == 0


def test_most_exact_vectors_stay_unread(spark):
    rnd = random.Random(3)
    rows = [(n, [rnd.randrange(-3000, 3000) for _ in range(8)]) for n in range(3000)] + [(3000, [10 ** 9] * 8)]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    cells, queries = exact_topk.approximations(vectors, 8), vectors.filter("id % 1000 = 7")
    read = {(r["query_id"], r["vec_id"]) for r in exact_topk.candidates(cells, queries, 8, 5).collect()}
    assert len({v for _, v in read}) < 150
    for query in (7, 1007, 2007):
        scores = sorted((-sum(a * b for a, b in zip(rows[query][1], v)), i) for i, v in rows if i != query)
        assert {(query, i) for _, i in scores[:5]} <= read
