"""Exact search against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from recoverlake.llm import exact_search
from recoverlake.llm.exact_search import exact_neighbours, nearest_embeddings, quantised


def neighbours_by_scoring(vectors, queries, k):
    out = []
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("spread", [3, 200, 70_000])
def test_neighbours_equal_all_pairs(spark, monkeypatch, spread):
    """Many ties and copies, near copies, and values far beyond a byte; small blocks of queries and rows."""
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 40)
    monkeypatch.setattr(exact_search, "SCAN_ROWS", 50)
    rng = np.random.default_rng(spread)
    found = rng.integers(-spread, spread, (600, 6))
    found[100:300] = found[100]
    found[300:400] = found[300] + rng.integers(0, 2, (100, 6))
    vectors = {int(i): v.tolist() for i, v in zip(rng.permutation(2000), found)}
    frame = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id long, vector array<long>, score int").repartition(3)
    got = exact_neighbours(frame, F.col("vec_id") % 5 == 0, k=4)
    assert sorted(tuple(r) for r in got.collect()) == neighbours_by_scoring(vectors, [i for i in vectors if i % 5 == 0], 4)


def test_odd_vectors_take_no_part(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [0.5, 0.25]), (1, None), (2, [inf, 0.0]), (3, [nan, 1.0]), (4, [None, 1.0]), (5, [0.0, 0.0]), (6, [-0.001, 1.0]),
            (None, [1.0, 1.0]), (0, [0.5, 0.25]), (50, [1.0])]
    frame = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = sorted(tuple(r) for r in exact_neighbours(frame, F.col("vec_id") % 50 == 0).collect())
    assert got == [(0, 1, 50, 128 * 256), (0, 2, 6, -128 + 64 * 256), (0, 3, 5, 0), (50, 1, 0, 128 * 256), (50, 2, 5, 0), (50, 3, 6, -256)]
    assert exact_neighbours(frame.limit(0), F.lit(True)).count() == 0
    assert exact_neighbours(frame.where("vec_id = 1"), F.lit(True)).count() == 0
    assert exact_neighbours(frame.where("vec_id = 5"), F.lit(True)).count() == 0


def test_sample_of_embeddings(spark, sf_small):
    rows = quantised(spark.read.parquet(f"{sf_small}/embeddings.parquet")).where("vector is not null").collect()
    vectors = {r["vec_id"]: r["vector"] for r in rows}
    got = sorted(tuple(r) for r in nearest_embeddings(spark, sf_small).collect())
    assert got == neighbours_by_scoring(vectors, [i for i in vectors if i % 50 == 0], 5)
