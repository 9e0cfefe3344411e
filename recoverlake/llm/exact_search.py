"""Exact nearest vectors by inner product, with a vector-approximation file.

The file holds each vector twice: as one byte per component, the number of the cell
the component lies in, and exactly. Queries are taken in blocks of bounded size,
which are broadcast, and each task searches its part of the file for them. A scan
of the cells bounds every score from above and below. The exact vectors are then
read in the order of their upper bounds, until no bound left reaches the last of the
best scores found. So results are exact while few vectors are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoverlake.llm.storage import saved

#: Queries that are broadcast at once, and those whose bounds a task holds at once.
QUERY_BLOCK, QUERIES_AT_ONCE = 20_000, 256

#: Vectors of the file that are scanned at once, and exact vectors read at once.
SCAN_ROWS, READ_ROWS = 8192, 32


def _approximated(low: int, width: int, size: int):
    """Add the cells to rows of (ids, exact), and bring all vectors to ``size`` components with zeros."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact = np.zeros((batch.num_rows, size), np.int64)
            column = batch.column(1)
            sizes = np.asarray(column.value_lengths())
            exact[np.arange(size) < sizes[:, None]] = column.flatten().to_numpy()
            cells = ((exact - low) // width).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([row.tobytes() for row in x], pa.binary()) for x in (cells, exact))], ["ids", "cells", "exact"])
    return run


class Best:
    """The best ``count`` vectors of each query so far: scores, smallest ids and rows of the file."""

    def __init__(self, queries: int, count: int):
        self.count = count
        self.scores = [np.zeros(0, np.int64)] * queries
        self.firsts = [np.zeros(0, np.int64)] * queries
        self.ids: list[list[list[int]]] = [[]] * queries

    def least(self, query: int) -> float:
        """Score that another vector must reach."""
        return self.scores[query][-1] if len(self.scores[query]) == self.count else -np.inf

    def add(self, query: int, scores: np.ndarray, firsts: np.ndarray, ids: list[list[int]]) -> None:
        scores, firsts = np.append(self.scores[query], scores), np.append(self.firsts[query], firsts)
        order = np.lexsort((firsts, -scores))[:self.count]
        ids = self.ids[query] + ids
        self.scores[query], self.firsts[query], self.ids[query] = scores[order], firsts[order], [ids[i] for i in order]


def _searched(block, low: int, width: int, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, queries = block.value
        size = queries.shape[1]
        half = (width - 1) / 2
        approximate = queries.astype(np.float32)
        length = np.abs(queries).astype(np.float64).sum(axis=1)  # a component is at most ``half`` away from the middle of its cell
        best = Best(len(queries), count)
        for batch in batches:
            for start in range(0, batch.num_rows, SCAN_ROWS):
                rows = batch.slice(start, SCAN_ROWS)
                cells = np.frombuffer(b"".join(rows.column("cells").to_pylist()), np.uint8).reshape(-1, size)
                middles = (cells * np.float32(width) + np.float32(low + half)).astype(np.float32)
                farthest = float(np.abs(middles).max(initial=0))
                slack = length * half + length * farthest * (size + 4) * 2.0 ** -23  # the last term covers rounding
                exact, ids = rows.column("exact"), rows.column("ids")
                for at in range(0, len(queries), QUERIES_AT_ONCE):
                    part = slice(at, at + QUERIES_AT_ONCE)
                    upper = approximate[part] @ middles.T + slack[part, None]
                    needed = np.array([best.least(q) for q in range(at, at + len(upper))])
                    if len(rows) > count:  # so many vectors here have at least this score
                        needed = np.maximum(needed, np.partition(upper, -count, axis=1)[:, -count] - 2 * slack[part])
                    for q in np.flatnonzero(upper.max(axis=1) >= needed).tolist():
                        near = np.flatnonzero(upper[q] >= needed[q])
                        near = near[np.argsort(-upper[q, near])]
                        for first in range(0, len(near), READ_ROWS):
                            if upper[q, near[first]] < best.least(at + q):
                                break
                            read = near[first:first + READ_ROWS].tolist()
                            vectors = np.frombuffer(b"".join(exact[i].as_py() for i in read), np.int64).reshape(-1, size)
                            found = [ids[i].as_py() for i in read]
                            best.add(at + q, vectors @ queries[at + q], np.array([x[0] for x in found]), found)
        out = [(int(numbers[q]), int(s), x) for q in range(len(queries)) for s, i in zip(best.scores[q], best.ids[q]) for x in i]
        columns = list(zip(*out)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "score", "vec_id"])
    return run


def exact_neighbours(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` (integer) and ``vector`` (array of bigint); other columns are ignored. Rows for which
    ``is_query`` holds are the queries. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller vec_id, and a query with fewer partners has fewer rows.

    Rows whose id or vector is null or whose vector holds a null take no part. Rows that repeat an id
    with an equal vector count once, its different vectors are one query, and no row of a query's own id is its partner. Of vectors of unlike
    length the longer one's surplus counts nothing. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    rows = saved(vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "vector").distinct())
    least, most, size = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(F.size("vector"))).first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    low, most, size = min(least or 0, 0), max(most or 0, 0), max(size, 1)
    width = (most - low) // 256 + 1

    # of equal vectors no more than the first k and the query itself can be among the best
    order = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = (rows.withColumn("place", order).where(F.col("place") <= k + 1)
             .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).select("ids", "vector"))
    file = saved(nodes.mapInArrow(_approximated(low, width, size), "ids array<long>, cells binary, exact binary"))

    queries = rows.where(is_query)
    blocks = queries.count() // QUERY_BLOCK + 1
    found = []
    for number in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        exact = np.zeros((chosen.num_rows, size), np.int64)
        for i, vector in enumerate(chosen.column("vector")):
            exact[i, :len(vector)] = vector.values.to_numpy()
        block = spark.sparkContext.broadcast((chosen.column("vec_id").to_numpy(), exact))
        near = file.mapInArrow(_searched(block, low, width, k + 1), "query_id long, score long, vec_id long").where("vec_id != query_id")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        found.append(saved(near.withColumn("rank", rank).where(F.col("rank") <= k)))
        block.unpersist()
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    return best.select("query_id", "rank", "vec_id", "score")


def quantised(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector): floor(scale * x) of each component in double precision.

    Vectors that are null or hold null or non-finite components get a null vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.select("vec_id", F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))).alias("vector"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all others."""
    vectors = quantised(spark.read.parquet(f"{root}/embeddings.parquet"))
    return exact_neighbours(vectors, F.col("vec_id") % 50 == 0)
