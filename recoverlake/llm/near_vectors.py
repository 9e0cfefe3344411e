"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors are scaled to length one, where a cosine of 0.9 is a distance of 0.447.
Each table projects them on random normal directions, shifts and cuts the
projections into steps, and a table's steps together name a bucket. Vectors that
share a bucket are compared exactly in double precision. With 200 tables of 20
steps of width 2, a pair at cosine 0.95 misses all buckets once in a million
pairs, and one at exactly 0.9 once in 50.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverlake.llm.buckets import dealt_to_parts, local_components, shared_buckets, whole_parts
from recoverlake.llm.components import connected_components
from recoverlake.llm.minhash import mix
from recoverlake.llm.storage import saved

TABLES, STEPS, WIDTH = 200, 20, 2.0

#: Vectors in one block of a large bucket.
BLOCK_VECTORS = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def bucket_numbers(vectors: np.ndarray) -> np.ndarray:
    """A bucket number per row and table; the table is in the top bits."""
    size = vectors.shape[1]
    random = np.random.default_rng([7, size])
    directions = random.standard_normal((size, TABLES * STEPS))
    shifts = random.uniform(0, WIDTH, TABLES * STEPS)
    steps = np.floor((vectors @ directions + shifts) / WIDTH).astype(np.int64).view(np.uint64)
    key = np.full((len(vectors), TABLES), size, np.uint64)
    for k in range(STEPS):
        key = mix(key ^ steps[:, k::STEPS])
    return ((np.arange(TABLES, dtype=np.uint64) << np.uint64(48)) | (key >> np.uint64(16))).view(np.int64)


def by_length(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, matrix) of the lists of each length."""
    sizes = np.asarray(lists.value_lengths())
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, lists.take(pa.array(at)).flatten().to_numpy().reshape(len(at), size)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            for at, vectors in by_length(part.column("embedding")):
                buckets = bucket_numbers(unit(vectors))
                yield pa.RecordBatch.from_arrays(
                    [part.column("node").take(pa.array(at)), pa.array(list(buckets), pa.list_(pa.int64()))],
                    ["node", "buckets"])


def _compared(threshold: float):
    def linked(part: np.ndarray, own: np.ndarray, mixed: np.ndarray, vectors: np.ndarray):
        """Positions of pairs of one part that are close enough, by distance in the part."""
        first, step = np.arange(len(part) - 1), 1
        while len(first := first[first + step < len(part)]):
            first = first[part[first] == part[first + step]]
            for at in range(0, len(first), 4096):
                a = first[at:at + 4096]
                a = a[~mixed[a] | (own[a] != own[a + step])]
                a = a[np.einsum("ij,ij->i", vectors[a], vectors[a + step]) >= threshold]
                yield a, a + step
            step += 1

    def met_first(a: np.ndarray, b: np.ndarray, table: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Which pairs share no bucket of an earlier table, so that each counts once."""
        rows, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        keys = np.concatenate([bucket_numbers(vectors[rows[i:i + 256]]) for i in range(0, len(rows), 256)])
        keys = (keys & 0xFFFFFFFF).astype(np.uint32)
        x, y, new = place[:len(a)], place[len(a):], np.ones(len(a), bool)
        for earlier in range(int(table[a].max())):
            at = np.flatnonzero(new & (table[a] > earlier))
            new[at] = keys[x[at], earlier] != keys[y[at], earlier]
        return new

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_parts(batches):
            rows = rows.combine_chunks()
            column = {name: rows.column(name).to_numpy() for name in ("part", "bucket", "own", "mixed", "node", "copies")}
            for at, vectors in by_length(rows.column("embedding").combine_chunks()):
                part, bucket, own, mixed, node, copies = (x[at] for x in column.values())
                vectors = unit(vectors)
                a, b = (np.concatenate(x) for x in zip(*linked(part, own, mixed, vectors), (at[:0], at[:0])))
                if not len(a):
                    continue
                new = met_first(a, b, bucket >> 48, vectors)
                a, b = a[new], b[new]
                partners = np.zeros(len(at), np.int64)
                np.add.at(partners, a, copies[b])
                np.add.at(partners, b, copies[a])
                label = local_components(len(at), a, b)
                out = np.flatnonzero(partners)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[out]), pa.array(node[label[out]]), pa.array(partners[out])], ["a", "b", "partners"])
    return run


def near_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Group vectors with a cosine of at least ``threshold``.

    ``embeddings`` needs ``vec_id`` (integer) and ``embedding`` (array of float
    or double); other columns are ignored. Returns one row per input row:
    ``vec_id``, ``n_links`` (other ids whose vector is linked directly),
    ``component_id`` (smallest vec_id reachable) and ``kept`` (it is that one).

    Vectors that are null, empty, all zero or hold a null or non-finite number
    are linked with nothing, like vectors of another length. Rows that repeat an
    id with an equal vector count once. A row with a null id is linked with
    nothing, has a null ``component_id`` and is kept.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    digest = [F.xxhash64("embedding").alias("h1"), F.xxhash64("embedding", F.lit(1)).alias("h2")]
    rows = saved(rows.select("vec_id", usable.alias("usable"), *digest, F.when(usable, F.col("embedding")).alias("embedding")))

    nodes = saved(rows.where("usable").groupBy("h1", "h2", "vec_id").agg(F.first("embedding").alias("embedding"))
                  .groupBy("h1", "h2").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
                                           F.first("embedding").alias("embedding"))
                  .withColumn("node", F.monotonically_increasing_id()))
    hashed = saved(nodes.select("node", "embedding").mapInArrow(_hashed, "node long, buckets array<long>"))
    members = shared_buckets(hashed.select("node", F.lit(1).alias("size"), F.explode("buckets").alias("bucket")),
                             BLOCK_VECTORS, BLOCK_VECTORS)
    links = saved(dealt_to_parts(members).join(nodes.select("node", "copies", "embedding"), "node")
                  .repartition("part").sortWithinPartitions("part")
                  .mapInArrow(_compared(threshold), "a long, b long, partners long"))

    groups = connected_components(links)
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("partners").alias("partners"))
    named = (nodes.select("node", "h1", "h2", "first_id", "copies").join(groups, "node", "left").join(counts, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "component").select(
        "h1", "h2", "component_id", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.where("usable").join(named, ["h1", "h2"], "left").select("vec_id", "n_links", "component_id")
    out = out.unionByName(rows.where("not usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return out.withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings compared with one another at a cosine of 0.9."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
