"""Near-duplicate documents by MinHash over word shingles.

Every document's shingle set gets a fast similarity sketch, the sketch is cut
into bands, and documents that agree on a whole band meet in a bucket. Inside a
bucket all full sets are compared exactly, by products of membership matrices,
so that no link rests on an estimate. What leaves a bucket is a spanning forest
of its links, never all pairs, and components are merged by a distributed
union-find. With 20 bands of 5 values a pair at a similarity of 0.85 misses
every bucket with a probability below one in 100,000; at 0.8 it is below 1 in
2,500.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from recoverlake.llm.buckets import dealt_to_parts, shared_buckets, whole_parts
from recoverlake.llm.components import connected_components
from recoverlake.llm.minhash import band_keys, shingle_set, similarity_sketch
from recoverlake.llm.storage import broadcast_if_small, saved

BANDS, ROWS = 20, 5

#: A bucket beyond these limits is compared in pairs of blocks, by several tasks.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 2_000_000


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch.column(1):
                items = shingle_set(text.as_py(), width)
                sizes.append(len(items))
                digests.append(xxh3_128_digest(items.tobytes()))
                bands.append(band_keys(similarity_sketch(items, BANDS * ROWS), ROWS).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"])
    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                sets = [shingle_set(text.as_py(), width) for text in part.column(0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["digest", "shingles"])
    return run


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Matrix of exact intersection sizes of the given sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1  # an item of one set alone is in no intersection
    rank = np.cumsum(common) - 1
    keep = common[place]
    owner, place = owner[keep], rank[place[keep]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(common.sum()), columns):
        lo, hi = np.searchsorted(place, [start, start + columns])
        member = np.zeros((len(sets), min(columns, int(common.sum()) - start)), np.float32)
        member[owner[lo:hi], place[lo:hi] - start] = 1
        shared += member @ member.T
    return shared


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose intersection is at least ``percent``
    hundredths of their union, as far as links reach: a forest, not all pairs."""
    sizes = np.array([len(s) for s in sets], np.float64)
    shared = shared_counts(sets)
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    links, waiting = [], np.ones(len(ids), bool)
    for root in range(len(ids)):
        if not waiting[root]:
            continue
        waiting[root], reached = False, [root]
        while reached:
            at = reached.pop()
            found = np.flatnonzero(linked[at] & waiting)
            waiting[found] = False
            links += [(int(ids[at]), int(ids[x])) for x in found]
            reached += found.tolist()
    return links


def _bucket_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_parts(batches):
            part, node = rows.column("part").to_numpy(), rows.column("node").to_numpy()
            shingles = [s for chunk in rows.column("shingles").chunks for s in chunk]
            starts = np.flatnonzero(np.diff(part, prepend=part[0] - 1))
            links = []
            for lo, hi in zip(starts, [*starts[1:], len(part)]):
                if hi - lo > 1:
                    links += spanning_links(node[lo:hi], [s.values.to_numpy() for s in shingles[lo:hi]], percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], ["a", "b"])
    return run


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets are nearly equal.

    ``documents`` needs columns ``doc_id`` (integer) and ``text``; others are
    ignored. Documents are linked when the intersection of their sets of
    distinct ``width``-word shingles holds at least ``percent`` hundredths of
    the union. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over links) and ``kept``
    (the document is that one).

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows with equal texts are linked, also rows that repeat a doc_id; a row
    with a null doc_id is linked with nothing, has a null ``component_id`` and is
    kept. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = saved(texts.mapInArrow(
        _sketches(width), "doc_id long, n_shingles long, digest binary, bands array<long>"))

    # equal sets are one node from here on
    nodes = saved(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
    ).withColumn("node", F.monotonically_increasing_id()))
    members = nodes.select("node", F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket"))

    members = shared_buckets(members, BLOCK_DOCUMENTS, BLOCK_SHINGLES)

    # the sets of documents that share a bucket, read from their texts again
    wanted = saved(members.select("node").distinct().join(nodes, "node").select("node", "digest", "first_id"))
    sets = texts.join(broadcast_if_small(wanted.select("first_id").distinct()), texts["doc_id"] == F.col("first_id"), "left_semi")
    sets = (sets.select("text").mapInArrow(_shingles(width), "digest binary, shingles array<long>")
            .join(wanted.select("node", "digest"), "digest").groupBy("node").agg(F.first("shingles").alias("shingles")))

    links = (dealt_to_parts(members).join(sets, "node").select("part", "node", "shingles")
             .repartition("part").sortWithinPartitions("part")
             .mapInArrow(_bucket_links(percent), "a long, b long"))

    groups = connected_components(links)
    joined = nodes.select("node", "digest", "first_id").join(groups, "node", "left")
    joined = joined.withColumn("component", F.coalesce("component", "node"))
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(least, "component").select("digest", "component_id")
    out = sketches.join(named, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      component.eqNullSafe(F.col("doc_id")).alias("kept"))


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each group of near-duplicates, all columns kept.

    The document with the smallest doc_id stays, one row of it if it repeats.
    """
    groups = saved(near_duplicates(documents, width, percent).where("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.bool_or("kept").alias("kept")).where("n > 1 or not kept"))
    rest = documents.join(broadcast_if_small(groups.select("doc_id")), "doc_id", "left_anti").select(*documents.columns)
    again = groups.where("kept").select("doc_id")
    if again.isEmpty():
        return rest
    return rest.unionByName(documents.join(broadcast_if_small(again), "doc_id", "left_semi")
                            .dropDuplicates(["doc_id"]).select(*documents.columns))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents grouped at 85% of equal three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=3, percent=85)
