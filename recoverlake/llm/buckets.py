"""Comparing only rows that meet in a bucket, whatever the size of the bucket."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoverlake.llm.storage import broadcast_if_small, saved


def shared_buckets(members: DataFrame, block_rows: int, block_size: int) -> DataFrame:
    """(bucket, blocks, node) for buckets of ``members`` with two nodes or more.

    ``members`` has ``node``, ``bucket`` and ``size`` (what a node costs to
    compare). Of buckets with exactly the same nodes, only the one with the
    smallest number is kept. ``blocks`` is the number of parts to deal the bucket
    into so that none holds many more than ``block_rows`` nodes or ``block_size``.
    Rows are shuffled before they are counted: most buckets hold one node, and their
    checksums would take more space than the rows.
    """
    found = members.select("bucket", "node", "size").repartition("bucket").groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("size").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")).where("n > 1")
    blocks = F.greatest(F.ceil(F.col("n") / block_rows), F.ceil(F.col("size") / block_size))
    found = saved(found.groupBy("n", "size", "x", "y").agg(F.min("bucket").alias("bucket"))
                  .select("bucket", blocks.alias("blocks")))
    return saved(members.join(broadcast_if_small(found), "bucket").select("bucket", "blocks", "node"))


def dealt_to_parts(members: DataFrame) -> DataFrame:
    """(part, bucket, own, mixed, node): every bucket's rows, a large bucket's
    dealt to all pairs of its blocks. ``own`` is the row's block; ``mixed`` says
    that the part is for pairs from two different blocks."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    part = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return (members.select("bucket", "node", own.alias("own"), other.alias("other"))
            .select(part.alias("part"), "bucket", "own", (F.col("own") != F.col("other")).alias("mixed"), "node"))


def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of rows sorted by ``part`` in which every part is complete."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        part = batch.column("part").to_numpy()
        if rest and rest[-1].column("part")[-1].as_py() != part[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        last = int(np.searchsorted(part, part[-1]))
        if last:
            yield pa.Table.from_batches([*rest, batch.slice(0, last)])
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest)


def local_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable position for each of ``count`` positions linked by (a, b)."""
    label = np.arange(count)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return label
