"""Removing lines that nearly repeat elsewhere in the corpus.

Equal lines are one from the start. Each different line gets a MinHash signature of its
shingles of eight characters from every position, cut into bands; lines that agree on a whole
band meet in a bucket. Lines are linked by exact comparison of their sets of five-character
shingles, which an edit changes less, while unlike lines seldom share eight characters.

First each line is compared with those that have the same centre, the line it meets most often
among the first of its buckets. That settles groups of copies of any size with one copy of
each text. Then only buckets whose lines are still apart are compared in full, in pairs of
blocks. A distributed union-find leaves one line of each component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from recoverlake.llm.buckets import shared_buckets, whole_parts
from recoverlake.llm.components import connected_components
from recoverlake.llm.minhash import mix
from recoverlake.llm.near_duplicates import spanning_links
from recoverlake.llm.storage import BROADCAST_ROWS, broadcast_if_small, saved
from recoverlake.llm.word_codes import parts_by_size

#: Characters of the shingles that are compared, and of those that bring lines together.
SHINGLE, SIGNATURE_SHINGLE = 5, 8

#: Lines that share four fifths of their shingles, the least that is linked, miss every band with a probability of 2%.
BANDS, ROWS = 14, 4

#: Hundredths of the union that two lines share at least.
PERCENT = 80

#: Lines in one block of a bucket; every LONG_LINE characters count as one more.
BLOCK_LINES, LONG_LINE = 512, 4096

#: Odd factors that give one order of the shingles each.
_FACTORS = (mix(np.arange(BANDS * ROWS, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: What tells a line of the corpus: its document, a hash of the document's text, as ids may repeat, and its number.
PLACE = ["doc_id", "version", "line_no"]


def shingle_hashes(lines: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``width`` characters from every position of each line, and where each line's hashes start.

    A shorter line is one shingle."""
    lines = [line.ljust(width, "\0") for line in lines]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    points = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    count = len(points) - width + 1
    rolled = points[:count].copy()
    for k in range(1, width):
        rolled *= _BASE
        rolled += points[k:count + k]
    within = np.ones(len(points), bool)
    ends = np.cumsum(sizes)
    for k in range(1, width):
        within[ends - k] = False  # these would run into the next line
    return mix(rolled[within[:count]]), ends - sizes - np.arange(len(lines)) * (width - 1)


def signatures(lines: list[str]) -> np.ndarray:
    """One row of band keys for each line."""
    hashes, starts = shingle_hashes(lines, SIGNATURE_SHINGLE)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    ordered = np.empty_like(short)
    least = np.empty((len(lines), BANDS * ROWS), np.uint64)
    for k, factor in enumerate(_FACTORS):
        np.multiply(short, factor, out=ordered)
        least[:, k] = np.minimum.reduceat(ordered, starts)
    keys = np.broadcast_to(mix(np.arange(BANDS, dtype=np.uint64)), (len(lines), BANDS))
    for k in range(ROWS):
        keys = mix(keys ^ least[:, k::ROWS])
    return keys


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts_by_size(batches, "line", 1 << 18):
        keys = signatures(batch.column("line").to_pylist()).view(np.int64)
        bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())
        yield batch.drop_columns(["line"]).append_column("bands", bands)


def _part_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in whole_parts(batches):
        part, node = rows.column("part").to_numpy(), rows.column("node").to_numpy()
        starts = np.flatnonzero(np.diff(part, prepend=part[0] - 1))
        first = []
        for lo, hi in zip(starts, [*starts[1:], len(part)]):
            if hi - lo > 1:
                hashes, at = shingle_hashes(rows.column("line").slice(lo, hi - lo).to_pylist(), SHINGLE)
                of_part = {}
                for a, b in spanning_links(node[lo:hi], [np.unique(s) for s in np.split(hashes, at[1:])], PERCENT):
                    of_part[b] = of_part.get(a, a)
                first += of_part.items()
        yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in first], pa.int64()), pa.array([b for _, b in first], pa.int64())], ["a", "b"])


def _compared(parts: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b): lines ``a`` that links within a part connect with a smaller one, and the smallest such line.

    ``parts`` has (part, node), ``texts`` (node, line)."""
    return (parts.join(texts, "node").select("part", "node", "line").repartition("part").sortWithinPartitions("part", "node")
            .mapInArrow(_part_links, "a long, b long"))


def _lines(documents: DataFrame) -> DataFrame:
    """(PLACE, line, h1, h2) of lines that hold text; white space and case do not count."""
    rows = documents.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    rows = rows.where(F.trim("line") != "").withColumn("line", F.lower(F.trim("line")))
    return rows.withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64("line", F.lit(1))})


def links_with_centres(members: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b): the smallest line ``b`` found for lines ``a`` of ``members`` (bucket, node, weight) among those with the same centre.

    A centre is the first line of a bucket; of its centres a line takes the one it meets most often.
    Large groups are dealt to blocks, each with a copy of the centre. A line is in ``a`` once at most."""
    first = members.groupBy("bucket").agg(F.min("node").alias("centre"))
    met = members.join(first, "bucket").groupBy("node", "centre").agg(F.count("*").alias("n"), F.first("weight").alias("weight"))
    chosen = saved(met.groupBy("node").agg(F.max_by("centre", F.struct("n", -F.col("centre"))).alias("centre"), F.first("weight").alias("weight")))
    groups = saved(chosen.where("node != centre").groupBy("centre").agg(F.ceil(F.sum("weight") / BLOCK_LINES).alias("blocks")))
    lines = chosen.where("node != centre").join(broadcast_if_small(groups), "centre").select(
        "centre", "node", F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    centres = groups.select("centre", F.col("centre").alias("node"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    return _compared(lines.unionByName(centres).select(F.xxhash64("centre", "block").alias("part"), "node"), texts)


def links_between(members: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b): links between components that share a bucket, of ``members`` (bucket, node, weight, component).

    In each bucket the lines outside its largest component are compared with all
    others, in pairs of blocks; a small bucket is one part."""
    counted = members.groupBy("bucket", "component").agg(F.sum("weight").alias("n"))
    buckets = counted.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("components"))
    buckets = saved(buckets.where("components > 1").select(
        "bucket", F.col("largest.component").alias("largest"), (F.col("n") <= BLOCK_LINES).alias("small"),
        F.ceil(F.col("largest.n") / BLOCK_LINES).alias("blocks"), F.ceil((F.col("n") - F.col("largest.n")) / BLOCK_LINES).alias("others")))
    outside, number, none = F.col("component") != F.col("largest"), F.xxhash64("node"), F.lit(0).cast("long")
    own = F.when(F.col("small"), none).when(outside, F.pmod(number, "others")).otherwise(F.col("others") + F.pmod(number, "blocks"))
    last = F.when(F.col("small"), none).when(outside, F.col("others") + F.col("blocks") - 1).otherwise(F.col("others") - 1)
    dealt = members.join(broadcast_if_small(buckets), "bucket").select("bucket", "node", own.alias("own"), F.explode(F.sequence(none, last)).alias("other"))
    return _compared(dealt.select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("part"), "node"), texts)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """PLACE of every line of ``documents`` that repeats an earlier one.

    Lines are alike when their shingle sets share at least PERCENT hundredths of their
    union; the first line of a component, by PLACE, is no repetition.
    """
    lines = _lines(documents)
    signed = lines.mapInArrow(_signed, lines.drop("line").schema.add("bands", ArrayType(LongType())))
    # equal lines are one node from here on
    nodes = saved(signed.groupBy("h1", "h2").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
                  .withColumn("node", F.monotonically_increasing_id()))
    shared = shared_buckets(nodes.select("node", F.lit(1).alias("size"), F.explode("bands").alias("bucket")), BLOCK_LINES, BLOCK_LINES)
    wanted = saved(shared.select("node").distinct().join(nodes, "node").select("node", "first.*"))
    texts = saved(lines.select(*PLACE, "line").join(broadcast_if_small(wanted), PLACE).select("node", "line").dropDuplicates(["node"]))
    members = saved(shared.join(texts.select("node", (1 + F.length("line") / LONG_LINE).alias("weight")), "node").select("bucket", "node", "weight"))

    links = saved(links_with_centres(members, texts))
    further = broadcast_if_small(links.select(F.col("a").alias("b"), F.col("b").alias("c")))  # centres that are linked with others
    known = saved(links.join(further, "b", "left").select(F.col("a").alias("node"), F.coalesce("c", "b").alias("component")))
    apart = members.join(broadcast_if_small(known), "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = saved(connected_components(links_between(apart, texts).unionByName(links)))
    placed = nodes.join(groups, "node", "left").where("copies > 1 or component is not null").select(
        "h1", "h2", "first", F.coalesce("component", "node").alias("component"))
    kept = placed.groupBy("component").agg(F.min("first").alias("kept"))
    placed = saved(placed.join(kept, "component").select("h1", "h2", "kept"))
    return lines.join(broadcast_if_small(placed), ["h1", "h2"]).where(F.struct(*PLACE) != F.col("kept")).select(*PLACE)


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with one line left of each group of nearly equal lines.

    ``documents`` needs ``doc_id`` (integer) and ``text``; all columns are returned,
    only ``text`` changes. Blank lines stay, as do null and empty texts and
    documents without an id; a document that loses all its lines keeps an empty
    text. Rows with the same doc_id and text count as one document.
    """
    dropped = saved(repeated_lines(documents).groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of"))
                    .agg(F.collect_set("line_no").alias("lines")))
    if (dropped.agg(F.sum(F.size("lines") + 2)).first()[0] or 0) <= 4 * BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    rows = documents.select(F.struct("*").alias("document"))  # keeps clashing column names apart
    document = F.col("document")
    numbers = F.array_except(F.sequence(F.lit(0), F.size("found") - 1), F.col("lines"))
    text = F.when(F.col("lines").isNull() | document["text"].isNull(), document["text"]).otherwise(
        F.array_join(F.transform(numbers, lambda i: F.get("found", i)), "\n"))
    return rows.join(dropped, (document["doc_id"] == F.col("id")) & (F.xxhash64(document["text"]) == F.col("of")), "left").withColumn(
        "found", F.when(F.col("lines").isNotNull(), F.split(document["text"], "\n"))).select(
        *((text if c == "text" else document[c]).alias(c) for c in documents.columns))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents with each nearly repeated line kept once in the corpus."""
    return without_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
