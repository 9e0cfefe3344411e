"""Phrases whose words belong together, per language.

Counting every phrase of a large corpus exactly would shuffle mostly phrases that
occur once. So the texts are read twice. The first pass sends hashes of all phrases
to partitions by hash, already counted within each task, and merges them there into
Misra-Gries summaries: a summary with more counters than its partition holds phrases
per FEWEST occurrences keeps every phrase that occurs so often. What survives is
marked in a bitmap of bounded size. The second pass counts the marked phrases exactly,
by their words; those that the bitmap lets pass by chance are recognised by their counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from recoverlake.llm.minhash import mix
from recoverlake.llm.storage import saved
from recoverlake.llm.word_codes import byte_set, parts_by_size, word_codes, word_spans

#: Occurrences that make a phrase frequent, and the most words of a phrase.
FEWEST, MOST_WORDS = 10, 3

#: Counters of one summary.
COUNTERS = 1 << 20

#: Bits of the map of surviving phrases: in all, and at most per partition.
MAP_BITS, PART_BITS = 29, 19

ENDS_OF_PIECES = byte_set(b".,;:!?\n\x0b\x0c\r")
GAPS = ENDS_OF_PIECES | byte_set(b"\t ")

#: Bytes of text that are counted at once, and counted phrases that a task holds back.
TEXT_BYTES, HELD_PHRASES = 4_000_000, 2_000_000


def counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Summary:
    """Misra-Gries summary of counted keys that never loses a key of FEWEST occurrences.

    It keeps about ``counters`` counts. Beyond that, the same amount is taken off all
    of them, which makes each too low by at most ``error``. Should a summary be too small for its keys,
    it grows rather than let the error reach FEWEST.
    """

    def __init__(self, counters: int = COUNTERS):
        self.counters, self.error = counters, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.held += len(keys)
        if self.held >= self.counters:
            self.merge()

    def merge(self) -> None:
        self.keys, self.counts = counted(*(np.concatenate(x) for x in zip((self.keys, self.counts), *self.waiting)))
        self.waiting, self.held = [], 0
        if len(self.keys) > self.counters:
            largest_left_out = -np.partition(-self.counts, self.counters)[self.counters]
            less = min(int(largest_left_out), FEWEST - 1 - self.error)
            self.error += less
            kept = self.counts > less
            self.keys, self.counts = self.keys[kept], self.counts[kept] - less

    def frequent(self) -> np.ndarray:
        """Every key with FEWEST occurrences or more, and perhaps some with fewer."""
        self.merge()
        return self.keys[self.counts + self.error >= FEWEST]


def _phrases(part: pa.RecordBatch) -> Iterator[tuple[str, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """(lang, text, starts, ends, codes) per language: ``codes`` has a row per number of words, 0 for no phrase."""
    for lang in pc.unique(part.column("lang")).to_pylist():
        texts = part.column("text").filter(pc.equal(part.column("lang"), lang))
        text = b"\n".join(t or b"" for t in texts.to_pylist()).lower()
        data = np.frombuffer(text, np.uint8)
        starts, ends = word_spans(data, GAPS)
        words = word_codes(data, starts, ends)
        piece = np.cumsum(ENDS_OF_PIECES[data])[starts] if len(starts) else starts
        codes, phrase, seed = np.zeros((MOST_WORDS, len(words)), np.uint64), words, np.uint64(xxh3_64_intdigest(lang))
        for more in range(MOST_WORDS):
            if more:
                phrase = mix(phrase[:-1]) + words[more:]
            inside = piece[more:] == piece[:len(piece) - more]
            codes[more, :len(phrase)] = np.where(inside, mix(phrase ^ seed), 0)
        yield lang, text, starts, ends, codes


def _partitions_and_keys(codes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Partition of each code and its 32-bit key there; phrases that share both are told apart in the second pass."""
    return (codes & np.uint64(0xFFFFFFFF)) % np.uint64(parts), (codes >> np.uint64(32)).astype(np.uint32)


def _counted_hashes(parts: int):
    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        codes, counts = counted(*(np.concatenate(x) for x in zip(*held)))
        part, key = _partitions_and_keys(codes, parts)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        key, counts = key[order], counts[order].astype(np.uint32)
        filled = np.flatnonzero(np.diff(bounds))
        return pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int32()), *(pa.array([x[bounds[p]:bounds[p + 1]].tobytes() for p in filled], pa.binary()) for x in (key, counts))],
            ["part", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in parts_by_size(batches, "text", TEXT_BYTES):
            for *_, codes in _phrases(batch):
                codes = codes[codes != 0]
                held.append(counted(codes, np.ones(len(codes), np.int64)))
                size += len(held[-1][0])
            if size > HELD_PHRASES:
                yield packed(held)
                held, size = [], 0
        if size:
            yield packed(held)
    return run


def _survivors(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            marked = np.zeros(1 << bits, bool)
            marked[summary.frequent() >> np.uint32(32 - bits)] = True
            return pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([np.packbits(marked).tobytes()], pa.binary())], ["part", "bits"])

        at, summary = None, Summary()
        for batch in batches:
            for part, keys, counts in zip(*(batch.column(i) for i in range(3))):
                if part.as_py() != at:
                    if at is not None:
                        yield finished()
                    at, summary = part.as_py(), Summary()
                summary.add(np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64))
        if at is not None:
            yield finished()
    return run


def _counted_phrases(marked, parts: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = marked.value
        for batch in parts_by_size(batches, "text", TEXT_BYTES):
            for lang, text, starts, ends, codes in _phrases(batch):
                words, at = np.nonzero(codes)
                codes = codes[words, at]
                part, key = _partitions_and_keys(codes, parts)
                place = (part << np.uint64(bits)) | (key >> np.uint32(32 - bits))
                found = np.flatnonzero(table[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8) & 1)
                order = found[np.argsort(codes[found])]
                first = np.flatnonzero(np.append(True, codes[order[1:]] != codes[order[:-1]])[:len(order)])
                one = order[first]
                phrases = [b" ".join(text[s:e].split()) for s, e in zip(starts[at[one]].tolist(), ends[at[one] + words[one]].tolist())]
                counts = np.diff(np.append(first, len(order)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * (len(one) + 1), pa.string()), pa.array([*phrases, None], pa.binary()), pa.array(np.append(counts, len(starts)))],
                    ["lang", "phrase", "n"])
    return run


def phrase_counts(documents: DataFrame) -> DataFrame:
    """(lang, phrase, n): every phrase of one to MOST_WORDS words with FEWEST occurrences or more.

    ``documents`` has ``lang`` (not null) and ``text``. The row with a null phrase counts all words of a language.
    """
    spark = documents.sparkSession
    texts = documents.select("lang", F.col("text").cast("string").cast("binary").alias("text"))
    most = 1.5 * (texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0)  # a word takes two bytes and starts three phrases
    parts = math.ceil(most / (FEWEST * COUNTERS)) + 1
    bits = max(3, min(PART_BITS, MAP_BITS - (parts - 1).bit_length()))
    hashes = texts.mapInArrow(_counted_hashes(parts), "part int, keys binary, counts binary")
    survivors = (hashes.repartition(parts, "part").sortWithinPartitions("part")
                 .mapInArrow(_survivors(bits), "part int, bits binary").collect())  # at most 2^MAP_BITS bits
    table = np.zeros((parts, max(1, (1 << bits) // 8)), np.uint8)
    for part, marks in survivors:
        table[part] = np.frombuffer(marks, np.uint8)
    marked = spark.sparkContext.broadcast(table.reshape(-1))
    found = texts.mapInArrow(_counted_phrases(marked, parts, bits), "lang string, phrase binary, n long")
    found = found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= FEWEST) | F.col("phrase").isNull())
    return saved(found.select("lang", F.col("phrase").cast("string").alias("phrase"), "n"))


def collocations(documents: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most surely.

    ``documents`` needs ``lang`` and ``text``; other columns are ignored. Texts are cut at
    ``. , ; : ! ?`` and line ends into pieces, and pieces at spaces and tabs into words; A-Z are lower-cased. A phrase
    has two or three words of one piece and FEWEST occurrences. Each cut into two parts
    gives floor(1000000 * a * a / (l * r)) from the occurrences of the phrase and its parts; the lowest
    value counts, of equal ones the earliest cut. Phrases are left out that lie in a longer one with half their occurrences.

    Returns ``lang``, ``rank`` (1 is best; ties go to more occurrences, then to the phrase first in byte order),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``. Texts
    without a language form the language ``und``; null and empty texts hold no words, repeated rows count.
    """
    found = phrase_counts(documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"))
    words = F.split("phrase", " ")
    phrases = found.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", *(
        F.array_join(F.slice("words", start, size), " ").alias(side)
        for side, start, size in (("left", F.lit(1), F.col("k")), ("right", F.col("k") + 1, F.size("words") - F.col("k")))))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(12,0)") for c in ("a", "l", "r")}
    score = F.expr("exact.a * exact.a * 1000000 div (exact.l * exact.r)")
    cuts = saved(cuts.withColumn("exact", F.struct(*(c.alias(name) for name, c in exact.items()))).withColumn("score", score).drop("exact"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # a phrase of two words can only be the start or the end of one of three
    longer = (cuts.select("lang", F.explode(F.array("left", "right")).alias("phrase"), "a").where(F.instr("phrase", " ") > 0)
              .groupBy("lang", "phrase").agg(F.max("a").alias("most")))
    own = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("most") < 50 * F.col("a"), F.lit(True)))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # the best of each of 32 groups first, so that no task orders all phrases of a language
    group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(32))).orderBy(*order)
    for window in (group, Window.partitionBy("lang").orderBy(*order)):
        own = own.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= top)
    totals = found.where("phrase is null").select("lang", "n")
    return own.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 surest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
