"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

LENGTHS = (1024, 2048, 4096)

#: What a sequence costs besides its length, in words.
OVERHEAD = 32

#: A sequence filled less than this is repacked once with the following documents.
GOOD_FILL = 0.97

_WORD = re.compile(r"\S+")


def cut(text: str, longest: int) -> list[tuple[int, int, str]]:
    """(first word, words, text) of a document's pieces; joined, they are the text.

    The last piece takes one word more, for the mark that ends the document."""
    count = len(text.split())
    if count < longest:
        return [(0, count + 1, text)]
    starts = [word.start() for word in _WORD.finditer(text)][::longest][1:]
    bounds = [0, *starts, len(text)]
    pieces = [(i * longest, longest, text[a:b]) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    rest = count - pieces[-1][0]
    if rest == longest:  # no room for the mark: it stands alone
        return [*pieces, (count, 1, "")]
    return [*pieces[:-1], (pieces[-1][0], rest + 1, pieces[-1][2])]


def best_fit(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> list[tuple[int, list[int]]]:
    """(length, positions of the pieces) of sequences that hold all ``sizes``.

    From the largest on, each piece goes to the open sequence with the least room
    that takes it. If none does, a sequence is opened of the length that costs
    least for each word it would hold once the remaining pieces have filled it.
    In the end each sequence shrinks to the shortest length that holds it.
    """
    order = sorted(range(len(sizes)), key=lambda i: sizes[i])
    ordered = [sizes[i] for i in order]
    rooms: list[tuple[int, int]] = []
    bins: list[list[int]] = []
    used: list[int] = []

    def unit_cost(length: int, rest: int) -> float:
        """Cost of each word if the largest of the ``rest`` smaller pieces fill the length."""
        room = length - ordered[rest]
        while rest and room >= ordered[0] and (rest := bisect_right(ordered, room, 0, rest)):
            rest -= 1
            room -= ordered[rest]
        return (length + OVERHEAD) / (length - room)

    for rest in range(len(order) - 1, -1, -1):
        size = ordered[rest]
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, k = rooms.pop(at)
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: unit_cost(n, rest))
            k = len(bins)
            bins.append([])
            used.append(0)
        bins[k].append(order[rest])
        used[k] += size
        if room > size:
            insort(rooms, (room - size, k))
    return [(min(n for n in lengths if n >= total), members) for total, members in zip(used, bins)]


def packed(documents: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into sequences of permitted lengths.

    Returns one row per sequence: ``sequence_id``, ``length`` (permitted), ``used``
    (words and end marks), and in equal order ``doc_ids``, ``starts`` (first word
    of the piece in its document) and ``texts``. Lengths count words between white
    space, and one end mark for each document. Documents longer than the longest
    sequence are cut between words, so that their pieces, joined, are the text.

    Every row is packed, also repeated ones; null and empty texts take an end mark
    only. Other columns are ignored. Each task packs the documents it reads, so
    nothing is shuffled and memory stays bounded by an Arrow batch.
    """
    lengths = tuple(sorted(lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40
        carried: list[tuple] = []

        def rows(pieces: list[tuple], fresh: int | None) -> pa.RecordBatch:
            """Sequences of the pieces; poorly filled ones with pieces from ``fresh`` on wait."""
            nonlocal number
            out = []
            for length, members in best_fit([p[2] for p in pieces], lengths):
                total = sum(pieces[i][2] for i in members)
                if fresh is not None and total < GOOD_FILL * length and min(members) >= fresh:
                    carried.extend(pieces[i] for i in members)
                    continue
                ids, starts, _, texts = zip(*(pieces[i] for i in members))
                out.append((number, length, total, ids, starts, texts))
                number += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.string())]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 6, types)],
                ["sequence_id", "length", "used", "doc_ids", "starts", "texts"])

        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                pieces = [(doc_id, *piece[:2], piece[2]) for doc_id, text in zip(*(part.column(i).to_pylist() for i in (0, 1)))
                          for piece in cut(text or "", lengths[-1])]
                waiting, carried = carried, []
                yield rows([*waiting, *pieces], len(waiting))
        if carried:
            yield rows(carried, None)

    return documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        run, "sequence_id long, length int, used long, doc_ids array<long>, starts array<long>, texts array<string>")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed(spark.read.parquet(f"{root}/documents.parquet"))
