"""Stretches of a text that repeat themselves with a fixed period.

A run is a longest stretch of words in which words one period apart are equal. A
run of period q holds a block of b words, placed at a multiple of b, that occurs
again q words later, for the power of two b with 2b - 1 <= q <= 4b - 2. So for each
such b, every block is laid over the window of words that follows it. The sum of
squared differences at each distance is a convolution, computed with integers
modulo a prime by a number-theoretic transform; it is zero where the block occurs.
Each distance found is extended to both sides by comparing words.

Before the transform, blocks are left out that cannot occur again: those with four
neighbouring words that do not return within the window, and those that lie with
their window inside a run already known, which has a shorter period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoverlake.llm.minhash import mix
from recoverlake.llm.word_codes import byte_set, parts_by_size, word_codes, word_spans

#: 15 * 2^27 + 1, a prime, and a generator of its multiplicative group: transforms of up to 2^27 numbers.
PRIME, GENERATOR = 2013265921, 31

#: Least number of words in a run.
LEAST_WORDS = 12

WHITE_SPACE = byte_set(b"\t\n\x0b\x0c\r ")

#: Bytes of text that are searched at once; a longer text is searched alone.
TEXT_BYTES = 4_000_000

#: Numbers in one group of transforms.
TRANSFORM_CELLS = 1 << 19

_P = np.uint64(PRIME)


def _reduced(x: np.ndarray) -> np.ndarray:
    return x - x // _P * _P


def _roots(count: int, inverse: bool) -> np.ndarray:
    """The first ``count`` powers of a root of unity of order 2 * count (or of its inverse)."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * count), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate([powers, _reduced(powers * np.uint64(pow(root, len(powers), PRIME)))])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([_reduced(a + b), _reduced((a + _P - b) * _roots(half, False))], axis=2)
        half //= 2
    return rows.reshape(count, size)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows whose :func:`transform` is given."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], _reduced(pairs[:, :, 1] * _roots(half, True))
        rows = np.stack([_reduced(a + b), _reduced(a + _P - b)], axis=2)
        half *= 2
    return _reduced(rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)))


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, place) of every place of a window at which the block of the same row occurs.

    Values are taken modulo PRIME, so rare false places are possible; none is missed.
    """
    count, width = blocks.shape
    places = windows.shape[1] - width + 1
    size = 1 << (windows.shape[1] - 1).bit_length()
    blocks, windows = _reduced(blocks), _reduced(windows)
    padded = np.zeros((2, count, size), np.uint64)
    padded[0, :, :width], padded[1, :, :windows.shape[1]] = blocks[:, ::-1], windows
    products = inverse_transform(_reduced(transform(padded[0]) * transform(padded[1])))[:, width - 1:width - 1 + places]
    squares = np.zeros((count, windows.shape[1] + 1), np.uint64)
    np.cumsum(_reduced(windows * windows), axis=1, out=squares[:, 1:])
    own = _reduced(blocks * blocks).sum(axis=1, keepdims=True)
    difference = own + squares[:, width:] - squares[:, :places] + np.uint64(2) * (_P - products)
    return np.nonzero(_reduced(difference) == 0)


def _return_gaps(codes: np.ndarray, width: int, within: int | None = None) -> np.ndarray:
    """How many words later each group of ``width`` words occurs next (len(codes): never, or not ``within``)."""
    groups = codes[:len(codes) - width + 1]
    for k in range(1, width):
        groups = mix(groups) + codes[k:len(codes) - width + 1 + k]
    gaps = np.full(len(codes), len(codes))
    if within is None:
        order = np.argsort(groups, kind="stable")
        same = groups[order[1:]] == groups[order[:-1]]
        gaps[order[:-1][same]] = (order[1:] - order[:-1])[same]
    else:
        for distance in range(within, 0, -1):
            gaps[np.flatnonzero(groups[distance:] == groups[:-distance])] = distance
    return gaps


def _first(found: np.ndarray) -> int:
    return int(found.argmax()) if found.any() else -1


def _extended(codes: np.ndarray, at: int, distance: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``distance`` apart are equal."""
    end, step = at, 64
    while True:
        other = codes[end + distance:end + distance + step]
        miss = _first(codes[end:end + len(other)] != other)
        if miss >= 0 or not len(other):
            end += max(miss, 0)
            break
        end, step = end + len(other), 2 * step
    start, step = at, 64
    while start:
        low = max(0, start - step)
        miss = _first((codes[low:start] != codes[low + distance:start + distance])[::-1])
        if miss >= 0:
            start -= miss
            break
        start, step = low, 2 * step
    return start, end + distance


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """(start, length, period) of all runs in ``codes``, by start and period.

    ``codes`` are 64-bit values of the words. Texts in it may follow each other with a value of its own
    after each; ``longest`` is the length of the longest text.
    """
    runs: dict[tuple[int, int], int] = {}
    waiting: list[tuple[int, int, int]] = []
    reach = np.zeros(len(codes), np.int64)  # how far known runs go on from here
    width, gaps = 2, _return_gaps(codes, 2, 6) if len(codes) > 6 else np.zeros(0, np.int64)
    while longest >= LEAST_WORDS and (width == 2 or 2 * (2 * width - 1) <= longest):
        low, high = (2 * width - 1 if width > 2 else 1), 4 * width - 2
        if width == 4:
            gaps = _return_gaps(codes, 4)
        for start, end, period in [w for w in waiting if w[2] <= width]:
            np.maximum(reach[start:end], end, out=reach[start:end])
        waiting = [w for w in waiting if w[2] > width]
        whole = len(codes) // width * width
        widest = gaps[:whole].reshape(-1, width)[:, :width - min(width, 4) + 1].max(axis=1)
        starts = np.flatnonzero(widest <= high) * width
        starts = starts[reach[starts] < starts + width + high]
        seeds = [np.zeros((2, 0), np.int64)]
        group = max(1, TRANSFORM_CELLS // (4 * width))
        for at in range(0, len(starts), group):
            part = starts[at:at + group]
            after = part[:, None] + np.arange(low, high + width)
            rows, places = occurrences(codes[part[:, None] + np.arange(width)], codes[np.minimum(after, len(codes) - 1)])
            seeds.append(np.stack([places + low, part[rows]]))
        found = np.concatenate(seeds, axis=1)
        # from its first block on, a run has this many more words that return; look at three of them
        more = np.maximum(LEAST_WORDS - found[0], found[0]) - width
        for share in (0.3, 0.6, 1):
            at = found[1] + (more * share).astype(np.int64)
            same = codes[np.minimum(at, len(codes) - 1)] == codes[np.minimum(at + found[0], len(codes) - 1)]
            found, more = found[:, same], more[same]
        found = found[:, np.lexsort(found[::-1])]
        for distance in np.unique(found[0]).tolist():
            places = found[1, np.searchsorted(found[0], distance):np.searchsorted(found[0], distance, "right")]
            k = 0
            while k < len(places):
                start, end = _extended(codes, int(places[k]), distance)
                k = max(k + 1, int(np.searchsorted(places, end - distance)))
                # a run of this stretch that is known already has a smaller period
                if end - start >= max(LEAST_WORDS, 2 * distance) and (start, end) not in runs:
                    runs[start, end] = distance
                    waiting.append((start, end, distance))
        width *= 2
    out = np.array([(s, e - s, q) for (s, e), q in runs.items()], np.int64).reshape(-1, 3)
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts_by_size(batches, "text", TEXT_BYTES):
        texts = [t or b"" for t in part.column("text").to_pylist()]
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8).copy()
        ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
        starts, ends = word_spans(data, WHITE_SPACE)
        bounds = np.concatenate([[0], np.searchsorted(starts, ends_of_texts)])  # first word of each text
        own = np.arange(len(texts) + 1)
        codes = np.empty(len(starts) + len(texts) + 1, np.uint64)
        marks = bounds + own
        marked = np.zeros(len(codes), bool)
        marked[marks] = True
        codes[marked], codes[~marked] = mix(mix(own.astype(np.uint64)) ^ np.uint64(1)), word_codes(data, starts, ends)
        runs = find_runs(codes, int(np.diff(bounds).max()))
        owner = np.searchsorted(marks, runs[:, 0], "right") - 1
        places = runs[:, 0] - marks[owner] - 1

        # all words go that lie in a run behind its first period
        first = runs[:, 0] - owner - 1
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, first + runs[:, 2], 1)
        np.add.at(change, first + runs[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        # copy each word with the byte behind it, which becomes the space, but for a text's last one
        of_text = np.searchsorted(bounds, kept, "right") - 1
        data[ends[kept]] = 32
        last = np.append(of_text[1:] != of_text[:-1], True)[:len(kept)]
        copied = np.zeros(len(data) + 1, np.int8)
        copied[starts[kept]] += 1
        copied[ends[kept] + ~last] -= 1
        copied = np.cumsum(copied[:-1], dtype=np.int8).astype(bool)
        sizes = np.bincount(of_text, (ends - starts)[kept] + ~last, len(texts)).astype(np.int32)
        collapsed = pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.py_buffer(data[copied]))
        listed = pa.StructArray.from_arrays([pa.array(places), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
        offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.ListArray.from_arrays(offsets, listed), collapsed], ["doc_id", "runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in each text, and the text without the repetitions.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    separated by ASCII white space and numbered from 0. Returns one row per input row:
    ``doc_id``, ``runs`` (array of start, length and smallest period, in words, by start and
    period) and ``collapsed``, the words that lie in no run or in the first period of each
    run they are in, joined by single spaces. A run has at least LEAST_WORDS words and two periods.

    Null, empty and blank texts have no runs and an empty ``collapsed``; repeated rows
    and null ids are kept as they are. Periods of up to 2^27 words are found.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        _searched, f"doc_id {doc_id}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of :func:`periodic_runs`: number of runs, the longest one, and SHA-256 digests.

    Of equally long runs the first counts, then the one with the smaller period.
    ``exponent_milli`` is how often its period fits into it, in thousandths, rounded down.
    """
    first = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", first).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.shortness")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.shortness div longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
