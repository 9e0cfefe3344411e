"""Small fingerprints of whole texts by one-permutation MinHash.

Each five-word shingle is hashed once; the hash names a bin and a value, and a
bin keeps its smallest value. Empty bins copy a full bin that a hash of the bin
and the attempt picks, which keeps the estimate unbiased with the least variance.
Only the lowest BITS bits of a bin are stored, and the likeness of two
fingerprints is corrected for bits that agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recoverlake.llm.minhash import mix, shingle_hashes

BINS, BITS, WORDS = 512, 4, 5


@lru_cache(maxsize=64)
def picked(turn: int, attempts: int = 16) -> np.ndarray:
    """The bins that each empty bin tries to copy, attempt by attempt."""
    seed = np.arange(turn * attempts * BINS, (turn + 1) * attempts * BINS, dtype=np.uint64)
    return (mix(seed) % np.uint64(BINS)).astype(np.intp).reshape(attempts, BINS)


def fingerprint(text: str | None) -> str:
    """BINS values of BITS bits as hexadecimal digits; empty for a text without words."""
    items = shingle_hashes(text, WORDS)
    if not len(items):
        return ""
    bins = np.full(BINS, np.uint64(0xFFFFFFFFFFFFFFFF))
    slot = (items >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)
    np.minimum.at(bins, slot.astype(np.intp), mix(items) >> np.uint64(1))
    full = bins != np.uint64(0xFFFFFFFFFFFFFFFF)
    source, attempt = np.arange(BINS), 0
    empty = np.flatnonzero(~full)
    while len(empty):
        hit = full[picked(attempt)[:, empty]]
        done = hit.any(axis=0)
        source[empty[done]] = picked(attempt)[hit.argmax(axis=0)[done], empty[done]]
        empty, attempt = empty[~done], attempt + 1
    low = (bins[source] & np.uint64(2 ** BITS - 1)).astype(np.uint8)
    return (low[::2] << BITS | low[1::2]).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated Jaccard similarity of the texts behind two fingerprints, 0 to 1."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = np.frombuffer(bytes.fromhex(a), np.uint8), np.frombuffer(bytes.fromhex(b), np.uint8)
    differ = x ^ y
    equal = float((differ >> BITS == 0).mean() + (differ & (2 ** BITS - 1) == 0).mean()) / 2
    chance = 2.0 ** -BITS
    return min(1.0, max(0.0, (equal - chance) / (1 - chance)))


def with_fingerprints(rows: DataFrame, texts: dict[str, str], pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Replace text columns by fingerprints and compare them.

    ``texts`` maps a text column to the name of its fingerprint column, and
    ``pairs`` a new column to the two fingerprint columns whose likeness it
    holds. The text columns are dropped; new columns replace others of their
    name. A null text counts as empty; texts without words are alike with
    likeness 1 and unlike all others.
    """
    made = {*texts.values(), *pairs}
    passed = [c for c in rows.columns if c not in texts and c not in made]
    rows = rows.select(*passed, *texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                known: dict[str | None, str] = {}  # texts that repeat close by are hashed once
                prints = {new: [] for new in texts.values()}
                for old, new in texts.items():
                    for text in part.column(old).to_pylist():
                        if text not in known:
                            known[text] = fingerprint(text)
                        prints[new].append(known[text])
                alike = {new: [likeness(x, y) for x, y in zip(prints[a], prints[b])] for new, (a, b) in pairs.items()}
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in passed), *(pa.array(x, pa.string()) for x in prints.values()),
                     *(pa.array(x, pa.float64()) for x in alike.values())], [*passed, *prints, *alike])

    schema = T.StructType([*rows.select(*passed).schema.fields,
                           *(T.StructField(c, T.StringType()) for c in texts.values()),
                           *(T.StructField(c, T.DoubleType()) for c in pairs)])
    return rows.mapInArrow(run, schema)
