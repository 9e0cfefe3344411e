"""Word shingles and MinHash sketches of one document, in numpy.

These are the small per-document helpers that the distributed operators call
inside their Arrow batches. Every hash is seeded by constants, so any executor,
at any time, computes the same value for the same text.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)

#: Low bits of a sketch value hold the hash, the bits above them the round.
_HASH_BITS = 50


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over the whole range (one-to-one)."""
    x = x + _ODD
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def words(text: str | None) -> list[bytes]:
    """Words of the whole text: runs without ASCII white space, A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """64-bit hashes of the text's ``width``-word shingles, in order.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < width:
        return np.array([xxh3_64_intdigest(b" ".join(found), seed=len(found))], np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    last = len(codes) - width + 1
    rolled = codes[:last]
    for k in range(1, width):
        rolled = mix(rolled) + codes[k:last + k]
    return mix(rolled)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct hashes of :func:`shingle_hashes`, sorted."""
    hashes = np.sort(shingle_hashes(text, width))
    last_of_its_kind = np.ones(len(hashes), bool)
    last_of_its_kind[:-1] = hashes[:-1] != hashes[1:]
    return hashes[last_of_its_kind]


def similarity_sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """Fast similarity sketch of a set of hashes: one value per bin.

    In each of the first ``bins`` rounds every item is hashed anew to a random
    bin; in the next ``bins`` rounds, round ``bins + i`` sends all items to bin
    ``i``, so that every bin is sure to fill. A bin keeps its smallest (round,
    hash). Two sets agree in a bin with probability equal to their Jaccard
    similarity, with the concentration of independent MinHashes, while large
    sets need one or two rounds. An empty set gives all-ones values.
    """
    sketch = np.full(bins, _EMPTY)
    if not len(items):
        return sketch
    start = 0
    while start < 2 * bins and (start == 0 or (sketch == _EMPTY).any()):
        # small sets take several rounds per pass; later rounds never win over earlier ones
        count = min(max(1, 2 * bins // len(items)), 2 * bins - start)
        rounds = np.arange(start, start + count, dtype=np.uint64)[:, None]
        hashed = mix(items[None, :] ^ mix(rounds))
        slot = (hashed >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
        slot = np.where(rounds < bins, slot, rounds - np.uint64(bins))
        value = (rounds << np.uint64(_HASH_BITS)) | (mix(hashed) >> np.uint64(64 - _HASH_BITS))
        np.minimum.at(sketch, slot.ravel().astype(np.intp), value.ravel())
        start += count
    return sketch


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` neighbouring sketch values."""
    banded = sketch.reshape(-1, rows)
    key = mix(np.arange(len(banded), dtype=np.uint64))
    for k in range(rows):
        key = mix(key ^ banded[:, k])
    return key
