"""Runs of repeated words against a search that tries every period."""

import hashlib
import random

import numpy as np
import pytest

from recoverlake.llm.periodic_runs import PRIME, inverse_transform, occurrences, periodic_runs, run_digests, transform


def runs_by_trial(words):
    found, dropped = [], set()
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            stretch = words[start:start + length]
            if length >= max(12, 2 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((start, length, q))
                dropped.update(range(start + q, start + length))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_words(rng):
    """Words of a small or large vocabulary with a few periodic stretches put in."""
    letters = "abcdefghijABCDEFGHIJé"[:rng.choice([1, 2, 4, 21])]
    words = [rng.choice(letters) * rng.choice([1, 2]) for _ in range(rng.choice([0, 1, 11, 12, 40, 150, 400]))]
    for _ in range(rng.randrange(3) if len(words) > 4 else 0):
        start = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - start) // 2))
        for i in range(start + period, rng.randint(start, len(words))):
            words[i] = words[i - period]
    return words


def test_runs_equal_those_found_by_trial(spark):
    rng = random.Random(3)
    made = [made_up_words(rng) for _ in range(400)]
    rows = [(i, rng.choice(["", " ", "\n\n"]) + rng.choice([" ", "\t\r\n"]).join(w), i) for i, w in enumerate(made)]
    got = {r["doc_id"]: r for r in periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs long")).collect()}
    assert len(got) == len(made)
    for i, words in enumerate(made):
        runs, collapsed = runs_by_trial(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs, words
        assert got[i]["collapsed"] == collapsed


def test_odd_rows_and_long_text(spark):
    long = [f"w{i % 30011}" for i in range(90_000)] + ["end"]
    rows = [(1, None), (2, ""), (None, " \n "), (3, "no " * 12), (3, "no " * 12), (4, "no " * 11), (5, " ".join(long))]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    runs = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], len(r["collapsed"])) for r in found), key=str)
    assert runs == sorted([
        (1, [], 0), (2, [], 0), (None, [], 0), (3, [(0, 12, 1)], 2), (3, [(0, 12, 1)], 2), (4, [], 32),
        (5, [(0, 90_000, 30011)], len(" ".join(long[:30011] + ["end"])))], key=str)
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert run_digests(periodic_runs(empty)).count() == 0


def test_digests_name_the_longest_run_first_in_the_text(spark):
    text = "a " * 13 + "x " + "b c " * 6 + "b y " + "d " * 13
    row = run_digests(periodic_runs(spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string"))).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 0, 13, 1, 13000)
    assert row[0]["runs_sha256"] == hashlib.sha256(b"0,13,1\n14,13,2\n28,13,1\n").hexdigest()
    assert row[0]["collapsed_sha256"] == hashlib.sha256(b"a x b c y d").hexdigest()
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None)
    assert row[1]["runs_sha256"] == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("width", [2, 8, 64])
def test_convolution_finds_every_occurrence(width):
    rng = np.random.default_rng(width)
    rows = rng.integers(0, PRIME, (5, 4 * width)).astype(np.uint64)
    assert (inverse_transform(transform(rows)) == rows).all()
    blocks, windows = rng.integers(0, 2, (50, width)).astype(np.uint64), rng.integers(0, 2, (50, 3 * width - 1)).astype(np.uint64)
    windows[::3, 1:1 + width] = blocks[::3]
    expected = [(i, k) for i in range(50) for k in range(2 * width) if (windows[i, k:k + width] == blocks[i]).all()]
    assert list(zip(*(x.tolist() for x in occurrences(blocks, windows)))) == expected
