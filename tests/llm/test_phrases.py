"""Phrases against counts of every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from recoverlake.llm import phrases
from recoverlake.llm.phrases import FEWEST, Summary, collocations, counted


def collocations_by_counting(rows, top=2000):
    counts, words_of = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            words_of[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= 10}
        kept = []
        for p, a in found.items():
            if len(p) == 2 and any(p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in found.items() if len(q) == 3):
                continue
            score, _, l, r = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, words_of[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def made_up_texts(rng, count):
    words = ["The", "the", "old", "New", "york", "é", "É", "a b", "x" * 40, "of", "in", "Z", "-"]
    for _ in range(count):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n", "!? "]) for _ in range(rng.randrange(60)))
        yield rng.choice(["en", "en", "de", None]), rng.choice([text, text, text, None, "", "New York  city.", "ab ab ab ab"])


def test_collocations_equal_plain_counts(spark):
    rows = list(made_up_texts(random.Random(1), 1500))
    frame = spark.createDataFrame([(*r, "") for r in rows], "lang string, text string, phrase string").repartition(5)
    assert sorted(tuple(r) for r in collocations(frame).collect()) == collocations_by_counting(rows)
    assert sorted(tuple(r) for r in collocations(frame, top=3).collect()) == collocations_by_counting(rows, 3)


def test_small_summaries_lose_no_phrase(spark, monkeypatch):
    """With few counters and a small map the first pass lets more through, never less."""
    rows = list(made_up_texts(random.Random(2), 800))
    monkeypatch.setattr(phrases, "COUNTERS", 500)
    monkeypatch.setattr(phrases, "MAP_BITS", 6)
    frame = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in collocations(frame).collect()) == collocations_by_counting(rows)


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(0)
    keys = np.concatenate([rng.integers(0, 1 << 32, 40_000), np.repeat(rng.integers(0, 1 << 32, 300), 10), np.full(20_000, 7)]).astype(np.uint32)
    rng.shuffle(keys)
    summary = Summary(counters=8_000)  # more than 63,000 / 10 occurrences
    for part in np.split(keys, 100):
        summary.add(*counted(part, np.ones(len(part), np.int64)))
    found = summary.frequent()
    exact, n = np.unique(keys, return_counts=True)
    assert set(exact[n >= FEWEST]) <= set(found)
    assert summary.error < FEWEST and len(summary.keys) <= 8_000


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([(None, None), ("en", " ")], "lang string, text string")).count() == 0
