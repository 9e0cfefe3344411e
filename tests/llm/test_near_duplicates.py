"""Near-duplicate operators against brute force over small made-up rows."""

import random
from itertools import combinations

import numpy as np

from recoverlake.llm import buckets, lines
from recoverlake.llm.components import connected_components
from recoverlake.llm.lines import without_repeated_lines
from recoverlake.llm.near_duplicates import near_duplicates, without_near_duplicates
from recoverlake.llm.near_vectors import near_vectors


def reachable(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def shingles(text, width):
    words = text.lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(5, 5), (7, 6)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == reachable(range(21), links[:20]) | dict.fromkeys(range(100, 140), 100)


def test_documents_agree_with_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghijklmnop") + str(rng.randrange(50)) for _ in range(120)) for _ in range(6)]
    texts = []
    for text in base:
        for edits in (0, 0, 1, 2, 4, 8):
            words = text.split()
            for at in rng.sample(range(len(words)), edits):
                words[at] = "new" + str(rng.randrange(10**6))
            texts.append(" ".join(words))
    texts += ["", "one", "ONE", "two words", " \n"]
    rows = list(enumerate(texts))
    links = [(i, j) for (i, a), (j, b) in combinations(rows, 2)
             if (x := shingles(a, 3)) and (y := shingles(b, 3)) and 100 * len(x & y) >= 85 * len(x | y)]
    odd = [(None, texts[0], 1), (50, None, 1), (0, texts[0], 1)]
    frame = spark.createDataFrame([(i, t, 0) for i, t in rows] + odd, "doc_id long, text string, bucket int")
    got = near_duplicates(frame, 3, 85).collect()
    want = reachable(range(len(texts)), links)
    assert len(got) == len(rows) + 3
    for row in got:
        if row["doc_id"] in want:
            assert row["component_id"] == want[row["doc_id"]]
            assert row["n_shingles"] == len(shingles(texts[row["doc_id"]], 3))
            assert row["kept"] == (row["doc_id"] == row["component_id"])
        else:
            assert row["component_id"] == row["doc_id"] and row["kept"]
    left = [r["doc_id"] for r in without_near_duplicates(frame.where("doc_id is not null"), 3, 85).collect()]
    assert sorted(left) == sorted({*want.values(), 50})


def test_vectors_agree_with_brute_force(spark):
    random_ = np.random.default_rng(5)
    centres = random_.standard_normal((8, 32))
    vectors = [c + random_.standard_normal(32) * noise for c in centres for noise in (0, 0, 0.05, 0.1, 0.2, 1)]
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    close = unit @ unit.T >= 0.9
    links = [(i, j) for i, j in combinations(range(len(vectors)), 2) if close[i, j]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(90, None), (91, []), (92, [0.0] * 32), (93, [float("nan")] * 32), (94, [None] * 32), (95, [1.0, 2.0])]
    got = near_vectors(spark.createDataFrame(rows + odd + [(None, rows[0][1])], "vec_id long, embedding array<double>")).collect()
    want = reachable(range(len(vectors)), links)
    assert len(got) == len(rows) + 7
    for row in got:
        i = row["vec_id"]
        assert row["component_id"] == want.get(i, i)
        assert row["n_links"] == (close[i].sum() - 1 if i in want else 0)


def test_lines_keep_their_first_occurrence(spark):
    line = " ".join(f"word{i}" for i in range(60))
    edited = line.replace("word30", "changed")
    rows = [(2, f"own two\n{edited}\n\nlast", "x"), (1, f"own one\n{line}", "y"), (3, line, "z"), (4, None, "n"), (None, line, "i")]
    got = {r["doc_id"]: r for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, lines string")).collect()}
    assert {k: v["text"] for k, v in got.items()} == {
        1: f"own one\n{line}", 2: "own two\n\nlast", 3: "", 4: None, None: line}
    assert got[2]["lines"] == "x"


def test_lines_that_share_only_a_prefix_stay(spark):
    lines = ["https://www.example.org/news/storm", "https://www.example.org/about", "https://www.another.net/shop",
             "self.assertEqual(total,1)", "self.assertEqual(names[0],None)", "2024-05-01T10:15:00", "2024-05-01T19:42:37",
             "a" * 12 + "bcdefghijklmnop", "a" * 12 + "qrstuvwxyz0123"]
    text = "\n".join(lines)
    assert without_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["text"] == text


def test_short_lines_with_one_changed_character_go(spark):
    rng = random.Random(4)

    def grams(line):
        return {line[i:i + 5] for i in range(len(line) - 4)}

    pairs = []
    for n in [*range(5, 16)] * 12:
        line = " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randrange(3, 10))) for _ in range(n))
        at = rng.randrange(len(line))
        pairs.append((line, line[:at] + "7" + line[at + 1:]))
    rows = [(i + side * 1000, pair[side]) for i, pair in enumerate(pairs) for side in (0, 1)]
    left = {r["doc_id"] for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("text != ''").collect()}
    alike = {i + 1000 for i, (x, y) in enumerate(pairs) if len(grams(x) & grams(y)) >= 0.8 * len(grams(x) | grams(y))}
    assert len(alike) > 80
    assert {i for i, _ in rows} - left <= alike
    assert len(alike & left) <= 0.03 * len(alike)


def test_lines_with_several_edits_go(spark):
    rng = random.Random(6)
    common = ["the", "of", "and", "in", "a", "to"]

    def grams(line):
        return {line[i:i + 5] for i in range(len(line) - 4)}

    pairs = []
    for _ in range(300):
        line = " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choice("aeioustrnlm") for _ in range(rng.randrange(3, 10)))
                        for _ in range(rng.randrange(14, 80)))
        other = list(line)
        for _ in range(max(1, int(len(line) * rng.choice([0.005, 0.01, 0.018])))):
            other[rng.randrange(len(other))] = rng.choice("xyz")
        pairs.append((line, "".join(other)))
    rows = [(i + side * 1000, pair[side]) for i, pair in enumerate(pairs) for side in (0, 1)]
    left = {r["doc_id"] for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("text != ''").collect()}
    alike = {i + 1000 for i, (x, y) in enumerate(pairs) if len(grams(x) & grams(y)) >= 0.8 * len(grams(x) | grams(y))}
    assert len(alike) > 200
    assert {i for i, _ in rows} - left <= alike
    assert len(alike & left) <= 0.05 * len(alike)


def test_documents_that_share_an_id_keep_their_own_lines(spark):
    # made up: two rows of one id; a line number dropped from one must not go from the other
    rows = [(1, "a line that is here and elsewhere\nfirst"), (2, "a line that is here and elsewhere\nsecond"), (2, "only here\na line that is here and elsewhere"), (2, "only here too")]
    left = sorted(r["text"] for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert left == ["a line that is here and elsewhere\nfirst", "only here", "only here too", "second"]


def test_lines_of_one_bucket_miss_no_link(spark, monkeypatch):
    monkeypatch.setattr(lines, "BLOCK_LINES", 50)  # several blocks
    rng = random.Random(8)
    texts = {}
    for group in range(60):
        base = [rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(200)]
        for _ in range(1 if group % 3 else 12):
            texts[len(texts)] = "".join(x if rng.random() > 0.013 else rng.choice("0123456789") for x in base)
    sets = {i: {line[k:k + 5] for k in range(len(line) - 4)} for i, line in texts.items()}
    links = [(i, j) for (i, x), (j, y) in combinations(sets.items(), 2) if len(x & y) >= 0.8 * len(x | y)]
    known = reachable(sets, links[::9])  # some links are already found
    members = spark.createDataFrame([(1, i, 1.0, known[i]) for i in sets], "bucket long, node long, weight double, component long")
    rows = spark.createDataFrame(list(texts.items()), "node long, line string")
    found = [tuple(r) for r in lines.links_between(members, rows).collect()]
    assert len(links) > 200 and len(found) > 20
    assert reachable(sets, [*links[::9], *found]) == reachable(sets, links)


def test_large_group_of_near_copies_leaves_one_line(spark, monkeypatch):
    monkeypatch.setattr(lines, "BLOCK_LINES", 40)
    rng = random.Random(9)
    base = [rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(300)]
    rows = []
    for i in range(400):
        line = list(base)
        for at in rng.sample(range(1, 299), 3):
            line[at] = rng.choice("0123456789")
        rows.append((i, "".join(line)))
    left = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("text != ''").collect()
    assert [r["doc_id"] for r in left] == [0]


def test_bucket_rows_are_shuffled_before_they_are_counted(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(buckets, "saved", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    members = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (1, 8, 1), (2, 8, 1), (3, 9, 1)], "node long, bucket long, size int")
    assert sorted(map(tuple, buckets.shared_buckets(members, 10, 10).collect())) == [(7, 1, 1), (7, 1, 2)]
    below = plans[0].split("Exchange hashpartitioning(bucket", 1)[1]
    assert "Aggregate" not in below  # sums of a bucket with one node take more space than its row


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(documents).count() == without_repeated_lines(documents).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
