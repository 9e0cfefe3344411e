"""Language identification with a string kernel.

Two texts are as similar as the share of letter n-grams (lengths 1 to 4) that
occur in both. A bounded sample of labelled documents gives the landmarks of a
Nystroem approximation and the rows of one ridge regression per language. Texts
are scored in windows, as products of presence matrices, and the windows' scores
are averaged over the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoverlake.llm.minhash import mix
from recoverlake.llm.storage import saved

NGRAMS = (1, 2, 3, 4)
CELLS = 16_384
WINDOW = 4_000

#: Bounds of the fit: labelled documents and landmarks for each language.
SAMPLE, LANDMARKS = 300, 40
RIDGE = 0.01

#: The answer for a text without a letter.
UNDETERMINED = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def presence(text: str) -> np.ndarray:
    """Which hashed n-grams occur in a text of letters and single spaces."""
    cells = np.zeros(CELLS, np.float32)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    rolled = np.zeros(len(points), np.uint64)
    for n in NGRAMS:
        if len(points) < n:
            break
        rolled = mix(rolled[:len(points) - n + 1] ^ points[n - 1:])
        cells[rolled % np.uint64(CELLS)] = 1
    return cells


def windows(text: str | None) -> list[str]:
    """Letters of the whole text, lower-cased, in windows; none without a letter."""
    letters = _NOT_LETTERS.sub(" ", text or "").lower()
    if not any(map(str.isalpha, letters)):
        return []
    return [letters[at:at + WINDOW] for at in range(0, len(letters), WINDOW)]


@dataclass
class LanguageModel:
    """Fitted classifier: landmark presence, and weights for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    @staticmethod
    def kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(rows.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(landmarks.sum(axis=1), 1))
        return rows @ landmarks.T / size

    @classmethod
    def fit(cls, texts: list[str], labels: list[str]) -> LanguageModel:
        """Kernel ridge regression of every language against the rest."""
        languages = sorted(set(labels))
        found = [(window, label, k) for text, label in zip(texts, labels) for k, window in enumerate(windows(text))]
        if not found:
            return cls(languages, np.zeros((0, CELLS), np.float32), np.zeros((0, len(languages)), np.float32))
        target = np.array([[label == name for name in languages] for _, label, _ in found], np.float64)
        first = np.array([k == 0 for _, _, k in found])
        chosen = np.concatenate([np.flatnonzero(column * first)[:LANDMARKS] for column in target.T])
        landmarks = np.stack([presence(found[i][0]) for i in chosen])
        # features whose products approximate the kernel, then ridge regression on them
        value, vector = np.linalg.eigh(cls.kernel(landmarks, landmarks).astype(np.float64))
        root = vector[:, value > 1e-6] / np.sqrt(value[value > 1e-6])
        features = np.concatenate([
            cls.kernel(np.stack([presence(w) for w, _, _ in found[at:at + 256]]), landmarks) @ root for at in range(0, len(found), 256)])
        gram = features.T @ features + RIDGE * len(found) * np.eye(root.shape[1])
        return cls(languages, landmarks, (root @ np.linalg.solve(gram, features.T @ target)).astype(np.float32))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each whole text."""
        totals = np.zeros((len(texts), max(1, len(self.languages))))
        sizes = np.zeros(len(texts))
        waiting: list[tuple[int, str]] = []

        def score() -> None:
            if waiting and len(self.landmarks):
                rows = np.stack([presence(w) for _, w in waiting])
                owner, size = np.array([i for i, _ in waiting]), np.array([len(w) for _, w in waiting])
                np.add.at(totals, owner, self.kernel(rows, self.landmarks) @ self.weights * size[:, None])
            waiting.clear()

        for i, text in enumerate(texts):
            for window in windows(text):
                sizes[i] += len(window)
                waiting.append((i, window))
                if len(waiting) == 256:
                    score()
        score()
        best = totals.argmax(axis=1)
        values = np.clip(totals[np.arange(len(texts)), best] / np.maximum(sizes, 1), 0, 1)
        known = (sizes > 0) & bool(self.languages)
        return ([self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                np.where(known, values, 0.0).tolist())


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit on at most SAMPLE labelled documents of each language.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without a label, an
    id or a text are left out. The sample is chosen by a hash of the id, and
    its texts are used whole.
    """
    keyed = labelled.where("lang is not null and doc_id is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = saved(keyed.select("lang", "doc_id").distinct().withColumn("rank", F.row_number().over(order))
                   .where(F.col("rank") <= SAMPLE).drop("rank"))
    sample = (keyed.join(F.broadcast(chosen), ["lang", "doc_id"])
              .select("lang", "doc_id", "text")
              .dropDuplicates(["lang", "doc_id"]).orderBy("lang", F.xxhash64("doc_id"), "doc_id").toPandas())
    return LanguageModel.fit(sample["text"].tolist(), sample["lang"].tolist())


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` from the whole of ``text``.

    Null, empty and letterless texts get ``und`` with score 0. Other columns are
    passed on; earlier columns of those two names are replaced.
    """
    columns = [c for c in documents.columns if c not in ("lang_pred", "score")]
    rows = documents.select(*columns)
    at = columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                names, scores = model.predict(part.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    [*columns, "lang_pred", "score"])

    schema = rows.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_language_model(documents.where(~held_out(F.col("doc_id"))))
    return with_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
