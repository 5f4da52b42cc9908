"""Language identification with string kernels.

Two texts are as similar as the character n-grams of one to three bytes that
both contain (a blended spectrum of presences, cosine-normalised).  A bounded
sample of labelled texts supplies the landmarks of a Nystroem approximation;
kernel ridge regression fits one score per language against the rest.  Texts
are scored in batches as matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_HASH_RANGE = 1 << 30
_BATCH = 256


def gram_codes(text: str) -> Iterator[np.ndarray]:
    """Codes of the 1-, 2- and 3-byte grams of the whole lower-cased text.

    A gram's bytes are the digits of its code, below a leading 1 that keeps
    the lengths apart.
    """
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.int32)
    yield data + (1 << 8)
    pairs = (data[:-1] << 8) | data[1:]
    yield pairs + (1 << 16)
    yield ((pairs[:-1] << 8) | data[2:]) + (1 << 24)


@dataclass(frozen=True)
class LanguageModel:
    """Labels, the sorted gram codes of the landmarks, the landmark matrix
    (grams x landmarks, unit columns) and the weights (landmarks x labels)."""

    labels: list[str]
    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def lookup(self) -> np.ndarray:
        """Position of every gram code; grams of no landmark share the last one."""
        table = np.full((1 << 24) * 2, len(self.grams), np.int32 if len(self.grams) >= 1 << 16 else np.uint16)
        table[self.grams] = np.arange(len(self.grams))
        return table

    def score(self, texts: list[str], table: np.ndarray) -> np.ndarray:
        """Texts x labels; 1 means surely this label, -1 surely another."""
        present = np.zeros((len(texts), len(self.grams) + 1), np.float32)
        for row, text in zip(present, texts):
            for codes in gram_codes(text):
                row[table[codes]] = 1
        present = present[:, :-1]
        norms = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        return (present @ self.landmarks / norms) @ self.weights


def fit_language_model(labelled: DataFrame, text: str = "text", label: str = "lang",
                       max_samples: int = 2000, max_landmarks: int = 192, ridge: float = 1e-3) -> LanguageModel | None:
    """Fits on at most ``max_samples`` texts, spread evenly over the labels.

    The sample follows a hash of the text, so copies count once and re-runs
    agree.  Every label has a text in it.  Rows without a label or a letter teach nothing; None when no row
    is left.  Only the sampled texts' distinct n-grams reach the driver.
    """
    rows = labelled.select(labelled[text].alias("text"), labelled[label].alias("label")).where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("at", F.pmod(F.xxhash64("text"), F.lit(_HASH_RANGE)))
    different = rows.select("label", "at").distinct().groupBy("label").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    counts = {r["label"]: (r["n"], r["first"]) for r in different.limit(max_samples + 1).collect()}
    if not counts:
        return None
    if len(counts) > max_samples:
        raise ValueError(f"more than {max_samples} labels; raise max_samples")
    share = max_samples // len(counts)
    chosen = F.lit(False)
    for name, (n, first) in counts.items():  # half as much again, so that the cut below finds enough
        chosen |= (F.col("label") == name) & (F.col("at") <= max(first, int(min(1.0, 1.5 * share / n) * _HASH_RANGE)))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(np.concatenate(list(gram_codes(t)))).astype(np.int32).tobytes()
                     for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             names=["at", "label", "grams"])

    sample = (rows.where(chosen).groupBy("at", "label").agg(F.min("text").alias("text"))
              .mapInArrow(grams, "at long, label string, grams binary").toPandas().sort_values(["at", "label"]))
    sample = sample.groupby("label", sort=True).head(share).reset_index(drop=True)
    labels = sorted(sample["label"].unique())
    codes = [np.frombuffer(g, np.int32) for g in sample["grams"]]

    per_label = max(1, max_landmarks // len(labels))
    marks = sample.groupby("label").head(per_label).index.to_numpy()
    vocabulary = np.unique(np.concatenate([codes[i] for i in marks]))
    present = np.zeros((len(codes), len(vocabulary)), np.float32)
    for row, own in zip(present, codes):
        row[np.searchsorted(vocabulary, own[np.isin(own, vocabulary, assume_unique=True)])] = 1
    present /= np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
    landmarks = present[marks].T

    kernel = (present @ landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[marks])
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ whiten
    targets = np.where(sample["label"].to_numpy()[:, None] == np.array(labels, object), 1.0, -1.0)
    gram = features.T @ features + ridge * len(sample) * np.eye(features.shape[1])
    weights = whiten @ np.linalg.solve(gram, features.T @ targets)
    return LanguageModel(labels, vocabulary, landmarks, weights.astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One row per input row: key, ``lang_pred`` and a ``score`` from 0 to 1.

    Only the text is looked at, the whole of it.  A null text, a text without
    a letter and every text under no model is ``und`` with score 0.  Equal
    scores go to the first label in order.
    """
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {source.schema['key'].dataType.simpleString()}, lang_pred string, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.lookup() if model else None
        for whole in batches:
            for start in range(0, whole.num_rows, _BATCH):
                batch = whole.slice(start, _BATCH)
                texts = batch.column(1).to_pylist()
                names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                known = [i for i, t in enumerate(texts) if t and _LETTER.search(t)] if model else []
                if known:
                    got = model.score([texts[i] for i in known], table)
                    for i, best in zip(known, got.argmax(axis=1)):
                        names[i] = model.labels[best]
                    scores[known] = np.clip((got.max(axis=1) + 1) / 2, 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=["key", "lang_pred", "score"])

    return source.mapInArrow(run, schema).withColumnRenamed("key", key)
