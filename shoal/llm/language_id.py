"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of character n-grams.  The weights are trained
with the follow-the-regularised-leader rule under an elastic-net penalty,
which keeps useless n-grams at exactly zero, and a temperature fitted on rows
held back from training turns the scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from shoal.llm.common import documents, without
from shoal.session import ship_package

#: n-grams of 1 to 3 characters are hashed to so many features.
FEATURES = 1 << 13
UNKNOWN = "und"
#: Characters counted at a time.
SLICE = 1 << 20


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the 1- to 3-grams of the lower-cased text."""
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(text), SLICE):
        c = np.frombuffer(text[at:at + SLICE + 2].lower().encode("utf-32-le", "replace"), np.uint32)
        code = np.zeros(len(c), np.uint32)
        for n in range(1, min(3, len(c)) + 1):
            code = (code[:len(c) - n + 1] + np.uint32(n)) * np.uint32(0x9E3779B1) + c[n - 1:]
            counts += np.bincount((code * np.uint32(0x85EBCA6B)) >> np.uint32(32 - 13), minlength=FEATURES)
    return counts


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf
    return x / max(np.linalg.norm(x), 1e-12)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3,
          alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights (features x classes) after some passes over sparse rows."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(i: np.ndarray) -> np.ndarray:
        return -np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0) / ((beta + np.sqrt(n[i])) / alpha + l2)

    for epoch in range(epochs):
        for k in np.random.default_rng(epoch).permutation(len(rows)):
            i, x = rows[k]
            w = weights(i)
            p = softmax(x @ w)
            p[labels[k]] -= 1
            g = x[:, None] * p
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(np.arange(FEATURES))


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """Divisor of the scores under which the labels are most likely."""
    if not len(labels):
        return 1.0
    tries = np.geomspace(0.02, 5, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tries]
    return float(tries[int(np.argmin(loss))])


@dataclass
class Model:
    classes: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.classes or not any(c.isalpha() for c in text or ""):
            return UNKNOWN, 0.0
        p = softmax(tf_idf(ngram_counts(text), self.idf) @ self.weights / self.temperature)
        return self.classes[int(p.argmax())], float(p.max())


def fit(labelled: DataFrame, per_language: int = 600) -> Model:
    """Fit on rows of ``text`` and ``lang`` (rows with a null are left out).

    Document frequencies cover all rows.  Weights and temperature are fitted
    on at most ``per_language`` different texts of each language, picked by a
    hash of the text, so copies of a text neither crowd out others nor add up;
    every fifth text is held back for the temperature.
    """
    labelled = labelled.select("text", "lang").dropna()
    ship_package(labelled.sparkSession)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                found += ngram_counts(text.as_py()) > 0
                n += 1
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.append(n, found))], names=["feature", "n"])

    totals = dict(labelled.select("text").mapInArrow(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect())
    rows = totals.pop(-1, 0)
    idf = np.log((1 + rows) / (1 + np.array([totals.get(i, 0) for i in range(FEATURES)]))) + 1
    labelled = labelled.withColumn("_hash", F.xxhash64("text"))
    per_class = dict(labelled.groupBy("lang").agg(F.approx_count_distinct("_hash")).collect())
    classes = sorted(per_class)
    if not classes:
        return Model([], idf, np.zeros((FEATURES, 0)), 1.0)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [tf_idf(ngram_counts(t.as_py()), idf) for t in batch.column(0)]
            at = [np.flatnonzero(v) for v in x]
            yield pa.RecordBatch.from_arrays([
                batch.column(1), batch.column(2), pa.array([i.astype(np.int32) for i in at], pa.list_(pa.int32())),
                pa.array([v[i].astype(np.float32) for v, i in zip(x, at, strict=True)], pa.list_(pa.float32()))], names=["lang", "n", "at", "x"])

    # somewhat more texts than needed, one copy of each, then the exact number
    share = F.create_map(*[F.lit(v) for c in classes for v in (c, min(1.0, 1.3 * per_language / max(per_class[c], 1)))])
    picked = labelled.filter(F.pmod("_hash", F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))
    picked = picked.groupBy("lang", "_hash").agg(F.first("text").alias("text"))
    in_order = Window.partitionBy("lang").orderBy(F.pmod("_hash", F.lit(1 << 20)), "_hash")
    picked = picked.withColumn("_n", F.row_number().over(in_order)).filter(F.col("_n") <= per_language)
    sample = picked.select("text", "lang", "_n").mapInArrow(vectors, "lang string, n int, at array<int>, x array<float>").toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("n", "ascending")])
    x = [(i.values.to_numpy(), v.values.to_numpy().astype(float)) for i, v in zip(sample["at"], sample["x"], strict=True)]
    y = np.array([classes.index(c) for c in sample["lang"].to_pylist()], int)
    held = sample["n"].to_numpy() % 5 == 0
    w = train([r for r, h in zip(x, held, strict=True) if not h], y[~held], len(classes))
    scores = np.array([v @ w[i] for (i, v), h in zip(x, held, strict=True) if h]).reshape(-1, len(classes))
    return Model(classes, idf, w, temperature(scores, y[held]))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to each document.

    Whole texts are read.  A null text, or one without a letter, is ``und``
    with score 0, as is every text if the model has seen no language.  Input
    columns with these names are replaced.
    """
    docs = without(docs, "lang_pred", "score")
    ship_package(docs.sparkSession)
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a third of them, chosen by id, never trains the model."""
    docs = documents(spark, base_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = fit(docs.filter(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
