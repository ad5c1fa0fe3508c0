"""Document quality by co-training.

Two logistic classifiers look at different views of a document: one at its
text, one at the metadata of its page.  Over some rounds each labels the
unlabelled documents it is surest of for the other to learn from.  Both are then
calibrated on held-back labels, and their odds are combined.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from shoal.llm.common import documents, without
from shoal.llm.decontamination import WORD_BYTES
from shoal.session import ship_package, stage

METADATA = ("source", "lang", "n_chars")
METADATA_FEATURES = 256
#: Bytes whose share of the text is a feature: line feeds, digits and ASCII marks; letters count by case.
MARKS = np.array([c for c in range(128) if chr(c) == "\n" or chr(c).isprintable() and not chr(c).isalpha()])
SHAPE_FEATURES = len(MARKS) + 5


def text_features(text: str | None, vocabulary: dict[bytes, int]) -> np.ndarray:
    """Shape of a whole text, then for each word of the vocabulary whether it occurs."""
    data = (text or "").encode("utf-8", "replace")
    words = Counter(data.translate(WORD_BYTES).split())
    x = np.zeros(SHAPE_FEATURES + len(vocabulary))
    n, total = len(data), words.total()
    if n:
        found = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        x[:len(MARKS)] = np.log1p(100 * found[MARKS] / n)
        x[len(MARKS)] = found[65:91].sum() / n
    if total:
        x[len(MARKS) + 1:SHAPE_FEATURES] = (np.log1p(total) / 10, len(words) / total, n / total / 10,
                                            max(words.values()) / total)
    for word in words.keys() & vocabulary.keys():
        x[SHAPE_FEATURES + vocabulary[word]] = 1
    return x


def metadata_features(values: Sequence) -> np.ndarray:
    """One hashed feature for each metadata value; numbers count by magnitude."""
    x = np.zeros(METADATA_FEATURES)
    for k, v in enumerate(values):
        v = int(abs(v)).bit_length() if isinstance(v, (int, float)) and v == v and abs(v) < 1e300 else v
        x[zlib.crc32(f"{k}={v}".encode("utf-8", "replace")) % METADATA_FEATURES] = 1
    return x


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, penalty: float = 0.3, steps: int = 12) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.ones(len(y)) if weight is None else weight
    ridge, w = np.full(x.shape[1], penalty), np.zeros(x.shape[1])
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + ridge * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        w -= step
        if np.abs(step).max() < 1e-3:
            break
    return w


def odds(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass
class Model:
    vocabulary: dict[bytes, int]
    text: np.ndarray
    metadata: np.ndarray
    #: Slope and intercept of each view's calibrated odds, and the odds of a good document.
    scales: tuple[np.ndarray, np.ndarray]
    prior: float

    def score(self, text: str | None, values: Sequence) -> float:
        views = ((text_features(text, self.vocabulary), self.text), (metadata_features(values), self.metadata))
        total = sum(float(odds(x, w) * s[0] + s[1]) for (x, w), s in zip(views, self.scales, strict=True))
        return float(sigmoid(np.array(total - self.prior)))


def most_confident(pool: DataFrame, weights: list[np.ndarray], scales: list[np.ndarray], taught: int) -> pa.Table:
    """The ``taught`` documents of each kind that each view is surest of, among all of the pool.

    Tasks keep their own best while they read; these are then ranked together.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], pa.Table] = {}
        for batch in batches:
            for view, c in enumerate(("x", "m")):
                score = odds(unpacked(batch.column(c)), weights[view]) * scales[view][0] + scales[view][1]
                for good in (0, 1):
                    sure = score if good else -score
                    top = np.argsort(-sure, kind="stable")[:taught]
                    found = pa.table({"view": np.full(len(top), view), "good": np.full(len(top), good), "sure": sure[top],
                                      "tie": batch.column("tie").take(top), "x": batch.column("x").take(top), "m": batch.column("m").take(top)})
                    held = pa.concat_tables([best[view, good], found]) if (view, good) in best else found
                    best[view, good] = held.sort_by([("sure", "descending"), ("tie", "ascending")]).slice(0, taught).combine_chunks()
        for found in best.values():
            yield from found.to_batches()

    order = [F.desc("sure"), F.asc("tie")]
    groups = int(pool.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    some = Window.partitionBy("view", "good", F.pmod("tie", F.lit(groups))).orderBy(*order)
    return (pool.mapInArrow(pick, "view long, good long, sure double, tie long, x binary, m binary")
            .withColumn("_rank", F.row_number().over(some)).filter(F.col("_rank") <= taught)
            .withColumn("_rank", F.row_number().over(Window.partitionBy("view", "good").orderBy(*order)))
            .filter(F.col("_rank") <= taught).drop("_rank").toArrow())


def unpacked(column: pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float16).reshape(len(rows), -1).astype(float)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 8000, words: int = 400, rounds: int = 3, taught: int = 300,
        metadata: Sequence[str] = METADATA) -> Model | None:
    """Fit on documents labelled good (``quality`` 1 and ``toxic`` 0) or not.

    About ``max_labelled`` labelled documents, picked by a hash of their ids, are
    used; a quarter of them only calibrates.  The vocabulary is the ``words`` whose
    presence tells most about the label.  In each round each view looks through
    all unlabelled documents and hands the ``taught`` it is surest of, of each
    kind, to the other view.  Such a label weighs as much as the view that gave it
    beats chance on the calibration documents at this confidence, and all of them
    together weigh less than the real labels.  None if the labels are not of both
    kinds.
    """
    ship_package(docs.sparkSession)
    labels = labels.dropna(subset=["doc_id", "quality", "toxic"]).groupBy("doc_id").agg(
        (F.min("quality") - F.max("toxic") > 0).cast("int").alias("good"))
    bucket = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    chosen = labels.filter(bucket < max_labelled / max(1, labels.count()))  # bounded, so it may be broadcast
    wanted = docs.select("doc_id", "text", *metadata)
    sample = wanted.join(F.broadcast(chosen), "doc_id")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, good = Counter(), Counter()
            for text, is_good in zip(batch.column(0), batch.column(1), strict=True):
                found = set((text.as_py() or "").encode("utf-8", "replace").translate(WORD_BYTES).split())
                every.update(found)
                good.update(found if is_good.as_py() else ())
            yield pa.RecordBatch.from_arrays([pa.array(every, pa.binary()), pa.array(every.values(), pa.int64()),
                                              pa.array([good[w] for w in every], pa.int64())], names=["word", "n", "good"])

    n, n_good = sample.agg(F.count("*"), F.sum("good")).first()
    if not n or not 0 < n_good < n:
        return None
    share = n_good / n
    surprise = F.abs(F.col("good") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    top = (sample.select("text", "good").mapInArrow(terms, "word binary, n long, good long").groupBy("word")
           .agg(F.sum("n").alias("n"), F.sum("good").alias("good")).filter("n >= 5")
           .orderBy(surprise.desc(), "word").limit(words).collect())
    vocabulary = {bytes(r["word"]): k for k, r in enumerate(top)}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, *values = (batch.column(c) for c in ("text", *metadata))
            x = [text_features(t.as_py(), vocabulary).astype(np.float16).tobytes() for t in texts]
            m = [metadata_features([v.as_py() for v in row]).astype(np.float16).tobytes() for row in zip(*values, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tie"), pa.array(x, pa.binary()), pa.array(m, pa.binary())],
                                             names=["doc_id", "tie", "x", "m"])

    # features are a fraction of the texts: all rounds read them instead, and only they are shuffled
    kind = docs.schema["doc_id"].dataType.simpleString()
    features = stage(wanted.withColumn("tie", F.xxhash64("doc_id", "text")).mapInArrow(
        vectors, f"doc_id {kind}, tie long, x binary, m binary"), "quality-features")
    pool = stage(features.join(labels, "doc_id", "left_anti").drop("doc_id"), "quality-pool")
    table = features.join(F.broadcast(chosen), "doc_id").select("good", "x", "m", "tie").toArrow().sort_by("tie").combine_chunks()
    views, good = [unpacked(table[c]) for c in ("x", "m")], table["good"].to_numpy().astype(float)
    held = np.arange(len(good)) % 4 == 0

    def calibrated(weights: list[np.ndarray]) -> list[np.ndarray]:
        return [logistic(odds(x[held], w)[:, None], good[held]) for x, w in zip(views, weights, strict=True)]

    weights = [logistic(x[~held], good[~held]) for x in views]
    for _ in range(rounds):
        found = most_confident(pool, weights, calibrated(weights), taught)
        teacher, label, sure = (found[c].to_numpy() for c in ("view", "good", "sure"))
        trust = np.maximum(0, 2 * sigmoid(sure) - 1)
        for k, x in enumerate(views):
            got = (teacher != k) & (trust > 0)
            more = unpacked(found["xm"[k]])[got] if got.any() else np.empty((0, x.shape[1]))
            weights[k] = logistic(np.vstack([x[~held], more]), np.append(good[~held], label[got]),
                                  np.append(np.ones((~held).sum()), 0.3 * trust[got] * min(1, (~held).sum() / max(1, got.sum()))))
    return Model(vocabulary, *weights, tuple(calibrated(weights)), float(np.log(share / (1 - share))))


def score_quality(docs: DataFrame, model: Model | None, metadata: Sequence[str] = METADATA) -> DataFrame:
    """Add ``quality_score``, the probability that a document is good.

    Whole texts are read; a null text counts as empty, and null metadata is a
    value of its own.  Without a model every score is 1.  An input column of
    that name is replaced.
    """
    docs = without(docs, "quality_score")
    if model is None:
        return docs.withColumn("quality_score", F.lit(1.0))
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(docs_at[c]) for c in ("text", *metadata)]
            scores = [shared.value.score(t.as_py(), [v.as_py() for v in m]) for t, *m in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "quality_score"])

    docs_at = {c: k for k, c in enumerate(docs.columns)}
    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("quality_score", T.DoubleType())]))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = documents(spark, base_dir)
    model = fit(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_quality(docs, model).select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))
