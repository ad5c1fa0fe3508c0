"""Quality rules from tokeniser fertility.

A public vocabulary splits ordinary prose into few, long and varied pieces.
Encoded data, broken encodings and machine-made lists split into short pieces,
single bytes or ever the same pieces.  Three measures of each text show this:
characters a token, the share of tokens that are bare bytes, and the entropy of
its tokens.  What is usual is learned from all documents of a language and
length, and texts far outside are rejected.
"""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shoal.llm.common import documents, without
from shoal.llm.tokens import slices, spread
from shoal.session import ship_package, stage

SYMBOLS = b"#*$%&|<>"
#: Bytes that do not begin a character of a word: blanks, and the later bytes of characters.
NOT_CHARS = bytes([32, *range(9, 14), *range(0x80, 0xC0)])
#: Words that count as one repeated passage if they occur again.
WINDOW = 8
#: Text measured at a time, and words whose tokens are remembered.
SLICE_BYTES = 4 << 20
REMEMBERED_WORDS = 1 << 18

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
#: Spread between quartiles that each measure has at least, so that very even languages keep a usable band.
LEAST_SPREAD = {"chars_per_token": 0.2, "byte_share": 0.02, "token_entropy": 0.3}


@lru_cache(1 << 16)
def _script(char: str) -> str:
    return unicodedata.name(char, "").split(" ")[0] if char.isalpha() else ""


def script_of(text: str | None) -> str:
    """Script of most letters, such as ``LATIN``; empty without letters."""
    found = Counter()
    for char, n in Counter(text or "").items():
        found[_script(char)] += n
    found.pop("", None)
    return max(sorted(found), key=found.__getitem__, default="")


class Fertility:
    """Counts and measures of texts under a vocabulary; remembers the tokens of words."""

    def __init__(self, vocabulary: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(len(self.model))])
        self.forget()

    def forget(self) -> None:
        self.ids: defaultdict[bytes, int] = defaultdict()
        self.ids.default_factory = self.ids.__len__
        self.tokens, self.starts, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self) -> None:
        """Split the words that are new."""
        new = [w.decode("utf-8", "replace") for w in list(self.ids)[len(self.sizes):]]
        if new:
            found = self.model.encode(new, num_threads=1)
            sizes = np.array([len(t) for t in found])
            self.starts = np.append(self.starts, len(self.tokens) + np.cumsum(sizes) - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.tokens = np.append(self.tokens, np.fromiter((i for t in found for i in t), np.int64, sizes.sum()))

    def measure(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        if len(self.ids) > REMEMBERED_WORDS:
            self.forget()
        size, chars, symbols, copies = (np.zeros(len(texts), np.int64) for _ in range(4))
        parts = []
        for k, text in enumerate(texts):
            words = text.split()
            parts.append(np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words)))
            size[k], chars[k] = len(words), len(text.translate(None, NOT_CHARS))
            symbols[k] = len(text) - len(text.translate(None, SYMBOLS))
            lines = [line for line in text.split(b"\n") if line and not line.isspace()]
            copies[k] = len(lines) - len(set(lines))
        self.learn()
        words, doc = np.concatenate(parts), np.repeat(np.arange(len(texts)), size)
        tokens = self.tokens[spread(self.starts[words], self.sizes[words])]
        owner = np.repeat(doc, self.sizes[words])
        n = np.bincount(owner, minlength=len(texts))
        some = np.maximum(n, 1)
        # entropy of a text with n tokens: log2 n less the mean of log2 of each token's own count
        key = np.sort(owner * len(self.is_byte) + tokens)
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, int)
        count = np.diff(np.append(first, len(key)))
        own = np.bincount(key[first] // len(self.is_byte), count * np.log2(count), minlength=len(texts))
        return {
            "n_words": size, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": copies,
            "n_repeat_words": np.bincount(doc[repeated(words, doc)], minlength=len(texts)), "n_tokens": n,
            "chars_per_token": chars / some, "byte_share": np.bincount(owner, self.is_byte[tokens], minlength=len(texts)) / some,
            "token_entropy": np.maximum(0, np.log2(some) - own / some)}


def repeated(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of words that its text holds twice or more."""
    n = len(words) - WINDOW + 1
    covered = np.zeros(len(words), bool)
    if n < 1:
        return covered
    rank, width = words, 1
    while width < WINDOW:  # number windows twice as long by pairs of numbers; equal windows, equal numbers
        pair = rank[:len(rank) - width] * (int(rank.max()) + 1) + rank[width:]
        rank = np.unique(pair, return_inverse=True)[1]
        width *= 2
    inside = np.flatnonzero(doc[:n] == doc[WINDOW - 1:])
    key = doc[inside] * (int(rank.max()) + 1) + rank[inside]
    _, place, count = np.unique(key, return_inverse=True, return_counts=True)
    start = inside[count[place] > 1]
    edges = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + WINDOW, minlength=len(words) + 1)
    return np.cumsum(edges)[:-1] > 0


def measure_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add counts, token measures and ``band`` (language, else script) to each row.

    ``vocabulary`` is the path of a SentencePiece model with byte pieces; by
    default ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.
    Words lie between blanks and are split one by one.  Added are ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in 8-word windows that the text holds
    twice), ``n_tokens``, ``chars_per_token``, ``byte_share`` and
    ``token_entropy`` (bits).  A null text has no words.  Input columns of these
    names are replaced.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a fixed file, about half a megabyte
    docs = without(docs, *COUNTS, *MEASURES, "band")
    text_at, lang_at = docs.columns.index("text"), docs.columns.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fertility = Fertility(shared.value)
        for batch in batches:
            for start, end in slices(batch.column(text_at), SLICE_BYTES):
                part = batch.slice(start, end - start)
                texts, langs = part.column(text_at), part.column(lang_at).to_pylist()
                found = fertility.measure([t or b"" for t in texts.cast(pa.binary()).to_pylist()])
                band = [script_of(t.as_py()) if lang is None else str(lang) for t, lang in zip(texts, langs, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(found[c]) for c in (*COUNTS, *MEASURES)), pa.array(band, pa.string())],
                                                 names=[*docs_columns, *COUNTS, *MEASURES, "band"])

    docs_columns = docs.columns
    return docs.mapInArrow(run, T.StructType([
        *docs.schema, *(T.StructField(c, T.LongType()) for c in COUNTS), *(T.StructField(c, T.DoubleType()) for c in MEASURES),
        T.StructField("band", T.StringType())]))


def length_class() -> F.Column:
    """Texts of a class differ in length by less than a factor of two."""
    return F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int")


def rejection_bands(measured: DataFrame, min_documents: int = 50, reach: float = 4.0) -> DataFrame:
    """Lowest and highest usual value of each measure by ``band`` and length class.

    Values may lie ``reach`` times the distance between the quartiles outside
    them.  Quartiles are exact to the hundredth (byte shares to the thousandth)
    and count every document.  A row without length class covers the whole
    language, for texts of unusual length.  Classes and languages with fewer than
    ``min_documents`` have no band.
    """
    quartiles = [F.percentile(F.round(c, 3 if c == "byte_share" else 2), F.array(F.lit(0.25), F.lit(0.75))).alias(c) for c in MEASURES]
    found = (measured.filter("n_tokens > 0").withColumn("length_class", length_class())
             .rollup("band", "length_class").agg(F.count("*").alias("n"), *quartiles).filter("band is not null"))
    width = {c: reach * F.greatest(F.get(c, F.lit(1)) - F.get(c, F.lit(0)), F.lit(LEAST_SPREAD[c])) for c in MEASURES}
    return found.filter(F.col("n") >= min_documents).select(
        "band", "length_class", *((F.get(c, F.lit(0)) - width[c]).alias(f"{c}_low") for c in MEASURES),
        *((F.get(c, F.lit(1)) + width[c]).alias(f"{c}_high") for c in MEASURES))


def judge_documents(measured: DataFrame, bands: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    The base rule rejects texts under ``min_words`` words and those with more
    than ``max_repeat_percent`` percent of their words in repeated windows.
    Others are kept if all measures lie within the band of their language and
    length, or else of their language; without any band they are kept.
    """
    usual = F.lit(True)
    for c in MEASURES:
        low, high = (F.coalesce(f"{c}_{end}", f"any_{c}_{end}") for end in ("low", "high"))
        usual &= F.coalesce(F.col(c).between(low, high), F.lit(True))
    overall = bands.filter("length_class is null").drop("length_class")
    overall = overall.select("band", *(F.col(c).alias(f"any_{c}") for c in overall.columns[1:]))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    names = without(measured, "base_failed", "kept").columns
    return (measured.withColumn("length_class", length_class()).join(bands, ["band", "length_class"], "left").join(overall, "band", "left")
            .select(*names, failed.alias("base_failed"), (~failed & usual).alias("kept")))


def fertile_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, measures and verdict for every document."""
    measured = stage(measure_documents(documents(spark, base_dir).select("doc_id", "lang", "text")).drop("lang", "text"), "fertility")
    return judge_documents(measured, rejection_bands(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES)
