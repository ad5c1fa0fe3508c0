"""Benchmark decontamination by Wu-Manber multi-pattern search.

Every run of 13 consecutive words of a benchmark item is a search pattern.  A
shift table over hashed blocks of bytes tells how far the search may jump
without missing a pattern; where it may not jump, patterns with the same
closing block are looked up and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from shoal.llm.common import documents, without
from shoal.session import ship_package, stage

#: Bytes kept as word characters: digits, letters (A-Z lower-cased) and all of non-ASCII; others separate words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))
SPANS = T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]))
#: Text joined for one search; longer documents are searched alone.
SEARCH_BYTES = 4 << 20
#: Each lane of the vectorised search starts at a multiple of this.
LANE_BYTES = 2048


def word_text(text: bytes) -> tuple[bytes, int]:
    """Words with one space before, between and after them, and their number."""
    words = text.translate(WORD_BYTES).split()
    return (b" " + b" ".join(words) + b" ", len(words)) if words else (b"", 0)


def blocks_of(data: np.ndarray, size: int) -> np.ndarray:
    """Overlapping blocks of ``size`` bytes, one from each position, as numbers."""
    return np.ndarray((max(0, len(data) - size + 1),), f"<u{size}", data, 0, (1,))


class Patterns:
    """Shift table and suffix buckets of patterns of similar length.

    ``text`` holds the items' words; a pattern is a (start, length) in it.
    """

    def __init__(self, text: bytes, start: np.ndarray, length: np.ndarray, item: np.ndarray):
        self.shortest = m = int(length.min())
        self.block = b = 8 if m >= 16 else 4 if m >= 8 else 2
        values = blocks_of(np.frombuffer(text, np.uint8), b)
        order = np.argsort(values[start + m - b], kind="stable")
        self.start, self.length, self.item = start[order], length[order], item[order]
        self.first, self.last = values[self.start], values[self.start + m - b]
        self.bits = int(np.clip(np.ceil(np.log2(16 * min(len(text), len(start) * m))), 12, 26))
        self.shift = np.full(1 << self.bits, min(m - b + 1, 255), np.uint8)  # a shorter jump misses nothing
        for j in range(m - b + 1):  # later blocks allow shorter jumps and overwrite
            self.shift[self.slot(values[start + j])] = min(m - b - j, 255)

    def slot(self, values: np.ndarray) -> np.ndarray:
        return (values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def search(self, data: bytes, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``data`` and numbers of the patterns that occur there."""
        m, b = self.shortest, self.block
        values = blocks_of(np.frombuffer(data, np.uint8), b)
        end = len(data) - m + 1
        none = np.empty(0, np.int64)
        if end <= 0:
            return none, none
        at = np.arange(0, end, LANE_BYTES)
        stop = np.minimum(at + LANE_BYTES, end)
        found = [none]
        while len(at):
            jump = self.shift[self.slot(values[at + m - b])]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        at = np.concatenate(found)
        low, high = (np.searchsorted(self.last, values[at + m - b], side) for side in ("left", "right"))
        n = high - low
        at, low = np.repeat(at, n), np.repeat(low - np.cumsum(n) + n, n)
        pattern = low + np.arange(len(at))
        alike = values[at] == self.first[pattern]
        at, pattern = at[alike], pattern[alike]
        same = [data[p:p + n] == text[s:s + n] for p, s, n in zip(
            at.tolist(), self.start[pattern].tolist(), self.length[pattern].tolist(), strict=True)]
        same = np.array(same, bool)
        return at[same], pattern[same]


def patterns(items: list[tuple[str, str]], window: int) -> tuple[list[str], bytes, list[Patterns]]:
    """Search tables of ``(item_id, text)``, one for each range of pattern lengths."""
    parts, start, length, item, at = [], [], [], [], 0
    for k, (_, text) in enumerate(items):
        part, n = word_text((text or "").encode())
        if n:
            gaps = np.flatnonzero(np.frombuffer(part, np.uint8) == 32)
            w = min(window, n)
            start.append(at + gaps[:n - w + 1])
            length.append(gaps[w:] - gaps[:n - w + 1] + 1)
            item.append(np.full(n - w + 1, k))
            parts.append(part)
            at += len(part)
    text, ids = b"".join(parts), [i for i, _ in items]
    if not parts:
        return ids, text, []
    start, length, item = map(np.concatenate, (start, length, item))
    ranges = np.digitize(length, (8, 16, 32, 48))
    return ids, text, [Patterns(text, start[ranges == r], length[ranges == r], item[ranges == r]) for r in np.unique(ranges)]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def searcher(tables, text_column: int):
    """Arrow function that adds the words hit by one block of benchmark items."""
    def search(texts: list[bytes], starts: list[int], found: dict[int, tuple[set, list]], first: int) -> None:
        ids, pattern_text, groups = tables.value
        data = b"\n".join(texts)
        for group in groups:
            at, pattern = group.search(data, pattern_text)
            doc = np.searchsorted(starts, at, "right") - 1
            for d, p, n, i in zip(doc.tolist(), at.tolist(), group.length[pattern].tolist(), group.item[pattern].tolist(), strict=True):
                items, spans = found.setdefault(first + d, (set(), []))
                items.add(ids[i])
                spans.append((p - starts[d], p - starts[d] + n - 1))  # without the closing space

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, n_words, found, texts, starts, size = batch.column(text_column), [], {}, [], [], 0
            hits: list[list[dict]] = []
            items: list[list[str]] = []
            kept: dict[int, bytes] = {}
            for k, value in enumerate(docs.cast(pa.binary())):
                part, n = word_text(value.as_py() or b"")
                n_words.append(n)
                starts.append(size)
                texts.append(part)
                size += len(part) + 1
                if size >= SEARCH_BYTES or k == len(docs) - 1:
                    first = k + 1 - len(texts)
                    search(texts, starts, found, first)
                    kept.update((d, texts[d - first]) for d in found if d >= first)
                    texts, starts, size = [], [], 0
            for k in range(len(docs)):
                ids, spans = found.get(k, ((), ()))
                hits.append([{"a": kept[k].count(b" ", 0, a), "b": kept[k].count(b" ", 0, b)} for a, b in merged(spans)])
                items.append(sorted(ids))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(n_words, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(hits, to_arrow_type(SPANS))],
                names=[*batch.schema.names, "n_words", "_items", "_hits"])
    return run


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, min_share: float = 0.05,
                       block_bytes: int = 8 << 20) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` to each document.

    Words are runs of digits, letters and non-ASCII characters, A-Z
    lower-cased.  A document word is hit if it lies in an occurrence of
    ``window`` consecutive words of an item, or of all words of a shorter
    item.  A document is contaminated if at least ``min_share`` of its words
    are hit.  Null and empty texts have no words and are clean; items without
    words match nothing; a null item id reads as an empty string.  Input
    columns named like a result are replaced.

    Search tables go to the executors in blocks of about ``block_bytes`` of
    benchmark text, one at a time.  A larger benchmark takes one pass over the
    documents for each block; what the passes find is written down and joined
    to the documents in the last one, by a digest of the text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = without(docs, "n_words", "n_hit", "item_ids", "contaminated")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").dropDuplicates()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // block_bytes))

    def search(rows: DataFrame, k: int) -> tuple[DataFrame, Broadcast]:
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        tables = spark.sparkContext.broadcast(patterns([(r[0], r[1]) for r in block], window))
        schema = T.StructType([*rows.schema, T.StructField("n_words", T.LongType()),
                               T.StructField("_items", T.ArrayType(T.StringType())), T.StructField("_hits", SPANS)])
        return rows.mapInArrow(searcher(tables, rows.columns.index("text")), schema), tables

    passes = []
    for k in range(1, n):
        found, tables = search(docs.select("text"), k)
        found = found.filter(F.size("_hits") > 0).select(F.sha2("text", 256).alias("_text"), "_items", "_hits")
        passes.append(stage(found.dropDuplicates(["_text"]), "benchmark-hits"))
        tables.destroy()
    out, _ = search(docs, 0)
    if passes:
        more = reduce(DataFrame.union, passes).groupBy("_text").agg(  # at most one row from each pass
            F.flatten(F.collect_list("_items")).alias("_more_items"), F.flatten(F.collect_list("_hits")).alias("_more_hits"))
        out = out.withColumn("_text", F.sha2("text", 256)).join(more, "_text", "left").withColumns({
            c: F.concat(c, F.coalesce(f"_more{c}", F.array())) for c in ("_items", "_hits")}).drop("_text", "_more_items", "_more_hits")
    return (
        out.withColumn("n_hit", hit_words(F.col("_hits")))
        .withColumn("item_ids", F.array_sort(F.array_distinct("_items")))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(min_share)))
        .drop("_items", "_hits")
    )


def hit_words(spans: Column) -> Column:
    """Words in the union of ``spans`` of word positions."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(F.array_sort(spans), start, lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(x["a"], s["end"]))).alias("n"),
        F.greatest(s["end"], x["b"]).alias("end")), lambda s: s["n"])


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark overlap of every document."""
    marked = mark_contamination(documents(spark, base_dir).select("doc_id", "text"),
                                spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
