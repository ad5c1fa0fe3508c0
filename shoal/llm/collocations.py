"""Phrases whose words occur together more often than apart.

N-grams are counted in counting quotient filters.  Each chunk of text makes a
filter of its own, filters are merged range by range, and only frequent n-grams
come out.  Words get numbers first, then frequent pairs of words do; phrases of
three and four words are pairs of frequent pairs, so every n-gram packs into one
64-bit key, and words or pairs that are too rare never reach the next count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoal.llm import quotient_filter as qf
from shoal.llm.common import documents
from shoal.session import ship_package, stage

#: A-Z lower-cased, and every mark that ends a piece as a full stop.
PIECES = bytes(46 if c in b".,;:!?" or 10 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Text of one language that shares a dictionary and a filter.
CHUNK_BYTES = 8 << 20
#: N-grams, at most, that one task merges.
RANGE_KEYS = 1 << 22

CHUNK = "lang string, tokens binary, words array<binary>, counts array<long>"
FILTER = "chunk long, part long, cell binary"
MERGED = "chunk long, cell binary, id long, head long, tail long, n long"


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of a dictionary that each chunk has for itself; 0 ends a piece."""
    chunks: dict[str, tuple[defaultdict, list, list]] = {}

    def closed(lang: str) -> pa.RecordBatch:
        ids, parts, _ = chunks.pop(lang)
        tokens = np.concatenate(parts)
        return pa.RecordBatch.from_arrays([
            pa.array([lang]), pa.array([tokens.tobytes()], pa.binary()), pa.array([list(ids)[1:]], pa.list_(pa.binary())),
            pa.array([np.bincount(tokens, minlength=len(ids))[1:]], pa.list_(pa.int64()))], names=["lang", "tokens", "words", "counts"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if lang not in chunks:
                chunks[lang] = defaultdict(count(1).__next__, {b".": 0}), [], [0]
            ids, parts, size = chunks[lang]
            data = text.as_py()
            words = data.translate(PIECES).replace(b".", b" . ").split()
            words.append(b".")
            parts.append(np.fromiter(map(ids.__getitem__, words), np.uint32, len(words)))
            size[0] += len(data)
            if size[0] >= CHUNK_BYTES:
                yield closed(lang)
    for lang in list(chunks):
        yield closed(lang)


def _pairs(ids: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where two frequent words follow each other in a piece, and their permuted keys."""
    at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    return at, qf.permute(ids[at] << np.uint64(bits) | ids[at + 1], 2 * bits)


def _filters(chunk: int, keys: np.ndarray, bits: int, range_bits: int) -> pa.RecordBatch:
    """The filter of some permuted keys, cut into ranges of quotients."""
    keys, counts = qf.counted(keys)
    rest = bits - range_bits
    cuts = np.searchsorted(keys, np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(rest)) if range_bits else np.zeros(1, int)
    cuts = np.append(cuts, len(keys))
    full, low = np.flatnonzero(np.diff(cuts)), np.uint64((1 << rest) - 1)
    cells = [qf.pack(keys[cuts[p]:cuts[p + 1]] & low, counts[cuts[p]:cuts[p + 1]], rest) for p in full]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(full), chunk), pa.int64()), pa.array(full, pa.int64()),
                                       pa.array(cells, pa.binary())], names=["chunk", "part", "cell"])


def _merged(cells: DataFrame, bits: int, range_bits: int, split: int, min_count: int, reply: bool) -> DataFrame:
    """Add up the filters of all chunks; n-grams found ``min_count`` times come out as numbered rows.

    ``split`` is the number of low bits that hold the tail of a key.  With
    ``reply`` each chunk also gets the keys and numbers of its own frequent n-grams.
    """
    rest = bits - range_bits

    def merge(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        filters = [qf.unpack(c.as_py(), rest) for c in table["cell"]]
        keys, counts = qf.counted(np.concatenate([k for k, _ in filters]), np.concatenate([n for _, n in filters]))
        keys, counts = keys[counts >= min_count], counts[counts >= min_count]
        ids = (np.arange(len(keys)) << range_bits) + part + 1
        top = np.uint64(part << rest if range_bits else 0)
        plain = qf.restore(keys | top, bits)
        out = [{"id": ids, "head": (plain >> np.uint64(split)).astype(np.int64),
                "tail": (plain & np.uint64((1 << split) - 1)).astype(np.int64), "n": counts}]
        if reply and len(keys):
            for chunk, (own, _) in zip(table["chunk"].to_pylist(), filters, strict=True):
                found = np.isin(keys, own, assume_unique=True)
                if found.any():
                    out.append({"chunk": [chunk], "cell": [np.concatenate([keys[found] | top, ids[found].astype(np.uint64)]).tobytes()]})
        kinds = {"chunk": pa.int64(), "cell": pa.binary(), "id": pa.int64(), "head": pa.int64(), "tail": pa.int64(), "n": pa.int64()}
        return pa.concat_tables(pa.table({c: pa.array(x[c], t) if c in x else pa.nulls(len(next(iter(x.values()))), t)
                                          for c, t in kinds.items()}) for x in out)

    return stage(cells.groupBy("part").applyInArrow(merge, MERGED), "phrase-counts")


def _frequent_phrases(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to four words with their counts (lang, words, n), and the words of each language."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    chunks = stage(texts.mapInArrow(_encoded, CHUNK).withColumn("chunk", F.monotonically_increasing_id()), "phrase-chunks")

    found = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("pos", "w")).select(
        "chunk", "lang", "pos", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    # a word's number is its place within one of many groups of words, so no task numbers them all
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_group = Window.partitionBy("_group").orderBy("lang", "word")
    words = stage(
        found.groupBy("lang", "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
        .withColumn("_group", F.pmod(F.xxhash64("lang", "word"), F.lit(groups)))
        .withColumn("id", (F.row_number().over(by_group).cast("long") - 1) * groups + F.col("_group") + 1).drop("_group"), "phrase-words")
    sizes = stage(chunks.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
                  .groupBy("lang").agg(F.sum("n").alias("n")), "phrase-sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    range_bits = max(0, (total // RANGE_KEYS).bit_length())
    bits = max(range_bits, (words.agg(F.max("id")).first()[0] or 0).bit_length(), 1)

    numbers = found.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("chunk").agg(
        F.collect_list(F.struct("pos", "id")).alias("known"))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tokens = np.frombuffer(batch.column(1)[row].as_py(), np.uint32)
                known = batch.column(2)[row].values
                ids = np.zeros(int(tokens.max()) + 1, np.uint32)
                ids[known.field(0).to_numpy() + 1] = known.field(1).to_numpy()
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:row + 1], pa.array([ids[tokens].tobytes()], pa.binary())],
                                                 names=["chunk", "ids"])

    sequences = stage(chunks.select("chunk", "tokens").join(numbers, "chunk").mapInArrow(numbered, "chunk long, ids binary"), "phrase-ids")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.uint32).astype(np.uint64)
                yield _filters(row["chunk"], _pairs(ids, bits)[1], 2 * bits, range_bits)

    merged = _merged(sequences.mapInArrow(pairs, FILTER), 2 * bits, range_bits, bits, min_count, reply=True)
    two = merged.filter("id is not null").select("id", "head", "tail", "n")
    pair_bits = max(range_bits, (two.agg(F.max("id")).first()[0] or 0).bit_length(), 1)
    if bits > 32 or pair_bits > 31:
        raise ValueError("too many frequent words or pairs for 64-bit keys; raise min_count")

    def longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Three words are two pairs that share a word, four words two pairs side by side with a pair between."""
        width = np.uint64(pair_bits)
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.uint32).astype(np.uint64)
                known = np.concatenate([np.frombuffer(c, np.uint64).reshape(2, -1) for c in row["cells"]], axis=1)
                known = known[:, np.argsort(known[0])]
                at, keys = _pairs(ids, bits)
                place = np.minimum(np.searchsorted(known[0], keys), known.shape[1] - 1)
                pair = np.zeros(len(ids) + 2, np.uint64)
                pair[at] = np.where(known[0][place] == keys, known[1][place], 0)
                a, b, c = pair[:-2], pair[1:-1], pair[2:]
                three, four = (a > 0) & (b > 0), (a > 0) & (b > 0) & (c > 0)
                grams = np.concatenate([(a[three] << width | b[three]) << np.uint64(1), (a[four] << width | c[four]) << np.uint64(1) | np.uint64(1)])
                yield _filters(row["chunk"], qf.permute(grams, 2 * pair_bits + 1), 2 * pair_bits + 1, range_bits)

    replies = merged.filter("chunk is not null").groupBy("chunk").agg(F.collect_list("cell").alias("cells"))
    more = _merged(sequences.join(replies, "chunk").mapInArrow(longer, FILTER), 2 * pair_bits + 1, range_bits, pair_bits + 1, min_count, reply=False)

    one = words.select("lang", "id", F.array(F.col("word").cast("string")).alias("words"), "n")
    head = one.select("lang", F.col("id").alias("head"), F.col("words").alias("_head"))
    tail = one.select(F.col("id").alias("tail"), F.col("words").alias("_tail"))
    two = stage(two.join(head, "head").join(tail, "tail").select("lang", "id", F.concat("_head", "_tail").alias("words"), "n"), "phrase-pairs")
    head = two.select("lang", F.col("id").alias("head"), F.col("words").alias("_head"))
    tail = two.select(F.col("id").alias("tail"), F.col("words").alias("_tail"))
    side_by_side = F.col("tail").bitwiseAND(1) == 1
    more = (more.select("head", F.shiftright("tail", 1).alias("tail"), side_by_side.alias("_four"), "n")
            .join(head, "head").join(tail, "tail")
            .select("lang", F.concat("_head", F.when(F.col("_four"), F.col("_tail")).otherwise(F.slice("_tail", 2, 1))).alias("words"), "n"))
    return stage(one.drop("id").unionByName(two.drop("id")).unionByName(more), "phrases"), sizes


def mine_phrases(docs: DataFrame, min_count: int = 30, covered_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, best first.

    Texts fall into pieces at ``.,;:!?`` and line ends, and pieces into words at
    spaces and tabs; A-Z are lower-cased.  A phrase found ``a`` times, at least
    ``min_count``, is cut in two parts found ``l`` and ``r`` times, where
    2,000,000 a / (l + r), rounded down, is lowest (then where the first part is
    shortest); that is its ``score``.  Phrases inside a longer one that occurs at
    least ``covered_percent`` percent as often are left out.  Equal scores rank by
    ``a``, then by the phrase's bytes.  ``n`` is the number of words in the language.

    Null languages count as ``und``, null texts as empty, repeated rows each on
    their own.  Without frequent phrases the result is empty.
    """
    phrases, sizes = _frequent_phrases(docs, min_count)
    exact = "decimal(38,0)"  # products may pass 64 bits
    parts = phrases.select("lang", F.array_join("words", " ").alias("phrase"), "n")
    candidates = phrases.filter(F.size("words") > 1)
    words, n_words = F.col("words"), F.size("words")
    cuts = candidates.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), n_words - 1)).alias("k")).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "k",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, n_words), " ").alias("rest"))
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .withColumn("score", F.expr(f"(2000000 * cast(a as {exact})) div (cast(l as {exact}) + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inside = (
        candidates.filter(n_words > 2)
        .select("lang", "words", "n", F.explode(F.sequence(F.lit(2), n_words - 1)).alias("size"))
        .select("lang", "words", "n", "size", F.explode(F.sequence(F.lit(1), n_words - F.col("size") + 1)).alias("start"))
        .groupBy("lang", F.array_join(F.slice(words, F.col("start"), F.col("size")), " ").alias("phrase")).agg(F.max("n").alias("longer")))
    left = scored.join(inside, ["lang", "phrase"], "left").filter(
        f"longer is null or 100 * cast(longer as {exact}) < {covered_percent} * cast(a as {exact})")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the best of each of many groups first, so that no task sorts a whole language
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        left.withColumn("_group", F.pmod(F.xxhash64("phrase"), F.lit(groups)))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_group").orderBy(*best))).filter(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= top)
        .join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return mine_phrases(documents(spark, base_dir))
