"""Language-model scores from a weighted backoff automaton.

States are contexts of words.  An arc reads a word that followed the context
in training, with its smoothed probability; any other word takes the failure
arc, which costs a weight and leads to the next shorter context.  A text is
read once from left to right, and the log-probabilities on its way add up.

The automaton grows with the corpus and is never in one place.  Documents are
dealt into blocks; each block asks for the counts of the n-grams it holds,
tasks that own ranges of hashed n-grams add up what all blocks counted, and
each block gets the part of the automaton that its own texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoal.llm.common import documents
from shoal.llm.packing import cuts, pack, pack_values, unpack, unpack_values
from shoal.session import ship_package

#: The six blanks are 0, other bytes one more than themselves, A-Z as a-z.
LETTERS = np.array([0 if c == 32 or 9 <= c <= 13 else c + 33 if 65 <= c <= 90 else c + 1 for c in range(256)], np.uint64)
BASE, MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)
END = np.uint64(0x1D8E4E27C47D124F)
#: Text hashed at a time.
SLICE_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def word_hashes(data: bytes) -> np.ndarray:
    """64-bit hashes of the words of some text, in order."""
    out = []
    while data:
        cut = len(data)
        if cut > SLICE_BYTES:  # end a slice at a blank
            found = [p for p in (data.find(b, SLICE_BYTES) for b in (b" ", b"\n")) if p >= 0]
            cut = min(found, default=cut - 1) + 1
        codes = LETTERS[np.frombuffer(data[:cut], np.uint8)]
        inside = np.append(codes != 0, False)
        start = np.flatnonzero(inside[:-1] & ~np.append(False, inside[:-2]))
        if len(start):
            length = np.diff(np.append(start, len(codes)))
            powers = np.cumprod(np.full(int(length.max()), BASE, np.uint64), dtype=np.uint64)
            place = np.arange(start[0], len(codes)) - np.repeat(start, length)
            out.append(mixed(np.add.reduceat(codes[start[0]:] * powers[place], start - start[0])))
        data = data[cut:]
    return np.concatenate(out) if out else np.empty(0, np.uint64)


class Block:
    """Tokens of some texts and the keys of their n-grams, shortest first.

    ``keys[n][i]`` is the n-gram of ``n + 1`` tokens that ends at token ``i``;
    ``real[n][i]`` is false where it would reach into the text before.
    """

    def __init__(self, texts: pa.Array, order: int):
        parts = [np.append(word_hashes(t.as_py() or b""), END) for t in texts.cast(pa.binary())]
        self.size = np.array([len(p) for p in parts], np.int64)
        self.doc = np.repeat(np.arange(len(parts)), self.size)
        place = np.arange(len(self.doc)) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        tokens = np.concatenate(parts) if parts else np.empty(0, np.uint64)
        self.keys, self.real = [tokens], [np.ones(len(tokens), bool)]
        for n in range(1, order):
            longer = np.append(np.uint64(0), self.keys[-1][:-1])
            self.keys.append(mixed(longer * np.uint64(BASE) + tokens + np.uint64(n)))
            self.real.append(place >= n)

    def counts(self, held_out: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All keys once, their counts in texts that train, and each n-gram's place among the keys."""
        real = np.concatenate(self.real)
        keys, place = np.unique(np.concatenate(self.keys)[real], return_inverse=True)
        trains = np.tile(~held_out[self.doc], len(self.keys))[real]
        at = np.zeros(len(real), np.int64)
        at[real] = place
        return keys, np.bincount(place[trains], minlength=len(keys)), at.reshape(len(self.keys), -1)


def requests(block: int, texts: pa.Array, held_out: pa.Array, order: int, parts: int) -> pa.Table:
    """A block's n-grams and own counts, packed for the tasks that add them up."""
    keys, counts, _ = Block(texts, order).counts(held_out.to_numpy(zero_copy_only=False))
    cut = cuts(keys, parts)
    full = np.flatnonzero(np.diff(cut))
    return pa.table({"part": pa.array(full, pa.int64()), "block": pa.array(np.full(len(full), block), pa.int64()),
                     "grams": pa.array([pack(keys[cut[p]:cut[p + 1]], counts[cut[p]:cut[p + 1]]) for p in full], pa.binary())})


REQUEST = "part long, block long, grams binary"


def summed(table: pa.Table) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Each block's request, the counts of all blocks together, and each key's place among them."""
    asked = [unpack(g.as_py(), 2) for g in table["grams"]]
    _, place = np.unique(np.concatenate([k for k, _ in asked]), return_inverse=True)
    total = np.bincount(place, np.concatenate([c for _, c in asked]).astype(float)).astype(np.int64)
    return asked, total, place


def answers(table: pa.Table) -> pa.Table:
    """What other blocks add to the counts of each request, in its order."""
    asked, total, place = summed(table)
    at, cells = 0, []
    for keys, own in asked:
        cells.append(pack_values(total[place[at:at + len(keys)]] - own.astype(np.int64)))
        at += len(keys)
    return pa.table({"part": table["part"], "block": table["block"], "grams": pa.array(cells, pa.binary())})


def vocabulary(table: pa.Table) -> pa.Table:
    total = summed(table)[1]
    return pa.table({"tokens": [int(total.sum())], "words": [int((total > 0).sum())]})


def score_documents(docs: DataFrame, order: int = 2, prior: float = 100.0, block_bytes: int = 8 << 20) -> DataFrame:
    """Log10 probability of each text under a model of all rows not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one unigrams) and
    ``score``.  Tokens are words between blanks, A-Z lower-cased, and one end
    for each text; a null text has only the end.  Rows are scored one by one,
    also where ids repeat or are null.

    A word's probability after a context is its count there plus ``prior``
    times its probability after the next shorter context, over the context's
    count plus ``prior``.  So a failure arc weighs prior / (count + prior),
    and the probabilities after each context add up to one.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "held_out", "text")
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    n = max(1, -(-size // block_bytes))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from requests(0, batch.column(1), batch.column(0), 1, n).to_batches()

    seen = (docs.select("held_out", "text").mapInArrow(words, REQUEST).groupBy("part")
            .applyInArrow(vocabulary, "tokens long, words long").agg(F.sum("tokens"), F.sum("words")).first())
    tokens, kinds = (x or 0 for x in seen)

    def ask(table: pa.Table) -> pa.Table:
        return requests(table["block"][0].as_py(), table["text"].combine_chunks(), table["held_out"].combine_chunks(), order, n)

    def walk(texts: pa.Table, counted: pa.Table) -> pa.Table:
        """Read all texts of a block; a state is known by the n-gram that led to it."""
        held_out = texts["held_out"].combine_chunks().to_numpy(zero_copy_only=False)
        block = Block(texts["text"].combine_chunks(), order)
        keys, counts, at = block.counts(held_out)
        cut = cuts(keys, n)
        for part, cell in zip(counted["part"].to_pylist(), counted["grams"], strict=True):
            counts[cut[part]:cut[part + 1]] += unpack_values(cell.as_py())[0].astype(np.int64)
        known = counts[at[0]]
        base = p = (known + 1) / (tokens + kinds + 1)
        for k in range(1, order):
            state = np.append(0, counts[at[k - 1]][:-1])  # count of the context before each token
            arc = (counts[at[k]] + prior * p) / (state + prior)
            p = np.where(block.real[k], arc, p)

        def per_text(x: np.ndarray) -> np.ndarray:
            return np.bincount(block.doc, x, minlength=len(texts))

        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": block.size,
            "n_known": per_text(known > 0).astype(np.int64), "train_tokens": np.full(len(texts), tokens),
            "base_score": per_text(np.log10(base)), "score": per_text(np.log10(p))})

    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n))).repartition("block")
    counted = dealt.groupBy("block").applyInArrow(ask, REQUEST).groupBy("part").applyInArrow(answers, REQUEST)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        walk, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by id, never trains the model."""
    return score_documents(documents(spark, base_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2))
