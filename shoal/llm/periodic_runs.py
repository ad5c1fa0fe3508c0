"""Stretches of text that repeat a group of words over and over.

Block convolution finds them.  At each scale B (8, 16, 32, ... words) the text is
cut into blocks of B words.  The sum of squared differences between a block and
the text behind it is zero just where the block occurs again; a number-theoretic
transform gives these sums for all distances of the scale at once, in exact
integers.  A block that occurs again q words later is the seed of a run of period
q, which is extended word by word.  A run at least three periods long always
holds such a block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from shoal.llm.common import without
from shoal.llm.tokens import slices
from shoal.session import ship_package

#: A prime with 2**27 dividing PRIME - 1, and a generator of its multiplicative group.
PRIME, GENERATOR = 2013265921, 31
P = np.uint64(PRIME)
#: Smallest scale; runs of fewer words are never looked for.
SMALLEST_BLOCK, SHORTEST_RUN = 8, 24
#: Text searched at a time, and numbers transformed at a time.
SLICE_BYTES, TRANSFORM_SIZE = 1 << 20, 1 << 20

RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; the length is a power of two.

    The forward transform leaves its result in bit-reversed order and the
    inverse expects that order, so neither has to sort.
    """
    rows, n = x.shape
    root = pow(GENERATOR, (PRIME - 1) // n, PRIME)
    half = 1 if inverse else n // 2
    while 0 < half < n:
        step = pow(root, n // (2 * half), PRIME)
        turns = np.array(powers(pow(step, -1, PRIME) if inverse else step, half), np.uint64)
        pairs = x.reshape(rows, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        if inverse:
            b = b * turns % P
            low, high = a + b, a + (P - b)
        else:
            low, high = a + b, (a + (P - b)) % P * turns
        x = np.stack([low % P, high % P], axis=2).reshape(rows, n)
        half = half * 2 if inverse else half // 2
    return x * np.uint64(pow(n, -1, PRIME)) % P if inverse else x


def powers(base: int, n: int) -> list[int]:
    out = [1] * n
    for k in range(1, n):
        out[k] = out[k - 1] * base % PRIME
    return out


def recurrences(words: np.ndarray, blocks: np.ndarray, size: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """(block, distance) wherever a block of ``size`` words occurs again ``nearest`` to ``nearest + size - 1`` words later.

    ``words`` are below 2**31.  Sums are exact modulo the prime, so no
    occurrence is missed; extension compares the words themselves.
    """
    padded = np.append(words.astype(np.uint64), np.zeros(3 * size, np.uint64))
    padded[len(words):] = P - np.uint64(1)  # no word
    found = []
    per_pass = max(1, TRANSFORM_SIZE // (2 * size))
    for k in range(0, len(blocks), per_pass):
        start = blocks[k:k + per_pass, None]
        block = np.zeros((len(start), 2 * size), np.uint64)
        block[:, 0] = padded[start[:, 0]]
        block[:, :0:-1][:, :size - 1] = padded[start + np.arange(1, size)]  # reversed, so that the product correlates
        window = padded[start + nearest + np.arange(2 * size)]
        product = transform(transform(block) * transform(window) % P, inverse=True)[:, :size]
        squares = np.cumsum(np.append(np.zeros((len(start), 1), np.uint64), window * window % P, axis=1), axis=1)
        own = (block * block % P).sum(axis=1, keepdims=True)
        behind = squares[:, size:2 * size] - squares[:, :size]
        row, distance = np.nonzero((own + behind) % P == 2 * product % P)
        found.append((start[row, 0], distance + nearest))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, int), np.empty(0, int))


def reach(same, limit: int) -> int:
    """How many steps, up to ``limit``, keep two places equal; looks twice as far each time."""
    done, width = 0, 32
    while done < limit:
        differs = np.flatnonzero(~same(done, min(limit, done + width)))
        if len(differs):
            return done + int(differs[0])
        done, width = min(limit, done + width), 2 * width
    return limit


def find_runs(words: np.ndarray, longest: int, min_length: int = SHORTEST_RUN, min_periods: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a sequence of numbers, in order.

    A run has its smallest period, at least ``min_periods`` (3 or more) of them
    and ``min_length`` (24 or more) words, and cannot be made longer either way.
    ``longest`` bounds its length.
    """
    n = len(words)
    # the last place whose next equal word is near enough decides which blocks can occur again at all
    order = np.argsort(words, kind="stable")
    gap = np.full(n, n)
    follows = words[order[1:]] == words[order[:-1]]
    gap[order[:-1][follows]] = np.diff(order)[follows]
    runs: dict[tuple[int, int], int] = {}
    end_of, period_of = np.zeros(n, np.int64), np.ones(n, np.int64)  # a run found at each place
    size = SMALLEST_BLOCK
    while min_periods * size <= max(longest, min_periods * SMALLEST_BLOCK) and n >= size:
        starts = np.arange(0, n - size + 1, size)
        far = np.append(0, np.cumsum(gap >= 2 * size))
        starts = starts[far[starts + size] == far[starts]]
        for nearest in (0, size) if size == SMALLEST_BLOCK else (size,):
            block, distance = recurrences(words, starts, size, nearest)
            keep = distance > 0
            block, distance = block[keep], distance[keep]

            def fresh(block, distance, size=size):  # a multiple of the period of a run around it says nothing new
                return (block + size + distance > end_of[block]) | (distance % period_of[block] != 0)

            keep = fresh(block, distance)
            block, distance = block[keep], distance[keep]
            order = np.argsort(distance, kind="stable")
            block, distance = block[order], distance[order]
            cuts = np.flatnonzero(np.diff(distance)) + 1
            for seeds in np.split(block, cuts) if len(block) else ():
                q = int(distance[0])
                distance = distance[len(seeds):]
                seeds = seeds[fresh(seeds, q)]
                while len(seeds):
                    b = int(seeds[0])
                    right = b + reach(lambda i, j: words[b + i:b + j] == words[b + q + i:b + q + j], n - q - b)
                    left = b - reach(lambda i, j: (words[b - j:b - i] == words[b + q - j:b + q - i])[::-1], b)
                    seeds = seeds[np.searchsorted(seeds, max(right, b + 1)):]
                    stretch = (left, right + q)
                    length = right + q - left
                    if length >= max(min_length, min_periods * q) and runs.get(stretch, q) >= q:
                        runs[stretch] = q
                        inside = slice(left, right + q)
                        longer = end_of[inside] < right + q
                        period_of[inside][longer], end_of[inside][longer] = q, right + q
        size *= 2
    return sorted((a, b - a, q) for (a, b), q in runs.items())


def mark_periodic_runs(docs: DataFrame, min_length: int = SHORTEST_RUN, min_periods: int = 3) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to each row.

    Words lie between blanks and are numbered from 0.  A run is a stretch of
    words whose smallest period is ``period`` (words so far apart are equal), of
    at least ``min_length`` words and ``min_periods`` periods, that neither
    neighbouring word continues.  ``runs`` lists all of them by start, then
    period; ``collapsed`` is the text with only the first period of each run,
    its words joined by one space.  ``min_length`` is 24 or more and
    ``min_periods`` 3 or more.

    A null or blank text has no runs and an empty ``collapsed``.  Input columns
    of these names are replaced.
    """
    if min_length < SHORTEST_RUN or min_periods < 3:
        raise ValueError("runs have at least 24 words and 3 periods")
    ship_package(docs.sparkSession)
    docs = without(docs, "runs", "collapsed")
    names, text_at = docs.columns, docs.columns.index("text")

    def marked(texts: list[bytes]) -> tuple[list, list]:
        """Texts are searched in one sequence; a number of its own ends each."""
        ids: defaultdict[bytes, int] = defaultdict()
        ids.default_factory = ids.__len__
        split = [t.split() for t in texts]
        parts = []
        for k, words in enumerate(split):
            parts += [np.fromiter(map(ids.__getitem__, words), np.int64, len(words)), np.array([-1 - k])]
        sequence = np.concatenate(parts)
        sequence = np.where(sequence < 0, len(ids) - 1 - sequence, sequence)
        ends = np.cumsum([len(words) + 1 for words in split])
        runs, kept = [[] for _ in texts], [None] * len(texts)
        for start, length, period in find_runs(sequence, max(map(len, split)), min_length, min_periods):
            k = int(np.searchsorted(ends, start, "right"))
            runs[k].append({"start": start - int(ends[k]) + len(split[k]) + 1, "length": length, "period": period})
        for k, words in enumerate(split):
            if runs[k]:
                edges = np.zeros(len(words) + 1, np.int64)
                for r in runs[k]:
                    edges[r["start"] + r["period"]] += 1
                    edges[r["start"] + r["length"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            kept[k] = b" ".join(words).decode("utf-8", "replace")
        return runs, kept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(text_at), SLICE_BYTES):
                part = batch.slice(start, end - start)
                runs, kept = marked([t or b"" for t in part.column(text_at).cast(pa.binary()).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(runs, RUNS_ARROW), pa.array(kept, pa.string())],
                                                 names=[*names, "runs", "collapsed"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]))


RUNS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def summarise_runs(marked: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of the runs and the collapsed text.

    Equal numbers of periods go to the smallest start, then the smallest period.
    """
    def stronger(a, b):
        left, right = a.length * b.period, b.length * a.period  # compares length / period exactly
        return F.when(left != right, F.when(left > right, -1).otherwise(1)).when(
            a.start != b.start, F.when(a.start < b.start, -1).otherwise(1)).otherwise(F.when(a.period < b.period, -1).when(a.period > b.period, 1).otherwise(0))

    best = F.get(F.array_sort("runs", stronger), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return marked.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
