"""SimHash near-duplicates through a Gray-order hierarchical index.

Fingerprints that differ in at most ``d`` bits agree on two of ``d + 2``
slices of their bits.  Each pair of slices is a mask; the fingerprints that
share a masked pattern hang under one upper node of the index.  Below it they
are sorted by Gray rank, so that neighbours share most bits, and grouped into
nodes that keep only the bits all members share.  A search adds up the shared
bits in which two nodes differ and prunes both groups once these exceed
``d``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from shoal.llm.common import documents
from shoal.session import ship_package, stage

SEED = 42
#: Shingles whose bits are counted at a time.
SLICE = 1 << 16
#: Groups up to this size are compared within their Gray order; larger ones descend the tree.
LEAF, FAN_OUT = 16, 4
#: Node pairs that a search holds at a time.
FRONTIER = 1 << 20


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of the word shingles of a text, 0 without words."""
    words = text.lower().split()  # bytes: A-Z, and the six ASCII blanks
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if n > 1 or len(words) == shingle else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, SLICE), "<u8")):
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def gray_rank(code: Column) -> Column:
    """Place of a 64-bit number in the reflected Gray sequence."""
    for s in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, s))
    return code


def masks(distance: int) -> list[int]:
    """Every pair of ``distance + 2`` slices of 64 bits, as signed numbers."""
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    slices = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [x - (1 << 64) if x >> 63 else x for x in (a | b for a, b in combinations(slices, 2))]


def close_in_tree(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of Gray-sorted ``codes`` within ``distance`` bits."""
    levels = [(codes, ~codes)]  # bits that are 1, and 0, in every member of a node
    while len(levels[-1][0]) > 1:
        cuts = np.arange(0, len(levels[-1][0]), FAN_OUT)
        levels.append(tuple(np.bitwise_and.reduceat(x, cuts) for x in levels[-1]))
    found = [(np.empty(0, np.int64),) * 2]
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    steps = np.array([(i, j) for i in range(FAN_OUT) for j in range(FAN_OUT)])
    while todo:
        level, a, b = todo.pop()
        if not level:
            found.append((a[a < b], b[a < b]))
            continue
        if len(a) > FRONTIER:
            half = len(a) // 2
            todo += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        ones, zeros = levels[level - 1]
        a, b = ((FAN_OUT * x[:, None] + steps[:, k]).ravel() for k, x in enumerate((a, b)))
        real = (a <= b) & (b < len(ones))
        a, b = a[real], b[real]
        near = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b])) <= distance
        todo.append((level - 1, a[near], b[near]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def close_pairs(codes: np.ndarray, start: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within ``distance`` bits in each group; groups begin at ``start``."""
    size = np.diff(np.append(start, len(codes)))
    group, small = np.repeat(np.arange(len(start)), size), np.repeat(size <= LEAF, size)
    left, right = [], []
    for step in range(1, int(size[size <= LEAF].max(initial=0))):
        a = np.flatnonzero(small[:-step] & (group[:-step] == group[step:]))
        a = a[np.bitwise_count(codes[a] ^ codes[a + step]) <= distance]
        left.append(a)
        right.append(a + step)
    for k in np.flatnonzero(size > LEAF):
        a, b = close_in_tree(codes[start[k]:start[k] + size[k]], distance)
        left.append(a + start[k])
        right.append(b + start[k])
    return tuple(np.concatenate(x) if x else np.empty(0, np.int64) for x in (left, right))


def spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the first node that its links reach."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def index_links(distance: int):
    """Arrow function: rows sorted by upper node and Gray rank to links that join what is close."""
    names = ["left", "right"]

    def links(rows: pa.Table) -> pa.RecordBatch:
        node, mask, code = (rows.column(c).to_numpy() for c in ("_pattern", "_mask", "fingerprint"))
        start = np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (mask[1:] != mask[:-1])))
        label = spanning_links(len(code), *close_pairs(code.view(np.uint64), start, distance))
        linked = np.flatnonzero(label != np.arange(len(code)))
        ids = rows.column("first_id").combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(label[linked]))], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the last upper node, which may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                rows = pa.Table.from_batches([batch])
                rows = pa.concat_tables([held, rows]) if held else rows
                node, mask = (rows.column(c).to_numpy() for c in ("_pattern", "_mask"))
                cut = int(np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (mask[1:] != mask[:-1])))[-1])
                if cut:
                    yield links(rows.slice(0, cut))
                held = rows.slice(cut)
        if held:
            yield links(held)
    return run


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected to, for all linked nodes.

    Alternates between joining every node's larger neighbours and its smaller
    neighbours to the smallest of them, until each component is a star.
    """
    a, b = F.greatest("left", "right").alias("a"), F.least("left", "right").alias("b")
    edges, before = stage(links.select(a, b).filter("a != b").distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stage(small.select("e.a", "e.b").filter("a != b").distinct(), "links")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64 bits) and ``component_id`` of every row.

    Texts whose fingerprints differ in at most ``distance`` bits are linked;
    the component id is the smallest ``doc_id`` that links reach.  Words are
    split at ASCII blanks, A-Z lower-cased; fewer words than a shingle make
    one shingle.  Null, empty and blank texts have fingerprint zero, linked
    like any other.  A row with a null id gets the component of its
    fingerprint (null if no row with an id has it) but links nothing itself.

    Only different fingerprints enter the index, so copies cost nothing, and
    each upper node yields at most one link for each of its members.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema["doc_id"].dataType

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t.as_py() or b"", shingle) for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], names=["doc_id", "fingerprint"])

    rows = stage(docs.select("doc_id", "text").mapInArrow(prints, T.StructType([
        T.StructField("doc_id", kind), T.StructField("fingerprint", T.LongType())])), "fingerprints")
    codes = stage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    upper = F.explode(F.array(*[F.lit(m).cast("long") for m in masks(distance)])).alias("_mask")
    links = (
        codes.filter("first_id is not null").select("first_id", "fingerprint", upper)
        .withColumn("_pattern", F.col("fingerprint").bitwiseAND(F.col("_mask")))
        .repartition("_mask", "_pattern")
        .sortWithinPartitions("_mask", "_pattern", gray_rank(F.col("fingerprint")))
        .mapInArrow(index_links(distance), T.StructType([
            T.StructField("left", kind), T.StructField("right", kind)]))
    )
    classes = (codes.join(components(links), F.col("first_id") == F.col("node"), "left")
               .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return rows.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Rows whose ``doc_id`` is the smallest of its component, or null."""
    others = stage(near_duplicates(docs, shingle, distance).filter("doc_id != component_id").select("doc_id"), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(documents(spark, base_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
