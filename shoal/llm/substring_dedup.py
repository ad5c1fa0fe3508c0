"""Removal of long strings that occur before, in the same or another document.

Suffixes are put in order by a mergesort that compares them by their hashes:
prefix polynomial hashes give the hash of any stretch of text in one step, and a
binary search over them finds how far two suffixes agree.  A suffix that agrees
with its neighbour for ``length`` bytes starts a repeated string.

Sorting every suffix of a large corpus in one order would move each byte many
times, so the suffixes are first thinned out and dealt into buckets.  In each
window of ``length`` bytes the smallest hashed piece is its anchor; windows that
share an anchor form one span.  Equal spans are merged, and spans with an anchor
of their own are done.  The windows of all others go to buckets, a few
neighbouring starts together, by a hash of the bytes that those have in common;
equal windows meet in one bucket, where they are sorted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoal.llm.common import documents
from shoal.llm.packing import cuts, pack, pack_values, unpack, unpack_values
from shoal.session import ship_package

BASE, MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)
#: Bytes of an anchor, as a share of the string length.
PIECE_SHARE = 0.36
#: Window starts handled at a time.
SLICE_BYTES = 1 << 19
SIGN = np.uint64(1 << 63)
#: Neighbouring window starts that travel together; their states fit one byte.
GROUP = 8
#: Texts sorted at a time, unless one bucket has more.
SLICE_ROWS = 1 << 14
SEEN, MIXED = 1, 2


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


class PrefixHash:
    """Hashes of all stretches of some bytes, equal for equal bytes wherever they stand."""

    powers = inverse = np.empty(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            for name, base in (("powers", BASE), ("inverse", pow(BASE, -1, 1 << 64))):
                row = np.full(len(data) + 1, base, np.uint64)
                row[0] = 1
                setattr(PrefixHash, name, np.cumprod(row, dtype=np.uint64))
        self.sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * self.powers[:len(data)], dtype=np.uint64))

    def __call__(self, start, end) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def every(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def sliding(pick, x: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of each ``width`` neighbours, by doubling."""
    n, size = len(x) - width + 1, 1
    while 2 * size <= width:
        x, size = pick(x[:-size], x[size:]), 2 * size
    return pick(x[:n], x[width - size:width - size + n])


@dataclass
class Spans:
    """Anchors in order of their place; each covers windows ``first`` to ``last``."""

    anchor: np.ndarray
    content: np.ndarray
    first: np.ndarray
    last: np.ndarray
    place: np.ndarray


def spans_of(data: np.ndarray, at: int, starts: np.ndarray, ends: np.ndarray, length: int) -> Spans:
    """Spans of the windows that begin in the slice at ``at``."""
    part = data[at:at + SLICE_BYTES + length - 1]
    piece = max(1, int(length * PIECE_SHARE))
    width = length - piece + 1
    if len(part) < length:
        return Spans(*(np.empty(0, np.uint64),) * 2, *(np.empty(0, np.int64),) * 3)
    prefix = PrefixHash(part)
    pieces = prefix.every(piece)
    least = sliding(np.minimum, pieces, width)
    pad = np.zeros(width - 1, np.uint64)
    place = np.flatnonzero(pieces == sliding(np.maximum, np.concatenate([pad, least, pad]), width))
    value = pieces[place]
    first, last = place - width + 1, place.copy()
    # the leftmost of the smallest pieces is the anchor: look back for one as small, ahead for a smaller one
    for edge, ahead in ((first, False), (last, True)):
        open_, step = np.arange(len(place)), 1
        while len(open_ := open_[open_ + step < len(place) if ahead else open_ >= step]):
            other = open_ + step if ahead else open_ - step
            near = np.abs(place[other] - place[open_]) < width
            open_, other = open_[near], other[near]
            stops = value[other] < value[open_] if ahead else value[other] <= value[open_]
            edge[open_[stops]] = place[other[stops]] - width if ahead else place[other[stops]] + 1
            open_, step = open_[~stops], step + 1
    last = np.minimum(last, place)
    doc = np.searchsorted(ends, place + at, "right")
    first = np.maximum(first, np.maximum(starts[doc] - at, 0))
    last = np.minimum(last, np.minimum(ends[doc] - at - length, SLICE_BYTES - 1))
    real = first <= last
    first, last, place = first[real], last[real], place[real]
    shape = (place - first).astype(np.uint64) * MIX + (last - first).astype(np.uint64)
    return Spans(mixed(value[real]), mixed(prefix(first, last + length) + mixed(shape)), first + at, last + at, place + at)


@dataclass
class Groups:
    """Neighbouring windows: those that start ``low`` to ``high`` bytes after ``left``."""

    left: np.ndarray
    low: np.ndarray
    high: np.ndarray
    key: np.ndarray | None = None
    content: np.ndarray | None = None

    def __getitem__(self, rows) -> Groups:
        return Groups(self.left[rows], self.low[rows], self.high[rows])

    def firsts(self) -> np.ndarray:
        """The first group of each content, in order of the keys, then of their place."""
        new = np.sort(np.unique(self.content, return_index=True)[1])
        return new[np.argsort(self.key[new], kind="stable")]


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, BASE, np.uint64), dtype=np.uint64)


class Suffixes:
    """Suffixes of short texts, compared over ``length`` bytes.

    Suffix i begins at byte ``start[i]`` of text ``row[i]``.  Only suffixes of
    one bucket are compared; they begin at the same byte of their texts, so
    differences of prefix hashes can be compared as they are.
    """

    def __init__(self, texts: np.ndarray, row: np.ndarray, start: np.ndarray, bucket: np.ndarray, length: int):
        self.texts, self.row, self.start, self.bucket, self.length = texts, row, start, bucket, length
        self.sums = np.zeros((len(texts), texts.shape[1] + 1), np.uint64)
        np.cumsum((texts + np.uint64(1)) * powers(texts.shape[1]), axis=1, dtype=np.uint64, out=self.sums[:, 1:])

    def hashes(self, i: np.ndarray, length: np.ndarray) -> np.ndarray:
        return self.sums[self.row[i], self.start[i] + length] - self.sums[self.row[i], self.start[i]]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes two suffixes share, by binary search over their hashes."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        for _ in range(self.length.bit_length()):
            middle = (low + high + 1) // 2
            same = self.hashes(a, middle) == self.hashes(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def precedes(self, a: np.ndarray, b: np.ndarray, if_equal: np.ndarray) -> np.ndarray:
        shared = self.common(a, b)
        at = np.minimum(shared, self.length - 1)
        less = self.texts[self.row[a], self.start[a] + at] < self.texts[self.row[b], self.start[b] + at]
        return np.where(shared == self.length, if_equal, less)

    def order(self) -> np.ndarray:
        """Stable mergesort within each bucket; all buckets merge their runs at once."""
        order = np.arange(len(self.row))
        begin, end = (np.searchsorted(self.bucket, self.bucket, side) for side in ("left", "right"))
        width = 1
        while len(at := np.flatnonzero(end - begin > width)):
            rank = at - begin[at]
            run = rank // width
            low = np.minimum(begin[at] + (run ^ 1) * width, end[at])  # the run to merge with
            high, other = np.minimum(low + width, end[at]), low
            for _ in range(width.bit_length()):
                middle = (low + high) // 2
                before = self.precedes(order[np.minimum(middle, end[at] - 1)], order[at], run % 2 == 1)
                unsure = low < high
                low, high = np.where(unsure & before, middle + 1, low), np.where(unsure & ~before, middle, high)
            merged = order.copy()
            merged[begin[at] + (run - run % 2) * width + rank % width + low - other] = order[at]
            order, width = merged, 2 * width
        return order

    def window(self, i: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(self.texts, self.length, axis=1)[self.row[i], self.start[i]]

    def compare_neighbours(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte by byte: which suffixes equal the one before them, and which should stand before it."""
        equal, wrong = np.zeros(len(order), bool), np.zeros(len(order), bool)
        pairs = np.flatnonzero(self.bucket[1:] == self.bucket[:-1]) + 1
        for k in range(0, len(pairs), SLICE_ROWS):
            here = pairs[k:k + SLICE_ROWS]
            a, b = self.window(order[here - 1]), self.window(order[here])
            differ = a != b
            first = differ.argmax(axis=1)[:, None]
            equal[here] = ~differ.any(axis=1)
            wrong[here] = (np.take_along_axis(a, first, 1) > np.take_along_axis(b, first, 1))[:, 0]
        return equal, wrong

    def repeated(self) -> np.ndarray:
        """Whether an equal suffix stands earlier in the bucket.

        The neighbours' real bytes prove the order.  Where a hash collision
        broke it, the bucket is sorted again by its bytes.
        """
        order = self.order()
        equal, wrong = self.compare_neighbours(order)
        # different texts with equal hashes may also part equal ones without leaving a wrong pair of neighbours
        untrue = np.flatnonzero(~equal[1:] & (self.bucket[1:] == self.bucket[:-1])) + 1
        untrue = untrue[self.common(order[untrue - 1], order[untrue]) == self.length]
        for bucket in np.unique(self.bucket[np.append(np.flatnonzero(wrong), untrue)]):
            here = slice(*np.searchsorted(self.bucket, [bucket, bucket + 1]))
            order[here] = sorted(order[here].tolist(), key=lambda i: (self.window(i).tobytes(), i))
            equal[here] = self.compare_neighbours(order)[0][here]
        out = np.zeros(len(order), bool)
        out[order] = equal
        return out


class Block:
    """The texts of a block in order of their ids, joined, and the spans in them."""

    def __init__(self, table: pa.Table, length: int):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = [t.as_py() or b"" for t in self.table["text"]]
        self.length, self.data = length, np.frombuffer(b"".join(texts), np.uint8)
        self.padded = np.pad(self.data, (GROUP, GROUP + length))
        self.ends = np.cumsum([len(t) for t in texts])
        self.starts = self.ends - [len(t) for t in texts]
        filled = self.ends > self.starts
        edges = self.starts[filled], self.ends[filled]
        parts = [spans_of(self.data, at, *edges, length) for at in range(0, len(self.data), SLICE_BYTES)]
        self.spans = Spans(*(np.concatenate([getattr(p, f) for p in parts]) if parts else np.empty(0, kind) for f, kind in (
            ("anchor", np.uint64), ("content", np.uint64), ("first", np.int64), ("last", np.int64), ("place", np.int64))))
        ids = self.table["doc_id"].fill_null((1 << 63) - 1).to_numpy()
        self.ids = ids.astype(np.int64).view(np.uint64) ^ SIGN  # unsigned, in the same order

    def owner(self, places: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.ends, places, "right")]

    def first_spans(self) -> np.ndarray:
        """The first span of each content, in order of the anchors."""
        new = np.unique(self.spans.content, return_index=True)[1]
        return new[np.argsort(self.spans.anchor[new], kind="stable")]

    def groups(self, chosen: np.ndarray) -> Groups:
        """The windows of the chosen spans in groups, in order of their place."""
        first, last, place = self.spans.first[chosen], self.spans.last[chosen], self.spans.place[chosen]
        far = (place - first) // GROUP
        n = far - (place - last) // GROUP + 1
        span = np.repeat(np.arange(len(n)), n)
        step = far[span] - np.arange(len(span)) + np.repeat(np.cumsum(n) - n, n)
        left = place[span] - step * GROUP - GROUP + 1
        out = Groups(left, np.maximum(first[span] - left, 0), np.minimum(last[span] - left, GROUP - 1))
        factors, keys, contents = powers(self.length + GROUP - 1), [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for k in range(0, len(left), SLICE_ROWS):
            some = out[k:k + SLICE_ROWS]
            text = self.texts(some) + np.uint64(1)
            keys.append(mixed(text[:, GROUP - 1:self.length] @ factors[GROUP - 1:self.length]))
            contents.append(mixed(text @ factors) + mixed((some.low * GROUP + some.high).astype(np.uint64)))
        out.key, out.content = np.concatenate(keys), np.concatenate(contents)
        return out

    def texts(self, groups: Groups) -> np.ndarray:
        """Bytes of the groups' windows, one row each, with zeros where a group lacks windows."""
        width = self.length + GROUP - 1
        padded = np.lib.stride_tricks.sliding_window_view(self.padded, width)
        column = np.arange(width)
        inside = (column >= groups.low[:, None]) & (column < groups.high[:, None] + self.length)
        return padded[groups.left + GROUP] * inside


def cells(block: int, parts: int, keys: np.ndarray, *values: np.ndarray) -> pa.Table:
    """One packed cell for each range of (ascending) keys that has any."""
    cut = cuts(keys, parts)
    full = np.flatnonzero(np.diff(cut))
    return pa.table({"part": pa.array(full, pa.int64()), "block": pa.array(np.full(len(full), block), pa.int64()),
                     "cell": pa.array([pack(*(x[cut[p]:cut[p + 1]] for x in (keys, *values))) for p in full], pa.binary())})


def firsts(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each row has the smallest owner of its key."""
    order = np.lexsort((owner, keys))
    out = np.zeros(len(keys), bool)
    out[order] = np.append(True, keys[order][1:] != keys[order][:-1])[:len(keys)]
    return out


def judged_spans(table: pa.Table) -> pa.Table:
    """Tell blocks which spans were seen before, and which share their anchor with a different span."""
    asked = [unpack(c.as_py(), 3) for c in table["cell"]]
    anchor, content, owner = (np.concatenate(x) for x in zip(*asked, strict=True))
    new = firsts(content, owner)
    _, place = np.unique(anchor, return_inverse=True)
    several = np.bincount(place, new)[place] > 1
    return replies(table, [len(a[0]) for a in asked], np.where(new, np.where(several, MIXED, 0), SEEN))


def judged_windows(table: pa.Table, length: int) -> pa.Table:
    """Tell blocks, by one bit for each window of a group, which were seen before."""
    asked = [unpack(c.as_py(), 3) for c in table["cell"]]
    key, owner, shape = (np.concatenate(x) for x in zip(*asked, strict=True))
    texts = np.concatenate([np.frombuffer(t.as_py(), np.uint8) for t in table["text"]]).reshape(len(key), -1)
    order = np.lexsort((owner, key))  # stable: groups of one document stay in order of their place
    _, bucket, n = np.unique(key[order], return_inverse=True, return_counts=True)
    several = n[bucket] > 1
    order, bucket = order[several], bucket[several]
    seen, at = np.zeros(len(key), np.uint64), 0
    while at < len(order):
        end = np.searchsorted(bucket, bucket[min(at + SLICE_ROWS, len(order)) - 1], "right")
        rows = order[at:end]
        low, high = np.divmod(shape[rows].astype(np.int64)[:, None], GROUP)
        column = np.arange(GROUP)
        row, start = np.nonzero((column >= low) & (column <= high))
        suffix_bucket = bucket[at:end][row] * GROUP + start
        sort = np.argsort(suffix_bucket, kind="stable")
        row, start = row[sort], start[sort]
        old = Suffixes(texts[rows], row, start, suffix_bucket[sort], length).repeated()
        seen[rows] = np.bincount(row[old], 1 << start[old], len(rows)).astype(np.uint64)
        at = end
    return replies(table, [len(a[0]) for a in asked], seen)


def replies(table: pa.Table, sizes: list[int], state: np.ndarray) -> pa.Table:
    """The state of each key, in the order of the requests."""
    out = [pack_values(s) for s in np.split(state, np.cumsum(sizes)[:-1])]
    return pa.table({"part": table["part"], "block": table["block"], "cell": pa.array(out, pa.binary())})


def states(told: pa.Table, keys: np.ndarray, parts: int) -> np.ndarray:
    """State of each of the ascending keys that a block asked about."""
    state, cut = np.zeros(len(keys), np.uint64), cuts(keys, parts)
    for part, cell in zip(told["part"].to_pylist(), told["cell"], strict=True):
        state[cut[part]:cut[part + 1]] = unpack_values(cell.as_py())[0]
    return state


def drop_repeated_strings(docs: DataFrame, length: int = 100, block_bytes: int = 8 << 20) -> DataFrame:
    """Remove every byte covered by ``length`` bytes that also start earlier.

    Earlier means in a row with a smaller integer ``doc_id``, or further left
    in the same text.  Texts are UTF-8 bytes, null is empty, and strings never
    cross texts.  Overlapping strings count, and all are judged on the input.
    Rows with a null id come last; rows that share an id are ordered by text.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the other bytes joined (binary, as a cut may
    fall inside a character).

    Documents are dealt into blocks of about ``block_bytes``.  A block asks
    about each of its different spans once, so a passage that many documents
    share reaches the task that owns its hash once per block.  Whole spans, and
    groups of windows within a block, count as equal if 64-bit hashes over them
    agree; windows that are sorted are compared byte by byte.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    n = max(1, -(-size // block_bytes))

    def ask_spans(table: pa.Table) -> pa.Table:
        block = Block(table, length)
        new, spans = block.first_spans(), block.spans
        return cells(table["block"][0].as_py(), n, spans.anchor[new], spans.content[new], block.owner(spans.first[new]))

    def open_windows(block: Block, told: pa.Table) -> tuple[np.ndarray, Groups]:
        """Spans known to be repeated, and the windows still open."""
        new = block.first_spans()
        state = states(told, block.spans.anchor[new], n)
        repeated = np.ones(len(block.spans.anchor), bool)
        repeated[new[state != SEEN]] = False
        return repeated, block.groups(np.sort(new[state == MIXED]))

    def ask_windows(table: pa.Table, told: pa.Table) -> pa.Table:
        if not len(table):
            return cells(0, 1, np.empty(0, np.uint64)).append_column("text", pa.array([], pa.binary()))
        block = Block(table, length)
        _, groups = open_windows(block, told)
        new = groups.firsts()
        some, keys = groups[new], groups.key[new]
        cut = cuts(keys, n)
        texts = [block.texts(some[a:b]).tobytes() for a, b in zip(cut, cut[1:], strict=False) if a < b]
        return cells(table["block"][0].as_py(), n, keys, block.owner(some.left + some.low), some.low * GROUP + some.high
                     ).append_column("text", pa.array(texts, pa.binary()))

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        block = Block(table, length)
        about_windows = told["windows"].to_numpy(zero_copy_only=False).astype(bool)
        repeated, groups = open_windows(block, told.filter(pa.array(~about_windows)))
        new, column = groups.firsts(), np.arange(GROUP)
        seen = np.full(len(groups.left), (1 << GROUP) - 1)
        seen[new] = states(told.filter(pa.array(about_windows)), groups.key[new], n)
        row, start = np.nonzero((column >= groups.low[:, None]) & (column <= groups.high[:, None]) & (seen[:, None] >> column & 1 > 0))
        old = groups.left[row] + start
        change = np.zeros(len(block.data) + 1, np.int32)
        np.add.at(change, np.append(block.spans.first[repeated], old), 1)
        np.add.at(change, np.append(block.spans.last[repeated], old) + length, -1)
        gone = np.cumsum(change[:-1]) > 0
        removed, runs, kept = [], [], []
        for a, b in zip(block.starts, block.ends, strict=True):
            g = gone[a:b]
            removed.append(int(g.sum()))
            runs.append(int((g[1:] & ~g[:-1]).sum() + g[:1].sum()))
            kept.append(block.data[a:b][~g].tobytes())
        return pa.table({"doc_id": block.table["doc_id"], "n_bytes": block.ends - block.starts, "n_removed": pa.array(removed, pa.int64()),
                         "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())})

    cell = "part long, block long, cell binary"
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n))).repartition("block")
    by_block = dealt.groupBy("block")
    spans = by_block.applyInArrow(ask_spans, cell).groupBy("part").applyInArrow(judged_spans, cell)
    windows = (by_block.cogroup(spans.groupBy("block")).applyInArrow(ask_windows, f"{cell}, text binary")
               .groupBy("part").applyInArrow(lambda table: judged_windows(table, length), cell))
    told = spans.withColumn("windows", F.lit(False)).union(windows.withColumn("windows", F.lit(True)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_block.cogroup(told.groupBy("block")).applyInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_strings_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that came before."""
    return drop_repeated_strings(documents(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
