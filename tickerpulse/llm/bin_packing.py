"""Pack tokenized documents, whole, into as few training windows as possible.

All that matters for the number of windows is how many pieces there are of each length,
and there are no more lengths than a window has places. So the plan is made from those
counts alone, whatever the number of documents:

1. Reduction by dominance (Martello and Toth): a set of up to three lengths is fixed in
   windows of its own where no other set with its longest piece can be better, because
   each piece of any other set could take the place of one at least as long.
2. Best fit, longest first, for the pieces that remain.

A run of the plan puts a range of the pieces of one length into consecutive windows at
one offset. Spark numbers the pieces of each length and looks each up in its run.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm import text_arrays as ta
from tickerpulse.llm.lower_words import LowerWordEncoder
from tickerpulse.llm.scratch import Scratch

#: Pieces that are numbered together, on average at most; a frequent length is dealt over many tasks.
NUMBERED = 20_000
#: Lengths and numbers of pieces as one sortable key: room for 2**44 pieces of a length.
NUMBER_BITS = 44

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"

_encoders: dict[int, LowerWordEncoder] = {}


def encoder(file: str) -> LowerWordEncoder:
    """The encoder of a tokenizer file's contents; each Python worker builds it once."""
    key = hash(file)
    if key not in _encoders:
        _encoders[key] = LowerWordEncoder(file)
    return _encoders[key]


def _pieces(tokenizer: str, window: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for begin, end, data, offsets in ta.chunks(batch.column("text")):
                ids, first = words.encode(data, offsets)
                raw = memoryview(np.insert(ids, first[1:], end_id).astype("<u4").tobytes())
                first = first + np.arange(len(first))
                sizes = np.diff(first)
                pieces = -(-sizes // window)
                doc = np.repeat(np.arange(end - begin), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * window
                length = np.minimum(sizes[doc] - start, window)
                at = 4 * (first[doc] + start)
                parts = [raw[a:b] for a, b in zip(at.tolist(), (at + 4 * length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(begin + doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     pa.array([zlib.crc32(p) for p in parts], pa.int64()), pa.array([bytes(p) if keep_ids else None for p in parts], pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
    return run


def dominating_set(left: np.ndarray, size: int, window: int) -> tuple[int, ...] | None:
    """Lengths that share a window with one piece of length ``size`` at least as well as any others.

    left: how many pieces there are of each length. None if no such set of up to three is known.
    """
    room = window - size
    others = left[:room + 1].copy()
    if size <= room:
        others[size] -= 1
    fits = np.flatnonzero(others)
    if not len(fits):
        return (size,)
    least = np.repeat(fits[:3], np.minimum(others[fits[:3]], 3))[:3]
    most = int(fits[-1])
    if most == room or least[:2].sum() > room or len(least) == 1:
        return size, most
    if len(least) == 3 and least.sum() <= room:
        return None
    # At most two more fit. The longest, and the longest beside it, win if one of any two is no longer than the latter.
    others[most] -= 1
    beside = np.flatnonzero(others[:room - most + 1])
    if not len(beside):
        return None
    others[most] += 1
    longer = np.flatnonzero(others[beside[-1] + 1:])[:2] + beside[-1] + 1
    two = np.repeat(longer, np.minimum(others[longer], 2))[:2]
    if len(two) < 2 or two.sum() > room:
        return size, most, int(beside[-1])
    return None


class Plan:
    """Where the pieces of each length go: runs of length, first piece, pieces, first window and offset."""

    def __init__(self, counts: np.ndarray, window: int):
        self.left, self.window = counts.astype(np.int64), window
        self.used = np.zeros_like(self.left)
        self.windows, self.runs = 0, []

    def put(self, size: int, times: int, first: int, offset: int) -> None:
        self.runs.append((size, int(self.used[size]), times, first, offset))
        self.used[size] += times
        self.left[size] -= times

    def reduce(self) -> None:
        """Fix dominating sets until none is left."""
        before = -1
        while before != self.windows:
            before = self.windows
            for size in np.flatnonzero(self.left)[::-1].tolist():
                while self.left[size] and (chosen := dominating_set(self.left, size, self.window)):
                    times, offset = min(int(self.left[s]) // chosen.count(s) for s in chosen), 0
                    for one in chosen:
                        self.put(one, times, self.windows, offset)
                        offset += one
                    self.windows += times

    def best_fit(self) -> None:
        """Put each piece, longest first, where it leaves the least room."""
        rooms: list[list[tuple[int, int]]] = [[] for _ in range(self.window + 1)]  # by room: first window, windows
        for size in np.flatnonzero(self.left)[::-1].tolist():
            room = size
            while left := int(self.left[size]):
                while room < self.window and not rooms[room]:
                    room += 1
                if not rooms[room]:
                    new = -(-left // (self.window // size))
                    rooms[room].append((self.windows, new))
                    self.windows += new
                first, windows = rooms[room].pop()
                each = min(room // size, left)
                times = min(windows, left // each)
                for k in range(each):
                    self.put(size, times, first, self.window - room + k * size)
                rooms[room - each * size].append((first, times))
                if windows > times:
                    rooms[room].append((first + times, windows - times))


def packing_plan(counts: np.ndarray, window: int) -> Plan:
    """A plan for ``counts[n]`` pieces of each length n up to ``window``."""
    plan = Plan(counts, window)
    plan.reduce()
    plan.best_fit()
    return plan


def _placed(runs: np.ndarray):
    keys = (runs[:, 0] << NUMBER_BITS) + runs[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            own = runs[np.searchsorted(keys, (batch.column("length").to_numpy() << NUMBER_BITS) + number, "right") - 1]
            yield (batch.drop_columns(["number"]).append_column("sequence_id", pa.array(own[:, 3] + number - own[:, 1]))
                   .append_column("offset", pa.array(own[:, 4])))
    return run


def pack_whole(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Pack documents into windows without cutting any that fits into one.

    docs: ``doc_id`` long, ``text`` string; other columns are ignored. tokenizer: contents
    of a BPE file of the ``tokenizers`` library that lower-cases words. A document is the
    ids of its text and ``end_id``; only longer ones than a window are cut, into whole
    windows and a rest.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``ids`` (little-endian 32-bit numbers; null
    without ``keep_ids``), ``sequence_id`` and ``offset`` (its place in the window, without
    gaps from 0).

    A null or empty text is ``end_id`` alone. Repeated rows are packed each. An empty
    table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "whole-packing")
    pieces = scratch.keep(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_pieces(tokenizer, window, end_id, keep_ids), PIECES))
    buckets = max(1, -(-pieces.count() // NUMBERED))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = scratch.keep(dealt.groupBy("length", "bucket").agg(F.count("*").alias("pieces")))
    counts = np.zeros(window + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("pieces")).collect():  # a row for each length, at most ``window``
        counts[length] = n
    runs = np.array(sorted(packing_plan(counts, window).runs), np.int64).reshape(-1, 5)

    in_bucket = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "bucket", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    numbered = (dealt.withColumn("in_bucket", F.row_number().over(in_bucket)).join(before, ["length", "bucket"])
                .select(*pieces.columns, (F.col("before") + F.col("in_bucket") - 1).alias("number")))
    return numbered.mapInArrow(_placed(runs), PIECES + ", sequence_id long, offset long")
