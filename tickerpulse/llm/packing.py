"""Pack tokenized documents into training windows, next to documents that read alike.

Whole windows of long documents stand alone. What is left of each document goes into
one of many shards, each with its own inverted index. Shards are ranges of an order by
content, so that documents that read alike mostly meet, however many shards there are.
A document opens a window; BM25 over all its terms returns the unused neighbours it
shares most with, which fill the window in that order. The one that no longer fits is
cut, and its rest opens the next window.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.scratch import Scratch
from tickerpulse.llm.tokens import encode_column

#: Documents of a shard, on average at most.
SHARD_DOCS = 6000
#: A term in more than one of so many documents of a shard has its scores in a full row, which is faster to add.
FULL_ROW = 8
#: A window with at most this many free places is full.
SPARE = 16
K1, B = 1.2, 0.75

PIECES = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids binary"
PACKED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def _pieces(tokenizer: str, window: int, end_id: int):
    """The whole windows of each document, and its rest with its ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for begin, end, _, _, ids, first in encode_column(tokenizer, batch.column("text")):
                rows = []
                for row in range(end - begin):
                    own = np.append(ids[first[row]:first[row + 1]], np.uint32(end_id))
                    for start in range(0, len(own), window):
                        part = own[start:start + window]
                        rest = part.astype("<u2" if part.max() < 1 << 16 else "<u4").tobytes() if len(part) < window else None
                        rows.append((doc_ids[begin + row], start, len(part), len(own), checksum(part) if rest is None else None, rest))
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 5 + [pa.binary()])],
                                                 names=["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"])
    return run


def read_ids(ids: bytes, length: int) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * length else "<u4").astype(np.uint32)


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each token stands."""
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for ids, length in zip(batch.column("ids").to_pylist(), batch.column("length").to_pylist()):
            found = np.unique(read_ids(ids, length))
            if found[-1] >= len(counts):
                counts = np.concatenate([counts, np.zeros(int(found[-1]) + 1, np.int64)])
            counts[found] += 1
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["token", "docs"])


def _places(weight: np.ndarray, borders: list[int] | None = None):
    """The place of each rest in an order by content or, given the borders between shards, all pieces with their shard.

    Each term draws a number, the same in all documents, divided by its weight in the
    document. The terms with the least draws make the place: two documents begin with the
    same term as often as the weights of their terms overlap. The last bits are from the
    piece's hash and spread large groups of copies over several shards.
    """
    draws = np.random.default_rng(7).exponential(size=(3, len(weight)))

    def place(ids: bytes, length: int, spread: int) -> int:
        found, count = np.unique(read_ids(ids, length), return_counts=True)
        first, second, third = (found[(draws[:, found] / np.maximum(weight[found] * count / (count + K1), 1e-9)).argmin(1)] & 0xFFFF).tolist()
        return first << 47 | second << 31 | third << 15 | spread & 0x7FFF

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, length, spread = (batch.column(c).to_pylist() for c in ("ids", "length", "spread"))
            if borders is None:
                yield pa.RecordBatch.from_arrays([pa.array(map(place, ids, length, spread), pa.int64())], names=["place"])
            else:
                shards = [s % (len(borders) + 1) if i is None else bisect_left(borders, place(i, n, s)) for i, n, s in zip(ids, length, spread)]
                yield batch.drop_columns(["spread"]).append_column("shard", pa.array(shards, pa.int64()))
    return run


class Index:
    """A BM25 inverted index over the documents of one shard."""

    def __init__(self, docs: list[np.ndarray], weight: np.ndarray):
        sizes = np.fromiter(map(len, docs), np.int64, len(docs))
        pair, count = np.unique((np.concatenate(docs).astype(np.int64) << 32) | np.repeat(np.arange(len(docs)), sizes), return_counts=True)
        term, self.docs = pair >> 32, pair & 0xFFFFFFFF
        self.terms, self.first = np.unique(term, return_index=True)
        self.first = np.append(self.first, len(term))
        self.scores = (weight[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[self.docs] / sizes.mean()))).astype(np.float32)
        self.rows = {}
        for place in np.flatnonzero(np.diff(self.first) * FULL_ROW > len(docs)).tolist():
            at = slice(self.first[place], self.first[place + 1])
            self.rows[place] = np.zeros(len(docs), np.float32)
            self.rows[place][self.docs[at]] = self.scores[at]
        self.texts = docs

    def neighbours(self, doc: int, free: np.ndarray) -> np.ndarray:
        """Unused documents that share terms with this one, best first."""
        scores = np.zeros(len(free), np.float32)
        for place in np.searchsorted(self.terms, np.unique(self.texts[doc])).tolist():
            if place in self.rows:
                scores += self.rows[place]
            else:
                at = slice(self.first[place], self.first[place + 1])
                scores[self.docs[at]] += self.scores[at]
        scores[~free] = 0
        found = np.flatnonzero(scores)
        if len(found) > 64:
            found = found[np.argpartition(-scores[found], 64)[:64]]
        return found[np.lexsort((found, -scores[found]))]


def fill_windows(docs: list[np.ndarray], weight: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack documents shorter than a window: yields document, start, length, window and offset of each piece."""
    index = Index(docs, weight)
    sizes = np.fromiter(map(len, docs), np.int64, len(docs))
    free = np.ones(len(docs), bool)
    longest = np.argsort(-sizes, kind="stable")
    seed_at, number, opened = 0, 0, None
    while opened is not None or seed_at < len(docs):
        if opened is None:
            seed, start = int(longest[seed_at]), 0
            seed_at += 1
            if not free[seed]:
                continue
        else:
            (seed, start), opened = opened, None
        free[seed] = False
        filled = int(sizes[seed]) - start
        yield seed, start, filled, number, 0
        while window - filled > SPARE and opened is None:
            near = index.neighbours(seed, free)
            if not len(near):  # nothing alike is left: go on with the next unused one
                while seed_at < len(docs) and not free[longest[seed_at]]:
                    seed_at += 1
                near = longest[seed_at:seed_at + 1]
                if not len(near):
                    break
            for doc in near.tolist():
                length = min(int(sizes[doc]), window - filled)
                free[doc] = False
                yield doc, 0, length, number, filled
                filled += length
                if length < sizes[doc]:
                    opened = doc, length
                if window - filled <= SPARE or opened is not None:
                    break
        number += 1


def _pack_shard(window: int, weight: np.ndarray):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("doc_id", "start", "length")])
        shard = table.column("shard")[0].as_py() << 32
        doc_id, start, length, total, crc, ids = (table.column(c).to_pylist() for c in ("doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"))
        rests = [row for row in range(len(ids)) if ids[row] is not None]
        docs = [read_ids(ids[row], length[row]) for row in rests]
        out, windows = [], 0
        for doc, begin, size, number, offset in fill_windows(docs, weight, window) if docs else ():
            part, row = docs[doc][begin:begin + size], rests[doc]
            out.append((doc_id[row], start[row] + begin, size, checksum(part), total[row], shard + number, offset, part.astype("<u4").tobytes()))
            windows = number + 1
        for row in range(len(ids)):
            if ids[row] is None:
                out.append((doc_id[row], start[row], length[row], crc[row], total[row], shard + windows, 0, None))
                windows += 1
        names = [c.split()[0] for c in PACKED.split(", ")]
        return pa.table({n: pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*out))})
    return run


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all tokens of all documents into windows, each opened by a document and filled by its neighbours.

    docs: ``doc_id`` long, ``text`` string; other columns are ignored. tokenizer:
    contents of a byte-level BPE file of the ``tokenizers`` library. A document is the
    ids of its text and ``end_id``.

    Returns a row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in
    the window), and ``ids``, the piece's ids as little-endian 32-bit numbers, null where
    it is a whole window. Every id of every row lies in exactly one piece. Windows are
    full but for up to 16 places, and for the last of each shard.

    A null or empty text is ``end_id`` alone. Repeated rows are packed each. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "packing")
    pieces = scratch.keep(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_pieces(tokenizer, window, end_id), PIECES))
    # Bounded by the size of the vocabulary.
    found = (pieces.where("ids IS NOT NULL").select("ids", "length").mapInArrow(_documents_with, "token long, docs long")
             .groupBy("token").agg(F.sum("docs").alias("docs")).toArrow())
    rests = pieces.where("ids IS NOT NULL").count()
    token, with_token = found.column("token").to_numpy(), found.column("docs").to_numpy()
    weight = np.zeros(int(token.max(initial=0)) + 1)
    weight[token] = np.where(token == end_id, 0, np.log(1 + (rests - with_token + 0.5) / (with_token + 0.5)))
    shards = max(1, -(-rests // SHARD_DOCS))
    spread = pieces.withColumn("spread", F.xxhash64("doc_id", "start", "length"))
    if shards > 1:
        shared = weight.copy()  # terms of a single text bring none together
        shared[token[with_token == 1]] = 0
        places = spread.where("ids IS NOT NULL").select("ids", "length", "spread").mapInArrow(_places(shared), "place long")
        borders = places.agg(F.percentile_approx("place", [n / shards for n in range(1, shards)], max(10_000, 50 * shards))).first()[0]
        spread = spread.mapInArrow(_places(shared, borders), PIECES + ", shard long")
    else:
        spread = spread.drop("spread").withColumn("shard", F.lit(0).cast("long"))
    return (spread.groupBy("shard").applyInArrow(_pack_shard(window, weight), PACKED))
