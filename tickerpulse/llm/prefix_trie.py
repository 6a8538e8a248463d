"""The trie of conversation prefixes, with totals of every subtree by time-forward processing.

Conversations that begin with the same turns share nodes, and a cache that keeps those
turns saves their words for all but one of them. Totals flow from the leaves to the root:

1. Nodes with much below them are the top of the trie. What hangs below the top is cut
   off as pieces, and pieces are dealt to shards.
2. Spark sorts the nodes of each shard by level, deepest first. A node takes the messages
   that its children left for it in a priority queue, and leaves one for its parent. The
   queue goes to disk when it grows, so a shard needs no memory for its size.
3. The roots of all pieces report to the top, which is processed in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm.scratch import Scratch

#: Turns below a node that make it part of the top.
PIECE_TURNS = 20_000
#: Messages that a priority queue holds in memory.
QUEUED = 500_000
#: Conversation ids whose digits are joined before the next shuffle.
JOINED_IDS = 4096

KEY = ["key_a", "key_b"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """Messages, tuples that begin with an address, in ascending order; sorted runs go to disk."""

    def __init__(self, most: int = QUEUED):
        self.most, self.heap, self.runs = most, [], []

    def push(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.most:
            # Only this task reads the file, and it is gone once closed, like what Spark's own sorts spill.
            file = tempfile.TemporaryFile()
            for one in sorted(self.heap):
                pickle.dump(one, file)
            end = file.tell()
            file.seek(0)
            self.heap = []
            self._advance(len(self.runs), (pickle.load(file) for _ in iter(lambda: file.tell() < end, False)))

    def _advance(self, number: int, run: Iterator[tuple]) -> None:
        if (first := next(run, None)) is not None:
            heapq.heappush(self.runs, (first, number, run))

    def take(self, address: tuple) -> Iterator[tuple]:
        """Remove and return all messages for an address; none may be left for an earlier one."""
        size = len(address)
        while self.heap and self.heap[0][:size] == address:
            yield heapq.heappop(self.heap)[size:]
        while self.runs and self.runs[0][0][:size] == address:
            message, number, run = heapq.heappop(self.runs)
            self._advance(number, run)
            yield message[size:]


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the totals of all nodes below to each node; nodes come sorted by level, deepest first."""
    queue = SpillingQueue()
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("depth", *KEY, "parent_a", "parent_b", "is_root", *TOTALS)]
        out = []
        for depth, a, b, parent_a, parent_b, is_root, children, leaves, saved in zip(*columns):
            for more_leaves, more_saved in queue.take((-depth, a, b)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves if children else 1
            out.append((children, leaves, saved))
            if not is_root:
                queue.push((1 - depth, parent_a, parent_b, leaves, saved))
        done = [pa.array(values, pa.int64()) for values in zip(*out)] if out else [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([*batch.drop_columns(TOTALS).columns, *done], names=[*batch.drop_columns(TOTALS).schema.names, *TOTALS])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node over its joined ids; rows come sorted by node and id."""
    node, digest = None, None
    for batch in batches:
        out = []
        for a, b, text in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids"))):
            if (a, b) != node:
                if node is not None:
                    out.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.encode())
        yield _digest_rows(out)
    if node is not None:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, text = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())], names=[*KEY, "ends_sha256"])


def turn_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and number of first turns, 0 included, with the key of that prefix.

    A key is 128 bits of hashes of all turns with their places.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    said = turns.select(F.col("conv_id").cast("long"), F.lit(True).alias("said"), "turn", F.xxhash64(F.lit(1), *text).alias("hash_a"),
                        F.xxhash64(F.lit(2), *text).alias("hash_b"), F.regexp_count(text[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    starts = said.select("conv_id").union(conversations.select(F.col("conv_id").cast("long"))).distinct().withColumn("said", F.lit(False))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("said", "turn", "hash_a", "hash_b")
    rows = (said.unionByName(starts, allowMissingColumns=True).where("conv_id IS NOT NULL")
            .withColumn("depth", F.row_number().over(order).cast("long") - 1)
            .withColumn("turns", F.count("*").over(whole) - 1))
    for c, seed in (("a", 3), ("b", 4)):
        own = F.when(F.col("said"), F.xxhash64(F.lit(seed), "depth", "hash_a", "hash_b")).otherwise(F.lit(0).cast("long"))
        rows = (rows.withColumn("own", own).withColumn(f"key_{c}", F.bit_xor("own").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn(f"parent_{c}", F.when(F.col("said"), F.col(f"key_{c}").bitwiseXOR(F.col("own")))))
    return rows.select("conv_id", "depth", "turns", *KEY, "parent_a", "parent_b", F.coalesce("words", F.lit(0)).alias("words"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Every distinct sequence of first turns, from the empty one, with what its subtree holds.

    turns: ``conv_id`` long, ``turn``, ``role``, ``text``; other columns are ignored.
    conversations: ``conv_id`` of those that count even without turns.

    Returns a row per node: ``conv_id`` (the smallest of the conversations that begin so),
    ``depth`` (turns), ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in the subtree, itself included),
    ``saved_tokens`` (words that a prefix cache saves in the subtree: of each node's last
    turn, once for every conversation but one) and ``ends_sha256`` (of the ids of the
    conversations that end at the node, ascending and joined by commas).

    Turns stand in the order of ``turn``, nulls first; those with equal numbers in an order
    set by their content. Null roles and texts count as empty. Repeated rows are repeated
    turns. Rows without conv_id are left out. Empty tables give an empty result.
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    prefixes = scratch.keep(turn_prefixes(turns, turns.select("conv_id") if conversations is None else conversations))

    # Turns from a node on, over all its conversations, are at least as many as the nodes below it.
    top = scratch.keep(prefixes.groupBy(*KEY).agg(F.sum(F.col("turns") - F.col("depth") + 1).alias("below")).where(F.col("below") > piece_turns)
                       .select(*KEY, F.lit(True).alias("is_top")))
    piece = F.min(F.when(F.col("is_top").isNull(), F.struct("depth", *KEY))).over(Window.partitionBy("conv_id"))
    nodes = scratch.keep(
        prefixes.join(top, KEY, "left").withColumn("piece", piece).groupBy(*KEY)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"), F.max("is_top").alias("is_top"),
             *[F.max(c).alias(c) for c in ("depth", "parent_a", "parent_b")], F.max("piece").alias("piece"))
        .select(*KEY, "conv_id", "n_convs", "depth", "parent_a", "parent_b", "is_top", "piece.key_a", F.col("piece.depth").alias("piece_depth"),
                ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
        .toDF(*KEY, "conv_id", "n_convs", "depth", "parent_a", "parent_b", "is_top", "piece", "piece_depth", "saved_tokens"))
    own = ["conv_id", "n_convs", "depth", *KEY, "parent_a", "parent_b", "is_root"]
    nothing = F.lit(0).cast("long")

    below = (nodes.where("is_top IS NULL").withColumn("is_root", F.col("depth") == F.col("piece_depth"))
             .select(*own, "piece", nothing.alias("n_children"), nothing.alias("n_leaves"), "saved_tokens")
             .repartition("piece").sortWithinPartitions(F.col("depth").desc(), *KEY).drop("piece"))
    settled = scratch.keep(below.mapInArrow(_pass_up, below.schema))
    reports = (settled.where("is_root").groupBy(F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b"))
               .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_below")))
    above = (nodes.where("is_top").join(reports, KEY, "left").withColumn("is_root", F.col("depth") == 0)
             .select(*own, F.coalesce("n_children", nothing).alias("n_children"), F.coalesce("n_leaves", nothing).alias("n_leaves"),
                     (F.col("saved_tokens") + F.coalesce("saved_below", nothing)).alias("saved_tokens"))
             .repartition(1).sortWithinPartitions(F.col("depth").desc(), *KEY))
    done = settled.union(above.mapInArrow(_pass_up, above.schema))

    ids = (prefixes.where("depth = turns").groupBy(*KEY, F.floor(F.col("conv_id") / JOINED_IDS).alias("part"))
           .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = ids.repartition(*KEY).sortWithinPartitions(*KEY, "part").mapInArrow(_digests, "key_a long, key_b long, ends_sha256 string")
    parents = nodes.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (done.join(ends, KEY, "left").join(parents, ["parent_a", "parent_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
