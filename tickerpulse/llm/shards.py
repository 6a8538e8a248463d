"""Place rows on shards by descending a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.scratch import Scratch

#: Rows of a shard that one task numbers, on average.
SLOT_ROWS = 20_000


def regular_tree(shards: int, per_rack: int = 2, racks: int = 2) -> dict:
    """``shards`` equal shards, numbered from 0, in full racks and regions: {region: {rack: {shard: weight}}}."""
    tree: dict = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(rack // racks, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def with_new_shard(tree: dict, weight: float = 1.0) -> dict:
    """``tree`` and one more shard, in a rack and region of its own, so that no other weight changes."""
    racks = {rack for inside in tree.values() for rack in inside}
    shards = {shard for inside in tree.values() for rack in inside.values() for shard in rack}
    return tree | {max(tree) + 1: {max(racks) + 1: {max(shards) + 1: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def place(key: Column, tree: dict) -> Column:
    """The region, rack and shard of a key.

    Each region draws an exponential number from the hash of the key and itself, divided
    by the weight of all its shards, and the least wins. Then the racks of that region
    draw, then the shards of that rack. A changed weight changes only the draws of what
    contains it: rows move into or out of those subtrees, or within them.
    """
    levels = ("region", "rack", "shard")

    def descend(node: dict, path: tuple) -> Column:
        level = levels[len(path)]
        options = {name: weight for name, inside in node.items() if (weight := _weight(inside)) > 0}

        def draw(name, weight):
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(name)), 11) + 1) * math.ldexp(1, -53)
            return F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(name).alias("name"))

        def below(name):
            return descend(node[name], (*path, name)) if level != "shard" else F.struct(*[F.lit(n).alias(of) for n, of in zip((*path, name), levels)])

        first, *others = options
        if not others:
            return below(first)
        # The winner is looked up by its name, in an expression that is computed once for each row.
        won = F.array(F.least(*[draw(name, weight) for name, weight in options.items()])["name"])

        def chosen(name):
            found = below(first)
            for other in others:
                found = F.when(name == other, below(other)).otherwise(found)
            return found
        return F.transform(won, chosen)[0]

    return descend(tree, ())


def assign_shards(docs: DataFrame, tree: dict, grown: dict | None = None) -> DataFrame:
    """Place every document on a shard of ``tree`` by its doc_id, and number the rows of each shard.

    docs: ``doc_id`` long, ``text`` string; other columns are ignored. Returns a row per
    input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``region``, ``rack``, ``shard``, ``slot`` (from 0 without gaps in each shard) and
    ``grown_shard`` (the shard in the tree ``grown``, else null).

    A null text counts as empty. Rows with equal or null doc_id share a shard. Slots
    follow hashes of the ids; ties are in the order of size and text_crc32. An empty
    table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    key, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    at = place(key, tree)
    parts = max(1, docs.count() // (SLOT_ROWS * sum(len(rack) for racks in tree.values() for rack in racks.values())))
    placed = scratch.keep(docs.select(
        key.alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), at.alias("at"),
        (place(key, grown)["shard"] if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(parts)).alias("part")).select("*", "at.region", "at.rack", "at.shard").drop("at"))
    placed.createOrReplaceTempView(view := f"placed_{id(placed)}")
    return docs.sparkSession.sql(f"""
        WITH parts AS (SELECT shard, part, sum(count(*)) OVER (PARTITION BY shard ORDER BY part) - count(*) AS before FROM {view} GROUP BY shard, part)
        SELECT doc_id, size, text_crc32, region, rack, shard,
               before + row_number() OVER (PARTITION BY shard, part ORDER BY doc_id, size, text_crc32) - 1 AS slot, grown_shard
        FROM {view} JOIN parts USING (shard, part)""")
