"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The component of every id in ``links`` (columns ``a`` and ``b``, long).

    Returns ``id`` and ``component``, the smallest id that links reach from it.
    Each round moves every id to the neighbour that comes first in a random order
    (the order of id hashes), which shrinks the graph several times; the number of
    rounds grows with the logarithm of its size. Links and moves of a round are
    written tables. Links with a null end are ignored. Joins read written tables on
    both sides, so that Spark can split the task of a component that holds most ids.
    """
    def forward(df):
        return df.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def order(name):
        return F.struct(F.xxhash64(name).alias("order"), F.col(name).alias("id"))

    links = scratch.keep(forward(links))
    moves = []
    while not links.isEmpty():
        ends = links.select("a", "b").union(links.select("b", "a"))
        moved = scratch.keep(ends.groupBy(F.col("a").alias("from_id")).agg(F.min(order("b")).alias("near"))
                             .select("from_id", F.least("near", order("from_id"))["id"].alias("to_id")))
        moves.append(moved)
        to_a = moved.select(F.col("from_id").alias("a"), F.col("to_id").alias("new_a"))
        to_b = moved.select(F.col("from_id").alias("b"), F.col("to_id").alias("new_b"))
        old, links = links, scratch.keep(forward(links.join(to_a, "a").join(to_b, "b")
                                                 .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))))
        scratch.drop(old)
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = moves[0].select(F.col("from_id").alias("id"), F.col("to_id").alias("root"))
    for moved in moves[1:]:
        roots = roots.join(moved, roots["root"] == moved["from_id"], "left").select("id", F.coalesce("to_id", "root").alias("root"))
    roots = scratch.keep(roots)
    scratch.drop(*moves)
    smallest = scratch.keep(roots.groupBy("root").agg(F.min("id").alias("component")))
    return roots.join(smallest, "root").select("id", "component")
