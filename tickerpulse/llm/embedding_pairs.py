"""Vectors within a cosine threshold of each other: an exact join by cover trees.

On unit vectors, cosine is a distance, so the triangle inequality holds. Vectors are
dealt to blocks within the cells of a few centres, the top of the tree. Each block
gets nested levels of centres whose radii halve. A pair of blocks is joined by walking
both trees at once: a pair of nodes too far apart for their covering radii is cut, the
others are split into the nodes below, until the cosines of undivided nodes are compared.

Only link counts and spanning links leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tickerpulse.llm.components import components
from tickerpulse.llm.scratch import Scratch

#: Vectors of a block, on average at most.
BLOCK = 10_000
#: Rows from which the centres of the cells are picked, and the most centres. They set which blocks meet, not what is found.
CENTRE_SAMPLE, MOST_CENTRES = 2000, 64
#: Rows that are not divided further, the most centres of a node, and those tried before it is left whole.
LEAF, CENTRES, TRIED = 256, 256, 8
#: Products held at once, and how near the threshold one in single precision may be wrong.
COMPARED, UNSURE = 1 << 23, 1e-5
#: What rounding may add to a distance computed in single precision.
SLACK = 1e-3


CELL, AWAY = StructField("cell", IntegerType()), StructField("away", DoubleType())


def unit_rows(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, of equal length and without nulls, scaled to length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def chords(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distances between unit vectors, in single precision."""
    return np.sqrt(np.maximum(2 - 2 * (x.astype(np.float32) @ y.astype(np.float32).T), 0))


@dataclass
class Node:
    """Rows within ``reach`` of a centre, and the nodes of half the radius that they fall into."""

    rows: np.ndarray
    centre: np.ndarray
    reach: float
    parts: list[Node]


def cover_tree(x: np.ndarray, rows: np.ndarray, radius: float = 1.0) -> Node:
    """A cover tree over some rows of ``x``, unit vectors in single precision.

    Each level takes centres until all rows of a node lie within its radius of one; the
    next level has half the radius. Where a few centres cover too little, as among vectors
    without any groups, the node stays whole: smaller ones could rule out no pair.
    """
    away = chords(x[rows], x[rows[:1]])[:, 0]
    node = Node(rows, x[rows[0]], float(away.max()), [])
    if len(rows) > LEAF and radius > SLACK:
        left, parts = rows, []
        while len(left) and len(parts) < CENTRES:
            near = chords(x[left], x[left[:1]])[:, 0] <= radius
            parts.append(left[near])
            left = left[~near]
            if len(parts) == TRIED and 2 * TRIED * len(left) > (2 * TRIED - 1) * len(rows):
                return node
        if len(left):
            parts.append(left)
        node.parts = [cover_tree(x, part, radius / 2) for part in parts]
    return node


def near_nodes(a: Node, b: Node, most: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk two trees together: rows of the undivided nodes that may hold vectors at most ``most`` apart."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        if float(np.linalg.norm(a.centre - b.centre)) > a.reach + b.reach + most:
            continue
        if a.parts and (a.reach >= b.reach or not b.parts):
            pairs += [(part, b) for part in a.parts]
        elif b.parts:
            pairs += [(a, part) for part in b.parts]
        else:
            yield a.rows, b.rows


def tree_join(x: np.ndarray, y: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Walk the cover trees of ``x`` and ``y`` together.

    Yields rows of ``x``, rows of ``y`` and the matrix of which of them have at least
    that cosine, in double precision; pairs that are never yielded have less.
    """
    short_x, short_y = x.astype(np.float32), y.astype(np.float32)
    left = cover_tree(short_x, np.arange(len(x)))
    right = left if y is x else cover_tree(short_y, np.arange(len(y)))
    for all_rows, others in near_nodes(left, right, math.sqrt(max(2 - 2 * cosine, 0)) + SLACK):
        for rows in np.array_split(all_rows, -(-len(all_rows) * len(others) // COMPARED)):
            products = short_x[rows] @ short_y[others].T
            near = products >= cosine - UNSURE
            if near.any():
                # Single precision decides all but the pairs next to the threshold.
                one, other = np.nonzero(near & (products < cosine + UNSURE))
                for part in range(0, len(one), LEAF ** 2):
                    at = slice(part, part + LEAF ** 2)
                    near[one[at], other[at]] = np.einsum("ij,ij->i", x[rows[one[at]]], y[others[other[at]]]) >= cosine
                yield rows, others, near


def _join_blocks(cosine: float):
    """Of two blocks, or one with itself: each vector's number of partners and a spanning set of links."""
    def run(table: pa.Table) -> pa.Table:
        here = table.column("here").to_numpy()
        mine = np.flatnonzero(here == table.column("left")[0].as_py())
        others = np.flatnonzero(here == table.column("right")[0].as_py())
        ids, copies = table.column("first_id").to_numpy(), table.column("copies").to_numpy()
        unit = unit_rows(table.column("embedding"))
        links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        same = len(mine) == len(ids)
        x = unit[mine]
        for rows, columns, near in tree_join(x, x if same else unit[others], cosine) if len(mine) and len(others) else ():
            rows, columns = mine[rows], others[columns]
            if same:
                near &= rows[:, None] != columns
            some = np.flatnonzero(near.any(1))
            rows, near = rows[some], near[some]
            links[rows] += near @ copies[columns]
            if not same:
                links[columns] += copies[rows] @ near
            for row, linked in zip(rows, near):
                met = group[columns[linked]]
                if (met != group[row]).any():
                    met = np.union1d(met, group[row])
                    group[np.isin(group, met)] = met[0]
        some = np.flatnonzero(links)
        return pa.table({"id": ids[some], "links": links[some], "near": ids[group[some]]})
    return run


def _nearest_cell(centres: dict[int, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            cell, away = np.zeros(len(size), np.int32), np.full(len(size), 2.0)
            for one in np.unique(size):
                if one in centres:
                    at = np.flatnonzero(size == one)
                    apart = chords(unit_rows(batch.column("embedding").take(pa.array(at))), centres[one])
                    cell[at], away[at] = apart.argmin(1), apart.min(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)], names=[*batch.schema.names, "cell", "away"])
    return run


def _spread_centres(unit: np.ndarray, count: int) -> np.ndarray:
    """Rows far from each other: each is the farthest from those before."""
    picked, apart = [0], chords(unit, unit[:1])[:, 0]
    while len(picked) < min(count, len(unit)):
        picked.append(int(apart.argmax()))
        apart = np.minimum(apart, chords(unit, unit[picked[-1:]])[:, 0])
    return unit[picked]


def embedding_links(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link every pair of vectors whose cosine, in double precision, is at least ``cosine``.

    vectors: ``vec_id`` long, ``embedding`` array of float or double; other columns are
    ignored. Returns a row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id that links reach, itself included) and
    ``kept`` (whether that is the vector itself).

    Vectors that are null, empty or zero, or hold null or non-finite components, link
    with nothing, and so do vectors of different lengths. Rows without vec_id count as
    no vector and get a null component. Repeated rows stay repeated and count once as a
    partner. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "embedding-links")
    prints = [F.xxhash64("embedding").alias("print_1"), F.xxhash64(F.lit(1), "embedding").alias("print_2")]
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    usable = F.expr("""vec_id IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))""")
    # Equal vectors are joined once, as one with a number of copies.
    distinct = scratch.keep(rows.where(usable).groupBy("vec_id", *prints).agg(F.first("embedding").alias("embedding"))
                            .groupBy("print_1", "print_2")
                            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
                            .withColumn("size", F.size("embedding")))

    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("first_id")).select("size", "embedding").limit(CENTRE_SAMPLE).toArrow()
    sizes = sample.column("size").to_numpy()
    count = min(MOST_CENTRES, max(1, total // (4 * BLOCK)))
    centres = {int(n): _spread_centres(unit_rows(sample.column("embedding").take(pa.array(np.flatnonzero(sizes == n)))), count) for n in np.unique(sizes)}
    joined = distinct.select("first_id", "copies", "embedding", "size")
    placed = scratch.keep(joined.mapInArrow(_nearest_cell(centres), StructType([*joined.schema, CELL, AWAY])))

    # The top of both trees: cells whose covering radii keep them apart never meet. At most MOST_CENTRES cells for each length.
    cells = {(r["size"], r["cell"]): r for r in placed.groupBy("size", "cell").agg(F.count("*").alias("n"), F.max("away").alias("reach")).collect()}
    most = math.sqrt(max(2 - 2 * cosine, 0)) + SLACK
    meetings = [(size, cell, other, -(-cells[size, cell]["n"] // BLOCK), -(-cells[n, other]["n"] // BLOCK))
                for size, cell in cells for n, other in cells if n == size
                and (size not in centres or chords(centres[size][[cell]], centres[size][[other]])[0, 0] <= cells[size, cell]["reach"] + cells[n, other]["reach"] + most)]
    meetings = spark.createDataFrame(meetings, "size int, cell int, other int, blocks long, other_blocks long")
    place = "shiftleft(bigint({}), 32) + {}"
    tasks = (placed.join(F.broadcast(meetings), ["size", "cell"])
             .withColumn("here", F.expr(place.format("cell", "pmod(xxhash64(first_id), blocks)")))
             .withColumn("block", F.explode(F.expr("sequence(0L, other_blocks - 1)")))
             .withColumn("there", F.expr(place.format("other", "block")))
             .select("size", "first_id", "copies", "embedding", "here", F.least("here", "there").alias("left"), F.greatest("here", "there").alias("right")))
    met = scratch.keep(tasks.groupBy("size", "left", "right").applyInArrow(_join_blocks(cosine), "id long, links long, near long"))

    groups = components(met.select(F.col("id").alias("a"), F.col("near").alias("b")), scratch)
    counts = met.groupBy("id").agg(F.sum("links").alias("links"))
    found = (distinct.select("print_1", "print_2", "first_id", "copies")
             .join(counts, distinct["first_id"] == counts["id"], "left").drop("id")
             .join(groups, distinct["first_id"] == groups["id"], "left")
             .select("print_1", "print_2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    marked = rows.select("vec_id", *[F.when(usable, p).alias(n) for p, n in zip(prints, ("print_1", "print_2"))])
    return (marked.join(found, ["print_1", "print_2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
