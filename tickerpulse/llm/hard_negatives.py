"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

For an anchor and each of its positives (the most similar rows of its label), the
negatives are the most similar rows of other labels whose score lies in a window below
the positive's.

Rows are dealt to blocks. In a block, each dimension has a list of the rows sorted by
that component. An anchor reads all lists at once, each from the end where its own
component makes products large, and scores every row it meets by all its components. No
row still unmet can score more than the sum of the products that the lists have reached;
once that threshold is below the last place of every window, the block has nothing more
to give.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm.scratch import Scratch

#: Rows and anchors of a block, on average at most.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 1024
#: Whole components are held within this size, so that a hundredfold score of up to 256 of them fits 64 bits.
LARGEST = 2 ** 24
#: Places of each list read before the threshold is first looked at; then twice as many, and so on.
FIRST_READ = 16
ANY_SCORE = 2 ** 62

HITS = "anchor_id long, window_id long, window_score long, vec_id long, score long"


def whole_rows(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers: 256 times each component, rounded down."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(256 * values), -LARGEST, LARGEST).astype(np.int64).reshape(len(column), -1)


class SortedLists:
    """The rows of a block, with a list of them for each dimension sorted by that component.

    longest: the greatest squared length of these rows and of all anchors that will ask.
    """

    def __init__(self, rows: np.ndarray, longest: int):
        # Sums of products stay exact in the smallest of these types that holds them.
        self.rows = rows.astype(np.float32 if longest < 2 ** 24 else np.float64 if longest < 2 ** 53 else np.int64)
        self.order = np.argsort(rows, axis=0, kind="stable").T.astype(np.int32)
        self.values = np.sort(rows, axis=0).T

    def search(self, anchor: np.ndarray, allowed: np.ndarray, lowest: np.ndarray, highest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and their scores: among them, for each window of scores, its ``k`` best allowed rows and all ties with them."""
        n, up, down = len(self.rows), np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        own, met = anchor.astype(self.rows.dtype), np.zeros(n, bool)
        found, scores, read = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while read < n:
            end = min(max(FIRST_READ, 2 * read), n)
            new = np.full(n, end == n)  # a list read to its end has shown every row
            new[self.order[up, n - end:n - read]] = True
            new[self.order[down, read:end]] = True
            new &= ~met
            met |= new
            rows, read = np.flatnonzero(new & allowed), end
            found, scores = np.concatenate([found, rows]), np.concatenate([scores, (self.rows[rows] @ own).astype(np.int64)])
            threshold = int(self.values[up, n - end] @ anchor[up] + self.values[down, end - 1] @ anchor[down])
            if all(threshold < low or threshold < high and np.count_nonzero((scores > threshold) & (scores <= high)) >= k
                   for low, high in zip(lowest.tolist(), highest.tolist())):
                break
        return found, scores


def _search_block(k: int, same_label: bool):
    """The best rows of one block for every window of the anchors that meet it."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            vectors, asking = whole_rows(rows.column("embedding")), whole_rows(anchors.column("embedding"))
            lists = SortedLists(vectors, int(max((vectors ** 2).sum(1).max(), (asking ** 2).sum(1).max())))
            ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            for anchor, anchor_id, label, windows in zip(asking, *(anchors.column(c).to_pylist() for c in ("vec_id", "label", "windows"))):
                allowed = (ids != anchor_id) & ((labels == label) == same_label)
                low, high = (np.array([w[c] for w in windows], np.int64) for c in ("lowest", "highest"))
                found, scores = lists.search(anchor, allowed, low, high, k)
                for window in windows:
                    inside = np.flatnonzero((scores >= window["lowest"]) & (scores <= window["highest"]))
                    best = inside[np.lexsort((ids[found[inside]], -scores[inside]))[:k]]
                    out += [(anchor_id, window["id"], window["score"], *hit) for hit in zip(ids[found[best]].tolist(), scores[best].tolist())]
        return pa.table({c.split()[0]: pa.array(values, pa.int64()) for c, values in zip(HITS.split(", "), zip(*out) if out else [[]] * 5)})
    return run


def best_in_windows(anchors: DataFrame, rows: DataFrame, keys: list[str], k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of each window of each anchor, with their ``rank``; ties go to the smaller vec_id.

    Anchors meet the rows that agree in ``keys``. Both sides are cut into blocks by a hash
    of their id, so that no task grows with the tables or with a frequent label.
    """
    def blocks(table, name, most):
        return table.groupBy(*keys).agg(F.ceil(F.count("*") / most).alias(name))

    grid = blocks(anchors, "anchor_blocks", BLOCK_ANCHORS).join(blocks(rows, "row_blocks", BLOCK_ROWS), keys)

    def dealt(table, own, other):
        return (table.join(grid, keys).withColumn(f"{own}_block", F.pmod(F.xxhash64("vec_id"), f"{own}_blocks"))
                .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)))
                .select(*table.columns, "anchor_block", "row_block").groupBy(*keys, "anchor_block", "row_block"))

    hits = dealt(anchors, "anchor", "row").cogroup(dealt(rows, "row", "anchor")).applyInArrow(_search_block(k, same_label), HITS)
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score between two percentages of the positive.

    vectors: ``vec_id`` long, ``label``, ``embedding`` array of float or double; other
    columns are ignored. is_anchor: which rows are anchors. Scores are inner products of
    the vectors' components times 256, rounded down. Higher scores come first, ties by
    vec_id. An anchor's positives are the first ``positives`` other rows of its label.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1, at most ``negatives``),
    ``negative_id``, ``positive_score`` and ``negative_score``. A positive without
    negatives gives no row, and so does one with a score below 0, whose window is empty.

    Rows take no part if vec_id, label or vector is null, or the vector is empty or holds
    null or non-finite components. Vectors of different lengths never meet. Components
    beyond 65,536 count as that. Of rows that share a vec_id, the first by label and
    vector counts. An empty table gives an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    usable = F.expr("""vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))""")
    rows = scratch.keep(vectors.select(F.col("vec_id").cast("long"), "label", "embedding").where(usable)
                        .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
                        .select("vec_id", "row.*", F.size("row.embedding").alias("size")))
    anchors = scratch.keep(rows.where(is_anchor))

    def window(number, score, low, high):
        return F.struct(number.alias("id"), score.alias("score"), low.alias("lowest"), high.alias("highest"))

    none, every = F.lit(0).cast("long"), F.lit(ANY_SCORE)
    near = best_in_windows(anchors.withColumn("windows", F.array(window(none, none, -every, every))), rows, ["size", "label"], positives, True)
    score = F.col("score")
    below = window(F.col("vec_id"), score, F.ceil(score * lowest / F.lit(100).cast("decimal(3,0)")).cast("long"),
                   F.floor(score * highest / F.lit(100).cast("decimal(3,0)")).cast("long"))
    windows = scratch.keep(near.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(below).alias("windows")))
    asking = anchors.join(windows, anchors["vec_id"] == windows["anchor_id"]).drop("anchor_id")
    return (best_in_windows(asking, rows, ["size"], negatives, False)
            .select("anchor_id", F.col("window_id").alias("positive_id"), F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"),
                    F.col("window_score").alias("positive_score"), F.col("score").alias("negative_score")))
