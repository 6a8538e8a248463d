"""Score how good documents are from statistics of their texts, learned from labelled ones.

Random Fourier features turn a ridge regression with a Gaussian kernel into a linear
one. Its normal equations are sums over rows: each partition adds up its own, and Spark
adds those. Isotonic regression then turns scores into shares of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickerpulse.llm import text_arrays as ta
from tickerpulse.llm.scratch import Scratch, ready_workers

#: Random features, the width of the kernel (in standard deviations of a statistic) and the ridge penalty per row.
FEATURES, WIDTH, PENALTY = 160, 4.0, 1e-4

#: Documents with at least this score count as good.
GOOD = 0.3

_CLASSES = ["upper", "lower", "digit", "blank", "line", "stop", "loud", "mark", "beyond"]
_CLASS = np.full(256, 7, np.uint8)
for _place, _bytes in enumerate([range(65, 91), range(97, 123), range(48, 58), b" \t", b"\n\r", b".,;:'\"-()", b"!?"]):
    _CLASS[list(_bytes)] = _place
_CLASS[0x80:] = 8
STATISTICS = [*_CLASSES, "log_bytes", "log_words", "word_bytes", "different_words", "word_again", "pair_again", "line_words", "marked_words"]


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; zeros for an empty one."""
    texts, sizes = len(offsets) - 1, np.diff(offsets)
    of_byte = np.repeat(np.arange(texts), sizes)
    classes = np.bincount(of_byte * 9 + _CLASS[data], minlength=9 * texts).reshape(texts, 9)
    starts, ends, first = ta.words(data, offsets, ta.SPACED)
    count = np.diff(first)
    doc = np.repeat(np.arange(texts), count)
    words = ta.hashes(data, starts, ends)

    def different(keys, docs):
        order = np.lexsort((keys, docs))
        new = np.ones(len(keys), bool)
        new[1:] = (keys[order][1:] != keys[order][:-1]) | (docs[order][1:] != docs[order][:-1])
        return np.bincount(docs[order][new], minlength=texts)

    pairs, whole = ta.rolling(words, first, 2)
    again = np.zeros(len(words), bool)
    again[:-1] = (words[1:] == words[:-1]) & whole[:-1]
    marked = np.isin(_CLASS[data[ends - 1]], (6, 7)) if len(ends) else np.zeros(0, bool)
    some = np.maximum(count, 1)
    return np.column_stack([
        classes / np.maximum(sizes, 1)[:, None], np.log1p(sizes), np.log1p(count), np.bincount(doc, ends - starts, texts) / some,
        different(words, doc) / some, np.bincount(doc, again, texts) / some, 1 - different(pairs[whole], doc[whole]) / np.maximum(count - 1, 1),
        np.log1p(count / (classes[:, 4] + 1)), np.bincount(doc, marked, texts) / some])


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end, data, offsets in ta.chunks(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(begin, end - begin), *map(pa.array, text_statistics(data, offsets).T)], names=["doc_id", *STATISTICS])


class Kernel(NamedTuple):
    """Maps statistics to random Fourier features, whose products approximate a Gaussian kernel."""

    mean: np.ndarray
    scale: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        directions = random.normal(0, 1 / WIDTH, (len(self.mean), FEATURES))
        shift = random.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((rows - self.mean) / self.scale, -10, 10)
        return np.column_stack([np.cos(scaled @ directions + shift) * np.sqrt(2 / FEATURES), np.ones(len(rows))])


class Model(NamedTuple):
    """A trained classifier: feature weights, and the share of good documents at points of the score."""

    kernel: Kernel
    weights: np.ndarray
    points: np.ndarray
    shares: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.interp(self.kernel.features(text_statistics(data, offsets)) @ self.weights, self.points, self.shares)


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in STATISTICS])


def _normal_equations(kernel: Kernel):
    """Each partition's sums of products of features, and of features and labels, for each half."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            rows, label, half = kernel.features(_rows(batch)), batch.column("label").to_numpy(), batch.column("half").to_numpy()
            for one in (0, 1):
                own = rows[half == one]
                sums[one] += own.T @ np.column_stack([own, label[half == one]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["cell", "total"])
    return run


def solve(sums: np.ndarray) -> np.ndarray:
    """Ridge weights from normal equations; the last feature is constant, so its first sum counts the rows."""
    return np.linalg.solve(sums[:, :-1] + max(sums[-1, -2], 1) * PENALTY * np.eye(len(sums)), sums[:, -1])


def isotonic(share: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The closest values that never fall, by pooling neighbours that do."""
    blocks: list[list[float]] = []
    for value, size in zip(share, weight):
        blocks.append([value, size, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, size, count = blocks.pop()
            last = blocks[-1]
            blocks[-1] = [(last[0] * last[1] + value * size) / (last[1] + size), last[1] + size, last[2] + count]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def _crossed_scores(kernel: Kernel, weights: np.ndarray):
    """Scores of rows by the weights for their half."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (kernel.features(_rows(batch)) * weights[batch.column("half").to_numpy()]).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(raw)], names=["label", "raw"])
    return run


def held_out(doc_id: Column) -> Column:
    """Whether the labels of a document are for testing only."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from all labelled documents that are not held out.

    docs: ``doc_id`` long, ``text`` string; labels: ``doc_id`` long, ``quality`` 0 or 1.
    Null labels are ignored; of several labels of a document the mean counts. If the
    labels are all alike or missing, the model scores everything 0.5.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(~held_out(F.col("doc_id")))
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.avg("quality").cast("double").alias("label")))
    learned = scratch.keep(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                           .mapInArrow(_statistics, "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS))
                           .join(known, "doc_id").withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2))))
    moments = learned.agg(*[f(name) for f in (F.avg, F.stddev_pop) for name in STATISTICS]).first()
    mean, scale = np.array([m or 0.0 for m in moments]).reshape(2, -1)
    kernel = Kernel(mean, np.where(scale > 0, scale, 1.0))

    sums = learned.mapInArrow(_normal_equations(kernel), "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    equations = np.zeros((2, FEATURES + 1, FEATURES + 2))
    equations.ravel()[sums.column("cell").to_numpy()] = sums.column("total").to_numpy()
    both = equations.sum(0)
    if not 0 < both[-1, -1] < both[-1, -2]:
        return Model(kernel, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    # Each half is scored by what the other taught, so that the calibration sees new rows.
    crossed = np.stack([solve(equations[1]), solve(equations[0])])
    bins = (learned.mapInArrow(_crossed_scores(kernel, crossed), "label double, raw double")
            .groupBy(F.round(F.least(F.greatest("raw", F.lit(-1.0)), F.lit(2.0)), 3).alias("bin"))
            .agg(F.avg("label").alias("share"), F.count("*").alias("rows")).orderBy("bin").toPandas())
    scratch.drop(learned)
    return Model(kernel, solve(both), bins["bin"].to_numpy(), isotonic(bins["share"].to_numpy(), bins["rows"].to_numpy()))


def add_quality(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, with all their columns but an old ``score``, and a column ``score``."""
    ready_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(data, offsets) for _, _, data, offsets in ta.chunks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))], names=[*batch.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(run, StructType([*docs.schema, StructField("score", DoubleType())]))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for quality.

    docs: ``doc_id`` long, ``text`` string; labels: ``doc_id`` long, ``quality`` 0 or 1;
    other columns are ignored. Only statistics of the text make a score. A fifth of the
    documents, by the CRC-32 of doc_id, is held out: their labels are never used.

    Returns a row per input row: ``doc_id``, ``held_out``, ``score`` from 0 to 1, the
    estimated share of label 1 among documents like it, and ``predicted``, 1 from a
    score of ``GOOD`` on.

    A null text counts as empty, and empty texts are scored. Repeated rows stay repeated.
    An empty table gives an empty result.
    """
    return (add_quality(docs.select("doc_id", F.col("text").cast("string")), train_quality(docs, labels))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")))
