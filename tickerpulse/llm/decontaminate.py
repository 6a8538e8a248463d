"""Find benchmark items inside documents, also where words were changed.

An item may differ from its copy by an error budget, a share of its words. Cut into one
piece more than that, at least one piece stands unchanged in every copy. So exact hits
of the pieces' first words give all candidates, and Myers' bit-parallel algorithm, with
words as its letters, gives the edit distance around each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm import text_arrays as ta
from tickerpulse.llm.scratch import Scratch

#: Bytes of item texts that go to every task at once; a larger benchmark takes several passes.
ITEM_BYTES = 8_000_000
#: Words of a piece that have to hit.
PROBE = 5
_FILTER = 1 << 20


def item_probes(words: np.ndarray, share: float) -> tuple[int, int, list[int]]:
    """The error budget of an item, the words of a probe, and where its pieces start."""
    errors = int(len(words) * share)
    return errors, min(PROBE, len(words) // (errors + 1)), [piece * len(words) // (errors + 1) for piece in range(errors + 1)]


def closest(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and where the first such part ends (Myers, 1999)."""
    size = len(pattern)
    match: dict[int, int] = {}
    for place, word in enumerate(pattern.tolist()):
        match[word] = match.get(word, 0) | 1 << place
    full, last = (1 << size) - 1, 1 << size - 1
    more, less, distance = full, 0, size
    best = size, 0
    for place, word in enumerate(text.tolist()):
        equal = match.get(word, 0)
        across = (((equal & more) + more) ^ more) | equal
        equal |= less
        up, down = less | (full & ~(across | more)), more & across
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1, down << 1
        more, less = (down | (full & ~(equal | up))) & full, up & equal
        if distance < best[0]:
            best = distance, place + 1
    return best


class Probes:
    """The pieces of all items, to look up by the hash of their first words."""

    def __init__(self, items: list[tuple[int, str]], share: float):
        data, offsets = ta.text_bytes(pa.array([text for _, text in items], pa.string()))
        starts, ends, first = ta.words(data, offsets, ta.ALPHANUMERIC, split=True)
        hashes = ta.hashes(data, starts, ends)
        self.ids = [item for item, _ in items]
        self.words = [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
        self.errors = np.zeros(len(items), np.int64)
        places: dict[int, list[tuple[int, int]]] = {}
        for item, words in enumerate(self.words):
            if len(words):
                self.errors[item], size, pieces = item_probes(words, share)
                places.setdefault(size, []).extend((item, at) for at in pieces)
        self.tables = {}
        for size, found in places.items():
            keys = ta.rolling(hashes, first, size)[0]
            item, at = np.array(found).T
            key = keys[first[item] + at]
            order = np.argsort(key, kind="stable")
            near = np.zeros(_FILTER, bool)
            near[(key % np.uint64(_FILTER)).astype(np.int64)] = True
            self.tables[size] = near, key[order], item[order], at[order]

    def hits(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Rows of text, item, and the word where the item would start."""
        found = [np.zeros((0, 3), np.int64)]
        for size, (near, keys, items, places) in self.tables.items():
            grams, whole = ta.rolling(hashes, first, size)
            at = np.flatnonzero(near[(grams & np.uint64(_FILTER - 1)).astype(np.int64)] & whole)
            low, high = np.searchsorted(keys, grams[at]), np.searchsorted(keys, grams[at], "right")
            count = high - low
            probe = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            word = np.repeat(at, count)
            found.append(np.stack([np.searchsorted(first, word, "right") - 1, items[probe], word - places[probe]], 1))
        return np.unique(np.concatenate(found), axis=0)


def _leaks(items: list[tuple[int, str]], share: float, clean: bool = False):
    """The leaks in each batch, or the rows without any."""
    built: list[Probes] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not built:
            built.append(Probes(items, share))
        probes, = built
        for batch in batches:
            ids, rows, leaky = batch.column("doc_id").to_pylist(), [], np.zeros(len(batch), bool)
            for begin, _, data, offsets in ta.chunks(batch.column("text")):
                starts, ends, first = ta.words(data, offsets, ta.ALPHANUMERIC, split=True)
                hashes = ta.hashes(data, starts, ends)
                hits = probes.hits(hashes, first)
                slack = probes.errors[hits[:, 1]]
                new = np.ones(len(hits), bool)  # starts within the budget of each other are one candidate
                new[1:] = (hits[1:, :2] != hits[:-1, :2]).any(1) | (np.diff(hits[:, 2]) > 2 * slack[1:] + 1)
                best: dict[tuple[int, int], tuple[int, int]] = {}
                groups = np.append(np.flatnonzero(new), len(hits))
                for a, b in zip(groups[:-1], groups[1:]):
                    text, item, start = hits[a].tolist()
                    words, errors = probes.words[item], int(probes.errors[item])
                    low = max(int(first[text]), start - errors)
                    distance, end = closest(words, hashes[low:min(int(first[text + 1]), int(hits[b - 1, 2]) + len(words) + errors)])
                    if distance <= errors:
                        found = distance, low + end - int(first[text])
                        best[text, item] = min(found, best.get((text, item), found))
                leaky[[begin + text for text, _ in best]] = True
                rows += [(ids[begin + text], probes.ids[item], distance, len(probes.words[item]), end) for (text, item), (distance, end) in best.items()]
            yield batch.filter(pa.array(~leaky)) if clean else pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], names=["doc_id", "item_id", "edits", "item_words", "end_word"])
    return run


def item_passes(benchmark: DataFrame) -> Iterator[tuple[list[tuple[int, str]], bool]]:
    """All different items of a benchmark, in groups small enough to send to every task, and whether more follow."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL").distinct()
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    for number in range(passes):
        group = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        yield [tuple(row) for row in group.collect()], number + 1 < passes


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.2) -> DataFrame:
    """Find every benchmark item that stands in a document with at most ``share`` of its words edited.

    docs: ``doc_id`` long, ``text`` string; benchmark: ``item_id`` long, ``text`` string;
    other columns are ignored. Words are runs of ASCII letters (A-Z as a-z), digits and
    characters beyond ASCII; in scripts written without blanks, such as Chinese, Japanese
    and Thai, each character is a word. Returns a row per document row and item found: ``doc_id``,
    ``item_id``, ``edits`` (words inserted, deleted or changed), ``item_words`` and
    ``end_word`` (words of the document up to the end of the best place, the first of equals).

    A large benchmark takes several passes over the documents. The results of each are
    written before the items of the next are read, so memory holds those of one pass.
    Null, empty and wordless texts and items match nothing. Repeated document rows give
    repeated results, repeated items count once. Empty tables give an empty result.
    """
    scratch = Scratch(docs.sparkSession, "leaks")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = []
    for items, more in item_passes(benchmark):
        leaks = texts.mapInArrow(_leaks(items, share), "doc_id long, item_id long, edits long, item_words long, end_word long")
        found.append(scratch.keep(leaks) if more else leaks)
    return reduce(DataFrame.union, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.2) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which ``find_leaks`` finds no item.

    Rows with null or empty texts stay, and so do repeated rows. Each pass over a large
    benchmark reads what the one before it kept.
    """
    scratch = Scratch(docs.sparkSession, "clean")
    for items, more in item_passes(benchmark):
        clean = docs.mapInArrow(_leaks(items, share, clean=True), docs.schema)
        if more:
            clean = scratch.keep(clean)
            scratch.drop(docs)
        docs = clean
    return docs
