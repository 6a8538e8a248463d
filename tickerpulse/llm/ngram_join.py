"""Documents whose sets of word n-grams nearly agree (Jaccard similarity), over whole texts.

The n-grams of the corpus have one global order, that of their hashes. It is cut
into fragments. Two sets that are similar enough differ in fewer n-grams than
there are fragments, so some fragment is the same in both: documents that share one
are candidates. N-grams that very many documents hold, such as those of a common
notice, are left out of the fragments: two sets differ no more without them. Within groups of candidates, overlaps are counted fragment by
fragment and summed for every pair, which gives the exact similarity.

Only spanning links leave a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerpulse.llm import text_arrays as ta
from tickerpulse.llm.components import components
from tickerpulse.llm.scratch import Scratch

#: Documents, and n-grams of documents, that one block of a candidate group holds at most, on average.
BLOCK_DOCS, BLOCK_NGRAMS = 400, 2_000_000
#: N-grams of a fragment while overlaps are counted.
FRAGMENT = 4096
#: N-grams are counted by this many hash values; those in so large a share of documents are left out of fragments.
COUNTED, COMMON = 1 << 20, 0.003
#: Fragment keys take more room than the texts, so they are compared in so many parts, one after the other.
KEY_PARTS = 2


def ngram_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ordered by text and hash, and each text's place in them.

    A text with fewer words than ``size`` has its whole word sequence as its one n-gram.
    """
    starts, ends, first = ta.words(data, offsets, ta.SPACED)
    word = ta.hashes(data, starts, ends)
    grams, whole = ta.rolling(word, first, size)
    counts = np.diff(first)
    for short in range(1, size):
        if len(at := first[:-1][counts == short]):
            grams[at] = ta.rolling(word, first, short)[0][at]
            whole[at] = True
    doc = np.repeat(np.arange(len(counts)), counts)[whole]
    grams = grams[whole]
    order = np.lexsort((grams, doc))
    doc, grams = doc[order], grams[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (grams[1:] != grams[:-1])
    doc, grams = doc[new], grams[new]
    return grams, np.searchsorted(doc, np.arange(len(counts) + 1))


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Lower bounds of set sizes; two similar sets lie in the same class or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array([*bounds, bounds[-1] * 100 // percent + 1])


def spare_fragments(size: np.ndarray, most_different: np.ndarray) -> np.ndarray:
    """Fragments beyond those that the similarity needs, for sets of a size: about as many as may be empty by chance.

    Similar sets then share a fragment that isn't empty, unless more than these are; only such sets need keys for
    empty fragments, which unlike sets have in common too.
    """
    spare = np.full(len(size), 2)
    for _ in range(12):
        pieces = most_different + 1 + spare
        empty = pieces * np.exp(-size / pieces)
        spare = np.minimum(np.ceil(empty + 4 * np.sqrt(empty)).astype(int) + 1, most_different + 2)
    return spare


def fragment_keys(grams: np.ndarray, first: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each fragment of each set, and the set it is from; similar sets share a key at least.

    Sets are cut for their own size class and for the one below, where they may be the larger of a pair.
    common: marks the hash values of n-grams to leave out; any will do that are the same for all sets.
    """
    sizes = np.diff(first)
    if not len(grams):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rare = ~common[(grams & np.uint64(COUNTED - 1)).astype(np.int64)]
    grams, first = grams[rare], np.concatenate([[0], np.cumsum(rare)])[first]
    bounds = size_classes(percent, int(sizes.max()))
    own = np.searchsorted(bounds, sizes, "right") - 1
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(ta.mix(grams), out=sums[1:])
    keys, sets = [], []
    for below in (0, 1):
        size_class = own - below
        most_different = (bounds[np.maximum(size_class, 0) + 1] - 1) * (100 - percent) // percent
        spare = spare_fragments(bounds[np.maximum(size_class, 0)], most_different)
        pieces = np.where(most_different > 0, most_different + 1 + spare, 1 - below)
        pieces[(size_class < 0) | (sizes == 0)] = 0
        base = np.concatenate([[0], np.cumsum(pieces)])
        doc = np.repeat(np.arange(len(sizes)), np.diff(first))
        used = pieces[doc] > 0
        piece = base[doc] + (((grams >> np.uint64(32)) * pieces[doc].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        filled = np.bincount(piece[used], minlength=base[-1])
        owner = np.repeat(np.arange(len(sizes)), pieces)
        before = np.concatenate([[0], np.cumsum(filled)])
        at = first[owner] + before[:-1] - before[base[owner]]
        number = np.arange(base[-1]) - base[owner]
        label = ta.mix((size_class[owner].astype(np.uint64) << np.uint64(32)) + number.astype(np.uint64))
        empty = filled == 0
        many_empty = np.bincount(owner[empty], minlength=len(sizes)) >= pieces - most_different
        take = ~empty | many_empty[owner]
        keys.append(ta.mix(sums[at + filled] - sums[at] + label)[take])
        sets.append(owner[take])
    return np.concatenate(keys), np.concatenate(sets)


def _summaries(size: int):
    """Per document: the number of its n-grams and a 128-bit fingerprint of the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in ta.chunks(batch.column("text")):
                grams, first = ngram_sets(data, offsets, size)
                prints = []
                for salt in (1, 2):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ta.mix(grams + np.uint64(salt)))])
                    prints.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, end - begin), pa.array(np.diff(first)), *map(pa.array, prints)],
                    names=["doc_id", "n_shingles", "print_1", "print_2"])
    return run


def _frequent(size: int):
    """Hash values of n-grams that a large share of a partition's documents hold, with their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs = np.zeros(COUNTED, np.int64), 0
        for batch in batches:
            docs += len(batch)
            for _, _, data, offsets in ta.chunks(batch.column("text")):
                grams, _ = ngram_sets(data, offsets, size)
                counts += np.bincount((grams & np.uint64(COUNTED - 1)).astype(np.int64), minlength=COUNTED)
        at = np.flatnonzero(counts >= max(2, COMMON * docs))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["value", "docs"])
    return run


def _candidate_keys(size: int, percent: int, frequent: np.ndarray, part: int):
    """Fragment keys of each document that belong to one of ``KEY_PARTS`` parts. Of documents in one batch that share a key, the first keeps it;
    the others name that document as ``near`` once, so that a common fragment stays a small group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros(COUNTED, bool)
        common[frequent] = True
        for batch in batches:
            keys, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for begin, end, data, offsets in ta.chunks(batch.column("text")):
                key, doc = fragment_keys(*ngram_sets(data, offsets, size), percent, common)
                here = key % np.uint64(KEY_PARTS) == part
                keys.append(key[here])
                docs.append(doc[here] + begin)
            key, doc = np.concatenate(keys), np.concatenate(docs)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[doc]
            order = np.lexsort((ids, key))
            key, ids = key[order], ids[order]
            new = np.ones(len(key), bool)
            new[1:] = key[1:] != key[:-1]
            near = ids[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
            pairs = np.unique(np.stack([ids[~new], near[~new]], 1), axis=0)
            own = ta.mix(ta.mix(pairs[:, 0].astype(np.uint64)) + pairs[:, 1].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([key[new], own]).view(np.int64)), pa.array(np.concatenate([ids[new], pairs[:, 0]])),
                 pa.array(np.concatenate([near[new], pairs[:, 1]]))], names=["key", "doc_id", "near"])
    return run


def overlap_links(grams: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Which sets are similar, as a square matrix: overlaps are counted for one fragment at a time and summed."""
    sizes = np.diff(first)
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, column, uses = np.unique(grams, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    column, row = (np.cumsum(uses > 1) - 1)[column[shared]], row[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    overlap = np.zeros((len(sizes), len(sizes)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT):
        begin, end = np.searchsorted(column, [low, low + FRAGMENT])
        rows, local = np.unique(row[begin:end], return_inverse=True)
        part = np.zeros((len(rows), FRAGMENT), np.float32)
        part[local, column[begin:end] - low] = 1
        overlap[np.ix_(rows, rows)] += part @ part.T
    overlap = overlap.astype(np.int64)
    return (100 * overlap >= percent * (sizes[:, None] + sizes - overlap)) & (overlap > 0)


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same rows as the matrix does: each row with the first of its component."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] < 0:
            root[start], edge = start, np.array([start])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(0) & (root < 0))
                root[edge] = start
    return np.flatnonzero(root != np.arange(len(root))), root


def _block_links(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        data, offsets = ta.text_bytes(table.column("text"))
        parts, counts = [], []
        for _, _, some, at in ta.chunks(table.column("text")):
            grams, first = ngram_sets(some, at, size)
            parts.append(grams)
            counts.append(np.diff(first))
        first = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        moved, root = spanning_links(overlap_links(np.concatenate(parts), first, percent))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})
    return run


def ngram_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that chains of similar n-gram sets connect.

    docs: ``doc_id`` long, ``text`` string; other columns are ignored. Words are runs
    between white space, with A-Z as a-z. Two documents link if their sets of
    ``size``-word n-grams have ``100 * intersection >= percent * union``; a text with
    fewer words has its word sequence as its one n-gram.

    Returns a row per input row: ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest doc_id that links reach, itself included.

    A null, empty or blank text has no n-grams and links with nothing. A row without
    doc_id takes the component of equal texts, or null. Repeated rows stay repeated.
    An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = scratch.keep(texts.mapInArrow(_summaries(size), "doc_id long, n_shingles long, print_1 long, print_2 long"))
    same = ["n_shingles", "print_1", "print_2"]
    firsts = scratch.keep(sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("first_id")))

    # At most COUNTED values.
    frequent = (texts.mapInArrow(_frequent(size), "value long, docs long").groupBy("value").agg(F.sum("docs").alias("docs"))
                .where(F.col("docs") >= max(2, COMMON * sets.count())).select("value").toArrow().column("value").to_numpy())
    nearest = F.min("doc_id").over(Window.partitionBy("key"))
    candidates = []
    for part in range(KEY_PARTS):
        keys = texts.where("doc_id IS NOT NULL").mapInArrow(_candidate_keys(size, percent, frequent, part), "key long, doc_id long, near long")
        pairs = keys.select(F.col("doc_id").alias("a"), F.when(F.col("near") != F.col("doc_id"), F.col("near")).otherwise(nearest).alias("b"))
        candidates.append(scratch.keep(pairs.where("a != b").distinct()))
    groups = components(reduce(DataFrame.union, candidates), scratch)
    scratch.drop(*candidates)

    # One document of each set, in groups that hold different sets. The sizes are written, so that
    # Spark can split the join of a group that holds most documents.
    members = scratch.keep(groups.join(firsts, groups["id"] == firsts["first_id"]).groupBy("component")
                           .agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("ngrams")).where("docs > 1")
                           .select("component", F.ceil(F.greatest(F.col("docs") / BLOCK_DOCS, F.col("ngrams") / BLOCK_NGRAMS)).alias("blocks")))
    members = groups.join(members, "component").join(firsts.select(F.col("first_id").alias("id")), "id")
    rows = scratch.keep(texts.join(members, texts["doc_id"] == members["id"])
                        .select("doc_id", "text", "component", "blocks", F.expr("pmod(xxhash64(doc_id), blocks)").alias("block")))

    def linked(tasks: DataFrame) -> DataFrame:
        return scratch.keep(tasks.groupBy("component", "left", "right").applyInArrow(_block_links(size, percent), "a long, b long"))

    # Each block meets the first one of its group, which joins most of a large group.
    hubs = rows.select("*", F.explode(F.expr("IF(block = 0 AND blocks > 1, sequence(1L, blocks - 1), array(block))")).alias("right"))
    links = linked(hubs.withColumn("left", F.lit(0)))
    # What stays outside the largest part of its group then meets all blocks.
    several = rows.where("blocks > 1").select("doc_id", "component", "blocks", "block")
    if not several.isEmpty():
        joined = components(links, scratch)
        parts = scratch.keep(several.withColumnRenamed("component", "of")
                             .join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                             .select("doc_id", "of", "blocks", "block", F.coalesce("component", "doc_id").alias("part")))
        largest = (parts.groupBy("of", "part").agg(F.count("*").alias("n"))
                   .groupBy("of").agg(F.max_by("part", F.struct("n", "part")).alias("largest")))
        outside = parts.join(largest, "of").where("part != largest").select("doc_id", "of", "blocks")
        stray_blocks = outside.groupBy("of").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("strays"))
        outside = outside.join(stray_blocks, "of").select(
            "doc_id", F.col("of").alias("component"), F.expr("pmod(xxhash64(doc_id, 1), strays)").alias("left"),
            F.explode(F.expr("sequence(0L, blocks - 1)")).alias("right"))
        met = rows.join(stray_blocks.withColumnRenamed("of", "component"), "component").select(
            "doc_id", "component", F.explode(F.expr("sequence(0L, strays - 1)")).alias("left"), F.col("block").alias("right"))
        tasks = met.union(outside.select("doc_id", "component", "left", "right")).distinct()
        links = links.union(linked(tasks.join(rows.select("doc_id", "text"), "doc_id")))

    found = components(links, scratch)
    classes = firsts.join(found, firsts["first_id"] == found["id"], "left").select(*same, F.coalesce("component", "first_id").alias("class_id"))
    return sets.join(classes, same, "left").select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("component_id"))
