"""Joins of near copies against brute force."""

import itertools
import random

import numpy as np
import pytest

from tickerpulse.llm.components import components
from tickerpulse.llm.embedding_pairs import embedding_links, tree_join
from tickerpulse.llm.ngram_join import COUNTED, KEY_PARTS, _candidate_keys, fragment_keys, ngram_components, ngram_sets, overlap_links, spanning_links
from tickerpulse.llm.scratch import Scratch
from tickerpulse.llm import text_arrays as ta

import pyarrow as pa
import pyarrow.compute as pc


def groups(pairs, ids):
    """Smallest id that each id reaches."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def ngrams(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def near_copies(seed, texts=12, copies=6):
    """Made-up texts in groups whose members differ in a few words."""
    draw, rows = random.Random(seed), []
    for _ in range(texts):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice([4, 12, 60, 200]))]
        for _ in range(copies):
            own = list(words)
            for _ in range(draw.randrange(len(words) // 20 + 2)):
                own[draw.randrange(len(own))] = f"x{draw.randrange(50)}"
            rows.append((len(rows) * 3 + 1, " ".join(own)))
    return rows


def test_components_of_a_path_a_star_and_a_lone_pair(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, 100 + n) for n in range(1, 30)] + [(201, 200), (7, 7), (None, 3)]
    found = components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test"))
    assert {tuple(r) for r in found.collect()} == {(n, 0) for n in range(41)} | {(n, 100) for n in range(100, 130)} | {(200, 200), (201, 200)}


def test_a_component_with_most_ids_is_split_over_tasks(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    before = {name: spark.conf.get(name, None) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        star = spark.range(1, 400_001, numPartitions=8).selectExpr("0L AS a", "id AS b")
        pairs = spark.range(100_000, 100_400, 2).selectExpr("id AS a", "id + 1 AS b")
        found = components(star.union(pairs), Scratch(spark, "test"))
        assert sum(row["component"] == 0 for row in found.collect()) == 400_001
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_similar_sets_share_a_fragment():
    rows = near_copies(5, texts=60)
    data, offsets = ta.text_bytes(pa.array([text for _, text in rows]))
    grams, first = ngram_sets(data, offsets, 3)
    for percent, left_out in itertools.product((80, 90), (0, 0.5, 1)):
        keys, sets = fragment_keys(grams, first, percent, np.random.default_rng(1).random(COUNTED) < left_out)
        of = [set(keys[sets == n].tolist()) for n in range(len(rows))]
        linked = overlap_links(grams, first, percent)
        assert linked.sum() > len(rows)
        assert all(of[a] & of[b] for a, b in np.argwhere(linked))


def test_each_part_holds_its_share_of_the_fragment_keys():
    rows = near_copies(5, texts=60)
    batch = pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows]), pa.array([text for _, text in rows])], names=["doc_id", "text"])
    parts = [next(_candidate_keys(3, 80, np.zeros(0, int), part)(iter([batch]))) for part in range(KEY_PARTS)]
    keys = [set(part.filter(pc.equal(part["doc_id"], part["near"]))["key"].to_pylist()) for part in parts]
    assert not set.intersection(*keys) and max(map(len, keys)) < 1.2 * sum(map(len, keys)) / KEY_PARTS


def test_ngram_components_equal_brute_force(spark):
    rows = near_copies(1) + [(1001, None), (1002, ""), (1003, " \n"), (1004, "One"), (1005, "one"), (1006, "one two"), (1007, "é" * 9000), (1007, "é" * 9000), (None, "one")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component_id string, near long").repartition(3)
    for size, percent in ((3, 90), (5, 80)):
        known = [(i, ngrams(t, size)) for i, t in rows if i is not None]
        pairs = [(a, b) for (a, x), (b, y) in itertools.combinations(known, 2) if x and 100 * len(x & y) >= percent * len(x | y)]
        label = groups(pairs, [i for i, _ in known])
        want = sorted([(i, len(s), label[i]) for i, s in known] + [(-1, 1, 1004)])
        assert sorted((r[0] or -1, r[1], r[2]) for r in ngram_components(docs, size, percent).collect()) == want


def test_ngram_components_of_nothing(spark):
    assert ngram_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_groups_are_joined_by_blocks(spark, monkeypatch):
    monkeypatch.setattr("tickerpulse.llm.ngram_join.BLOCK_DOCS", 5)
    rows = near_copies(9, texts=3, copies=30)
    pairs = [(a, b) for (a, x), (b, y) in itertools.combinations([(i, ngrams(t, 3)) for i, t in rows], 2) if 100 * len(x & y) >= 90 * len(x | y)]
    found = ngram_components(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == groups(pairs, [i for i, _ in rows])


def test_spanning_links_join_what_the_matrix_joins():
    linked = np.random.default_rng(2).random((60, 60)) < 0.02
    linked |= linked.T
    moved, root = spanning_links(linked)
    want = groups(np.argwhere(linked).tolist(), range(60))
    assert {n: int(r) for n, r in enumerate(root)} == want and set(moved) == {n for n in want if want[n] != n}


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tickerpulse.llm.embedding_pairs.BLOCK", 15)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 8))
    vectors = [(n, (centres[n % 12] * draw.uniform(0.1, 9) + draw.normal(size=8) * 0.25).tolist()) for n in range(150)]
    vectors += [(200, vectors[0][1]), (201, vectors[0][1]), (202, [1e200] * 8), (203, [1e-200] * 8)]
    odd = [(300, None), (301, []), (302, [0.0] * 8), (303, [float("nan")] * 8), (304, [None, 1.0]), (305, [1.0, float("inf")]), (306, [1.0]), (307, [2.0])]
    rows = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "vec_id long, embedding array<double>, size string")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embedding_links(rows, 0.95).collect()}

    unit = np.array([np.array(v) / max(map(abs, v)) for _, v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids = [i for i, _ in vectors]
    pairs = [(ids[a], ids[b]) for a, b in np.argwhere(np.triu(unit @ unit.T >= 0.95, 1))] + [(306, 307)]
    label = groups(pairs, ids + [i for i, _ in odd])
    assert found == {i: (sum(i in p for p in pairs), low, low == i) for i, low in label.items()}


@pytest.mark.parametrize("groups_of_vectors", [1, 40, 2500])
def test_tree_join_finds_every_pair_on_either_side_of_the_threshold(groups_of_vectors):
    draw = np.random.default_rng(3)

    def unit(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    # Made-up groups with cosines around 0.95, and pairs planted a hair above and below it.
    x = unit(np.repeat(unit(draw.normal(size=(groups_of_vectors, 64))), 2500 // groups_of_vectors, 0) + draw.normal(size=(2500 // groups_of_vectors * groups_of_vectors, 64)) * 0.02)
    aside = draw.normal(size=(100, 64))
    aside = unit(aside - (aside * x[:100]).sum(1, keepdims=True) * x[:100])
    cosine = 0.95 + np.where(np.arange(100) % 2, 1e-9, -1e-9)[:, None]
    y = np.concatenate([x[:100] * cosine + aside * np.sqrt(1 - cosine ** 2), x[::3]])
    for one, other in ((x, y), (x, x)):
        found = np.zeros((len(one), len(other)), bool)
        for rows, columns, near in tree_join(one, other, 0.95):
            found[np.ix_(rows, columns)] |= near
        sure = np.abs(one @ other.T - 0.95) > 1e-13
        assert (found == (one @ other.T >= 0.95))[sure].all() and found.any()
    assert found.all() == (groups_of_vectors == 1 and (x @ x.T >= 0.95).all())
