"""Hard negatives, conversation prefixes and whole packing against brute force."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerpulse.llm import hard_negatives as mining
from tickerpulse.llm.bin_packing import Plan, pack_whole
from tickerpulse.llm.lower_words import LowerWordEncoder
from tickerpulse.llm.prefix_trie import SpillingQueue, prefix_trie
from tickerpulse.llm.tokens import tokenizer_file

VECTORS = "vec_id long, label int, embedding array<double>, score string"


def plain_negatives(rows, positives, negatives):
    """rows: vec_id -> (label, vector); anchors are the ids that 4 divides."""
    whole = {i: np.floor(256 * np.clip(np.array(v), -2**16, 2**16)).astype(int) for i, (_, v) in rows.items()}
    out = set()
    for a in (i for i in rows if i % 4 == 0):
        ranked = sorted((-int(whole[a] @ whole[i]), i) for i in rows if i != a and len(whole[i]) == len(whole[a]))
        for score, p in [(-s, i) for s, i in ranked if rows[i][0] == rows[a][0]][:positives]:
            below = [(i, -s) for s, i in ranked if rows[i][0] != rows[a][0] and 30 * score <= -100 * s <= 90 * score]
            out |= {(a, p, n, i, score, s) for n, (i, s) in enumerate(below[:negatives], 1)}
    return out


@pytest.mark.parametrize("block", [7, 8192])
def test_hard_negatives_equal_a_full_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", block)
    draw = np.random.default_rng(2)
    # Few distinct values, so that many scores tie; some very large ones and some shorter vectors.
    rows = {i: (i % 3, (draw.integers(-2, 4, 5 if i % 11 else 3) / 4).tolist()) for i in range(150)}
    rows |= {200: (0, [3e9, -1e5, 0.0, 0.0, 0.0]), 201: (0, [0.0] * 5), 203: (1, [1e5, 0.0, 0.0, 0.0, 1.0])}
    odd = [(None, 1, [1.0] * 5), (300, None, [1.0] * 5), (304, 1, None), (308, 1, [1.0, None, 0.0, 0.0, 0.0]), (312, 1, [float("nan")] * 5), (316, 1, []),
           (320, 1, [float("inf")] * 5), (0, *rows[0])]
    table = spark.createDataFrame([(i, *r, "x") for i, r in rows.items()] + [(*r, "x") for r in odd], VECTORS)
    found = mining.hard_negatives(table, F.col("vec_id") % 4 == 0, positives=3, negatives=4)
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain_negatives(rows, 3, 4))
    assert mining.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_lists_are_read_only_as_far_as_needed():
    rows = np.zeros((4096, 3), int)
    rows[:, 0] = np.arange(4096)
    found, scores = mining.SortedLists(rows, 4096**2).search(np.array([2, 0, 0]), np.ones(4096, bool), np.array([0]), np.array([7000]), 5)
    assert len(found) < 2048 and 7000 in scores and sorted(scores[scores <= 7000])[-5:] == [6992, 6994, 6996, 6998, 7000]


def plain_trie(chats):
    nodes = defaultdict(list)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv)
    children = Counter(key[:-1] for key in nodes if key)
    leaves, saved = Counter(), Counter()
    for key, convs in nodes.items():
        own = (len(convs) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", key[-1][1])) if key else 0
        for depth in range(len(key) + 1):
            leaves[key[:depth]] += not children[key]
            saved[key[:depth]] += own

    def ends(key, convs):
        return hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(key)).encode()).hexdigest()

    return Counter((min(convs), len(key), min(nodes[key[:-1]]) if key else None, len(convs), children[key], leaves[key], saved[key], ends(key, convs))
                   for key, convs in nodes.items())


@pytest.mark.parametrize("piece_turns", [0, 40, 10**6])
def test_prefix_trie_equals_a_plain_trie(spark, piece_turns):
    # Made-up turns; few different ones, so that conversations share openings of all lengths.
    draw = random.Random(6)
    chats = {c: [(draw.choice(["user", ""]), draw.choice(["a b", "", " c\n"])) for _ in range(draw.randrange(6))] for c in range(-5, 120)}
    chats |= {c: [("user", "same"), ("assistant", "same  again\x0b!")] for c in range(500, 560)} | {9000: [("user", "on")] * 300, 9001: [("user", "x " * 50_000)]}
    rows = [(c, n or None, role or None, text or None, 1) for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "x", 1)], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in chats] + [(None,)], "conv_id long")
    assert Counter(tuple(r) for r in prefix_trie(turns, ids, piece_turns).collect()) == plain_trie(chats)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_a_queue_gives_spilled_messages_back_in_order():
    draw, queue = random.Random(1), SpillingQueue(most=10)
    messages = [(draw.randrange(9), draw.randrange(9), n) for n in range(500)]
    for message in messages:
        queue.push(message)
    assert len(queue.runs) > 30 and len(queue.heap) <= 10
    for a in range(9):
        for b in range(9):
            assert sorted(queue.take((a, b))) == sorted((n,) for x, y, n in messages if (x, y) == (a, b))


def fewest_windows(sizes, window):
    sizes, best = sorted(sizes, reverse=True), [len(sizes)]

    def place(at, rooms):
        if at == len(sizes):
            best[0] = min(best[0], len(rooms))
        elif len(rooms) < best[0]:
            for k in {room: k for k, room in enumerate(rooms) if room >= sizes[at]}.values():
                place(at + 1, [*rooms[:k], rooms[k] - sizes[at], *rooms[k + 1:]])
            place(at + 1, [*rooms, window - sizes[at]])

    place(0, [])
    return best[0]


def test_fixed_sets_never_cost_a_window():
    draw = random.Random(1)
    for _ in range(1500):
        window = draw.choice([10, 20, 30])
        sizes = [draw.randrange(draw.choice([1, 3, window // 4]), window + 1) for _ in range(draw.randrange(1, 9))]
        plan = Plan(np.bincount(sizes, minlength=window + 1), window)
        plan.reduce()
        assert plan.windows + fewest_windows(np.repeat(np.arange(window + 1), plan.left).tolist(), window) == fewest_windows(sizes, window)


def test_lower_case_words_equal_the_tokenizer():
    # Made-up texts of fragments at which a tokenizer splits words.
    draw, words = random.Random(3), LowerWordEncoder(tokenizer_file("word_bpe_49k.json"))
    parts = ["'s", "'S", "'", "re", "'ll", "don", "t", "1", "23", " ", "\n", "é", "É", "×", "\"", "ß", "İ", "日本", "<|endoftext|>", "B", "'Ve", ".", "\x0b", " "]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(4000)]
    data = "".join(texts).encode()
    offsets = np.cumsum([0] + [len(t.encode()) for t in texts])
    ids, first = words.encode(np.frombuffer(data, np.uint8), offsets)
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_whole_packing_keeps_every_id_in_few_windows(spark, monkeypatch):
    from tickerpulse.llm import bin_packing
    monkeypatch.setattr(bin_packing, "NUMBERED", 50)
    draw, tokenizer = random.Random(8), tokenizer_file("word_bpe_49k.json")
    rows = [(n, "word " * draw.choice([1, 3, 9, 20, 31, 40, 63, 64, 200])) for n in range(400)] + [(500, None), (501, ""), (502, "a b"), (502, "a b"), (None, "c"), (503, "x " * 60_000)]
    found = pack_whole(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, piece int"), tokenizer, window=64).collect()
    words = LowerWordEncoder(tokenizer).tokenizer
    want = Counter()
    for doc, text in rows:
        ids = np.array(words.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want.update((doc, k // 64, k, len(ids[k:k + 64]), zlib.crc32(ids[k:k + 64].tobytes()), ids[k:k + 64].tobytes()) for k in range(0, len(ids), 64))
    assert Counter((*r[:5], bytes(r["ids"])) for r in found) == want
    windows = defaultdict(list)
    for r in found:
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in windows.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(windows) <= -(-sum(r["length"] for r in found) // 64) * 1.05 + 1
    assert pack_whole(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0
