"""Operators on single texts: exact places, counts and round trips."""

import itertools
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickerpulse.llm import decontaminate, packing, quality
from tickerpulse.llm.chat_format import format_chats, loss_text, parse_chat
from tickerpulse.llm.decontaminate import closest, find_leaks, without_leaks
from tickerpulse.llm.license_scan import PHRASES, scan_licenses
from tickerpulse.llm.license_texts import FULL_TEXTS
from tickerpulse.llm.packing import pack_documents
from tickerpulse.llm.personal_data import CANDIDATE, add_spans, find_personal_data, masked, spans, train_classifier
from tickerpulse.llm.quality import isotonic, score_quality
from tickerpulse.llm.section_tokens import section_tokens
from tickerpulse.llm.shards import assign_shards, place, regular_tree, with_new_shard
from tickerpulse.llm.tokens import WordEncoder, encode_column, tokenizer_file

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file()


def plain_ids(tokenizer, text):
    return WordEncoder(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_chats_are_read_back(spark):
    # Made-up turns that hold the template's own marks and escapes.
    turns = [(1, 1, "user\nx", "a<|im_end|>\n<|im_start|>"), (1, 2, "<|n|>", r"<\|im_end|> <\\| <|n|>"), (1, None, None, None), (1, 4, "assistant", "|im_end|>\n"),
             (1, 5, "assistant", "<"), (1, 7, "assistant", "é😀<|im_end|>"), (1, 7, "assistant", "é😀<|im_end|>"), (None, 1, "a\\", "b" * 50000)]
    chats = format_chats(spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, formatted string"))
    found = {r[0]: r[1:] for r in chats.select("conv_id", parse_chat(F.col("formatted")), loss_text(F.col("formatted"), F.col("loss_spans"))).collect()}
    for conv in (1, None):
        own = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        assert [tuple(t) for t in found[conv][0]] == [t[1:] for t in own]
        assert found[conv][1] == "".join(t[2] for t in own if t[1] == "assistant")


FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "card": 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_equals_plain_patterns(spark):
    # Made-up numbers, addresses and fragments of them.
    parts = ["1", "4111 1111 1111 1111", " ", ".", "-", "+", "@", "a", "b.c", "%", "é", "😀", "(", ")", "12.3.4.5", "x@y.z_q@r.st", "256.1.1.1", "+1 (499) 555-6503", "\n"]
    draw = random.Random(5)
    rows = [(n, "".join(draw.choices(parts, k=draw.randrange(16)))) for n in range(1500)] + [(-1, None), (-2, "a." * 60000 + "@"), (-3, "x@" + "a." * 50000 + "b"), (-4, "1" * 90000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", spans string")
    found = {r["doc_id"]: [tuple(s) for s in r["base_spans"]] for r in find_personal_data(docs).collect()}
    assert found == {i: [(k, m.start(), m.end()) for k, p in FORMS.items() for m in re.finditer(p, t or "") if valid(k, m.group())] for i, t in rows}


def test_secrets_are_found_and_masked(spark):
    # Made-up secrets among harmless words with digits.
    rows = [(n, f"in 2024 password={'%018x' % (n * 7**15)} on page chapter-{n}-of-the-book, mail ab{n}@example.com") for n in range(1, 60)]
    docs = spark.createDataFrame(rows, DOCS)
    texts = add_spans(docs, train_classifier(docs)).select(masked(F.col("text"), F.col("spans"))).distinct().collect()
    assert len(texts) == 59 and all(re.fullmatch(r"in 2024 password=\[SECRET\] on page chapter-\d+-of-the-book, mail \[EMAIL\]", t[0]) for t in texts)


def test_named_values_and_joined_keys_are_masked(spark):
    # Made-up passwords and keys; the longest is a well-known example.
    key = "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"
    secrets = ["hunter", "pw1", "s3cr+t/x=", "Tr0ub4dor&3", key, "p!ss,w$rd"]
    rows = [(n, f"in 2024 password={secrets[n % 6]} on chapter-{n}-of-the-book") for n in range(60)]
    rows += [(100 + n, f'{{"api_key": "{secrets[n % 6]}"}} and more') for n in range(12)]
    docs = spark.createDataFrame(rows, DOCS)
    texts = {r[0]: r[1] for r in add_spans(docs, train_classifier(docs)).select("doc_id", masked(F.col("text"), F.col("spans"))).collect()}
    assert texts == {n: f"in 2024 password=[SECRET] on chapter-{n}-of-the-book" for n in range(60)} | {100 + n: '{"api_key": "[SECRET]"} and more' for n in range(12)}
    alone = spark.createDataFrame([(f"see {key}. It, a.b/{'0f' * 10}/c and 10.0.0.1/abcdefgh12",)], "text string")
    assert [s["text"] for s in alone.select(spans(F.col("text"), CANDIDATE)).first()[0]] == [key, "0f" * 10, "10.0.0.1", "abcdefgh12"]


def test_prose_after_a_name_is_no_secret(spark):
    # Made-up sentences with names of secrets, and made-up secrets in the same places.
    prose = ["The key: the door was open", "Token: a small coin.", "Our login: Use the front desk", "One key: 12 doors", "The secret: NEVER give up!", "My account: it's long",
             "Passport: bring yours", "Phone: ring twice"]
    secrets = ["key: {}", "token: {}.", "login: '{}'", "secret={}", "account: {}, and", "password = {} "]
    values = ["Tr0ub4dor&3", "9f86d081884c7d65", "s3cr+t/x=", "zX9-qq71", "hunter2"]
    docs = spark.createDataFrame([(n, prose[n % 8]) for n in range(80)] + [(100 + n, secrets[n % 6].format(values[n % 5])) for n in range(60)], DOCS)
    texts = {r[0]: r[1] for r in add_spans(docs, train_classifier(docs)).select("doc_id", masked(F.col("text"), F.col("spans"))).collect()}
    assert {n: texts[n] for n in range(80)} == {n: prose[n % 8] for n in range(80)}
    assert {n: texts[100 + n] for n in range(60)} == {n: secrets[n % 6].format("[SECRET]") for n in range(60)}


def test_license_phrases_equal_a_plain_search(spark):
    draw = random.Random(4)
    parts = ["under", "the", "MIT", "license", "apache", "version", "2", "cc", "by", "nc", "cc BY-nc", "under the mit license", "Apache License, Version 2", "é"]
    rows = [(n, " ".join(draw.choices(parts, k=draw.randrange(12)))) for n in range(600)] + [(600, None), (601, "cc by nc"), (601, "cc by nc"), (None, "cc by nc")]
    want = Counter()
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        at = [(k, label) for label, phrase in PHRASES for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        want[i, len(words), len(at), min(at)[0] if at else None, max(at)[0] if at else None, ",".join(sorted({x for _, x in at}))] += 1
    found = scan_licenses(spark.createDataFrame([(*r, 1) for r in rows], DOCS + ", label int"))
    assert Counter(tuple(r[:6]) for r in found.collect()) == want
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in found.collect())


def test_a_changed_license_wording_is_found(spark):
    text = "words before. Permission is hereby granted, free of charge, to any other person obtaining a copy of this software"
    assert scan_licenses(spark.createDataFrame([(1, text)], DOCS)).first()["labels"] == "mit"


def test_related_licenses_get_their_own_label(spark):
    notices = {
        "This work is licensed under a Creative Commons Attribution License.": "cc-by",
        "Licensed under the Creative Commons Attribution 4.0 International License": "cc-by",
        "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "cc-by-sa",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "a Creative Commons Attribution-Non-Commercial license": "cc-by-nc",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
        "Creative Commons Attribution-NoDerivs 2.0 Generic": "cc-by-nd",
        "modify it under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
        "modify it under the terms of the GNU Lesser General Public License version 2.1 as published by": "lgpl",
        "modify it under the terms of the GNU Affero General Public License version 3 as published by": "agpl",
        "creative attribution is common, and the public has a general license": "",
        "Use it under the terms of the GNU General Public License. The pictures have a Creative Commons Attribution-ShareAlike license.": "cc-by-sa,gpl",
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(notices)), DOCS)).collect()
    assert {r["doc_id"]: r["labels"] for r in found} == dict(enumerate(notices.values()))


def test_whole_license_texts_and_long_phrases(spark):
    draw = random.Random(2)
    rows, want = [], {}
    for n, (label, text) in enumerate(FULL_TEXTS):
        words = text.split()
        for place in draw.sample(range(len(words)), len(words) // 20):
            words[place] = draw.choice(["", "other", "two words"])
        rows.append((n, "filler " * 30_000 * (n == 0) + " ".join(words) + " and more"))
        want[n] = label
    found = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert {n: r["labels"] for n, r in found.items()} == want and all(0.6 < r["score"] < 1 for r in found.values())
    phrase = " ".join(f"w{n}" for n in range(150))
    exact = scan_licenses(spark.createDataFrame([(1, f"x {phrase} y {phrase}"), (2, phrase.replace("w149", "w"))], DOCS), phrases=[("long", phrase)], wordings=[])
    assert {tuple(r[:7]) for r in exact.collect()} == {(1, 302, 2, 1, 152, "long", "long"), (2, 150, 0, None, None, "", "")}


def edit_distance(pattern, text):
    last = [0] * (len(text) + 1)
    for x in pattern:
        row = [last[0] + 1]
        for k, y in enumerate(text):
            row.append(min(last[k] + (x != y), last[k + 1] + 1, row[k] + 1))
        last = row
    return min(last)


def test_bit_parallel_distance_equals_the_table():
    draw = np.random.default_rng(1)
    for _ in range(500):
        pattern, text = draw.integers(0, 4, draw.integers(1, 80)), draw.integers(0, 4, draw.integers(0, 90))
        assert closest(pattern, text)[0] == edit_distance(pattern.tolist(), text.tolist())


def test_leaks_equal_a_search_by_edit_distance(spark):
    draw = random.Random(8)
    words = [f"w{n}" for n in range(60)]
    items = [(n, " ".join(draw.choices(words, k=size))) for n, size in enumerate([1, 3, 7, 20, 45, 80])] + [(10, None), (11, ""), (12, ".,")]
    docs = [(0, None), (1, ""), (2, "...")]
    for item, text in items[1:6]:
        for changes in range(0, len(text.split()) // 3 + 1, 2):
            own = text.split()
            for place in draw.sample(range(len(own)), changes):
                own[place] = draw.choice(["new", "new one", ""])
            docs.append((len(docs), " ".join(draw.choices(words, k=30) + own + draw.choices(words, k=9)).upper()))
    want = set()
    for (doc, text), (item, pattern) in itertools.product(docs, items):
        pattern, text = (re.findall("[a-z0-9]+", (x or "").lower()) for x in (pattern, text))
        if pattern and edit_distance(pattern, text) <= len(pattern) // 5:
            want.add((doc, item, edit_distance(pattern, text)))
    docs, items = spark.createDataFrame([(*d, 5) for d in docs], DOCS + ", item_id long"), spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r[:3]) for r in find_leaks(docs, items).collect()} == want and len(want) > 10
    assert {r[0] for r in without_leaks(docs, items).collect()} == {r[0] for r in docs.collect()} - {w[0] for w in want}


def test_a_benchmark_of_several_passes(spark, monkeypatch):
    items = [(n, " ".join(f"w{n}x{k}" for k in range(12))) for n in range(40)]
    docs = spark.createDataFrame([(n, f"before {text} after") for n, text in items[::2]] + [(100, "clean"), (101, None)], DOCS)
    monkeypatch.setattr(decontaminate, "ITEM_BYTES", 900)
    items = spark.createDataFrame(items, "item_id long, text string")
    assert sum(more for _, more in decontaminate.item_passes(items)) > 1
    assert {tuple(r[:3]) for r in find_leaks(docs, items).collect()} == {(n, n, 0) for n in range(0, 40, 2)}
    assert {r["doc_id"] for r in without_leaks(docs, items).collect()} == {100, 101}


def test_leaks_in_scripts_without_blanks(spark):
    items = [(1, "水の流れは絶えずして、しかももとの水にあらず"), (2, "ภาษาไทยเขียนติดกันโดยไม่เว้นวรรค"), (3, "天地玄黄宇宙洪荒日月盈昃辰宿列张")]
    docs = [(n, f"前後の文章が続く{text}そして終わる") for n, text in items] + [(4, "前abc天地玄黄宇宙洪荒月日盈昃辰宿列张def"), (5, "天地とは関係のない文章である")]
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r[:4]) for r in found} == {(n, n, 0, len(text)) for n, text in items} | {(4, 3, 2, 16)}


ODD_TEXTS = ["'s", "'", "'re", "'l", "'ll", "s", " ", "  ", "\n", "\t", "a", "É", "1", "23", "!", "?x", "don't", "×", "中", "'S"]


def test_cached_ids_equal_the_tokenizer(tokenizer):
    draw = random.Random(1)
    texts = ["".join(draw.choices(ODD_TEXTS, k=draw.randrange(14))) for _ in range(4000)] + ["", None]
    found = [ids[a:b].tolist() for *_, ids, first in encode_column(tokenizer, pa.array(texts)) for a, b in zip(first[:-1], first[1:])]
    plain = WordEncoder(tokenizer).tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert found == [e.ids for e in plain]


@pytest.mark.parametrize("rule", ["first", "most", "shared"])
def test_tokens_of_lines_add_up(spark, tokenizer, rule):
    rows = [(1, "one\n\n\n\ntwo  \n three"), (2, None), (3, ""), (4, "\n"), (4, "\n"), (5, "word " * 9000), (None, "é\n中\n")]
    found = section_tokens(spark.createDataFrame([(*r, 1) for r in rows], DOCS + ", section int"), tokenizer, rule).collect()
    lines = Counter((i, n, len(line.encode())) for i, t in rows for n, line in enumerate(re.findall(r"[^\n]*\n|[^\n]+", t or "") or [""]))
    assert Counter((r["doc_id"], r["section"], r["n_bytes"]) for r in found) == lines
    totals = defaultdict(float)
    for r in found:
        totals[r["doc_id"]] += r["n_tokens"]
    want = defaultdict(float)
    for i, text in rows:
        want[i] += len(plain_ids(tokenizer, text))
    assert totals == pytest.approx(want)


def test_packing_holds_every_id_once(spark, tokenizer):
    draw = random.Random(2)
    rows = [(n, " ".join(draw.choices(["one", "two", "three", "é", "x1"], k=draw.choice([0, 3, 40, 90])))) for n in range(80)] + [(80, None), (81, "long " * 700)]
    packed = pack_documents(spark.createDataFrame([(*r, 1) for r in rows], DOCS + ", start int"), tokenizer, window=128).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r["doc_id"]].append(r)
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text in rows:
        ids, at = np.array(plain_ids(tokenizer, text) + [1], "<u4"), 0
        for r in sorted(pieces[doc], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids) and r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for parts in windows.values():
        ends = list(itertools.accumulate(length for _, length in sorted(parts)))
        assert [0, *ends[:-1]] == [offset for offset, _ in sorted(parts)] and ends[-1] <= 128
    assert sum(r["length"] for r in packed) >= 0.85 * 128 * (len(windows) - 1)


def test_near_copies_meet_among_many_shards(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCS", 20)
    draw, rows = random.Random(3), []
    for group in range(400):
        words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40)]
        rows += [(group, " ".join(words)), (group + 1000, " ".join(words[:-1] + ["changed"]))]
    rows += [(5000 + n, "the same text again") for n in range(100)]
    shard = {r["doc_id"]: r["sequence_id"] >> 32 for r in pack_documents(spark.createDataFrame(rows, DOCS), tokenizer, window=256).collect()}
    assert sum(shard[n] == shard[n + 1000] for n in range(400)) > 300
    assert max(Counter(shard.values()).values()) < 40  # a large group of copies fills several shards


def test_neighbours_share_any_term():
    # Twenty heavy terms of each document are its own; a light one is shared by two.
    docs = [np.array([*range(100 * n, 100 * n + 20)] * 2 + [5000 + n % 10] + [6000] * (n // 10), np.uint32) for n in range(20)]
    weight = np.full(6001, 5.0)
    weight[5000:], weight[6000] = 1, 0
    windows = defaultdict(set)
    for doc, _, _, window, _ in packing.fill_windows(docs, weight, 98):
        windows[window].add(doc % 10)
    assert len(windows) == 10 and all(len(w) == 1 for w in windows.values())


def test_shards_move_rows_only_into_the_new_one(spark):
    rows = [(n, "é" * (n % 7)) for n in range(3000)] + [(None, None), (5, "again")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], DOCS + ", shard int")
    for shards in (1, 5, 16, 17):
        found = assign_shards(docs, regular_tree(shards), with_new_shard(regular_tree(shards))).collect()
        assert len(found) == len(rows) and all(r["grown_shard"] in (r["shard"], shards) for r in found)
        slots = defaultdict(list)
        for r in found:
            slots[r["shard"]].append(r["slot"])
            assert r["doc_id"] == 5 or r["size"] == 1 + 2 * ((r["doc_id"] or 0) % 7)
        assert all(sorted(s) == list(range(len(s))) and len(s) > 0.7 * len(rows) / shards for s in slots.values()) and len(slots) == shards


def test_rows_move_only_where_weights_change(spark):
    before = {0: {0: {0: 1.0, 1: 2.0}, 1: {2: 1.0}}, 1: {2: {3: 3.0, 4: 1.0}, 3: {5: 2.0, 6: 0.0}}}
    after = {0: before[0], 1: {2: before[1][2], 3: {5: 2.0, 6: 4.0}}}  # shard 6 opens
    key = F.col("id")
    moved = spark.range(40_000).select(place(key, before).alias("old"), place(key, after).alias("new")).collect()
    shares = Counter(old["shard"] for old, _ in moved)
    assert all(abs(shares[shard] / 4000 - weight) < 0.2 for shard, weight in {0: 1, 1: 2, 2: 1, 3: 3, 4: 1, 5: 2}.items()) and 6 not in shares
    # Region 1 grows, and in it rack 3: no row enters or changes its place in region 0, nor in rack 2 if it was in region 1.
    assert all(new == old or new["region"] == 1 for old, new in moved)
    assert all(new == old or new["rack"] == 3 for old, new in moved if old["region"] == 1)
    assert abs(sum(new["shard"] == 6 for _, new in moved) / 40_000 - 4 / 14) < 0.02
    # Each level draws for itself, by the least of exponential numbers.
    assert all(old["rack"] in before[old["region"]] and old["shard"] in before[old["region"]][old["rack"]] for old, _ in moved)


def test_quality_of_held_out_documents(spark):
    draw = random.Random(6)
    good = [(n, " ".join(draw.choices([f"w{k}" for k in range(200)], k=60)) + ".") for n in range(0, 900, 2)]
    bad = [(n, " ".join(draw.choices(["buy!!", "NOW", "***"], k=60))) for n in range(1, 900, 2)]
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(900)] + [(3, None), (None, 1), (3, 0)], "doc_id long, quality int")
    docs = spark.createDataFrame([(*r, 1) for r in good + bad + [(1000, None), (1001, ""), (None, "x")]], DOCS + ", score int")
    found = score_quality(docs, labels).collect()
    assert len(found) == 903 and all(0 <= r["score"] <= 1 for r in found)
    tested = [r for r in found if r["held_out"] and r["doc_id"] < 900]
    assert len(tested) > 100 and sum(r["predicted"] == 1 - r["doc_id"] % 2 for r in tested) > 0.98 * len(tested)
    assert {r["score"] for r in score_quality(docs, labels.where("quality = 1")).collect()} == {0.5}


def test_isotonic_never_falls():
    assert isotonic(np.array([0.1, 0.4, 0.2, 0.9]), np.array([1, 1, 3, 1])) == pytest.approx([0.1, 0.25, 0.25, 0.9])


def test_empty_tables_give_empty_results(spark, tokenizer):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (find_personal_data(docs), scan_licenses(docs), find_leaks(docs, items), section_tokens(docs, tokenizer), pack_documents(docs, tokenizer),
                  assign_shards(docs, regular_tree(4)), score_quality(docs, labels), format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))):
        assert found.count() == 0


def test_statistics_of_many_texts_take_little_memory():
    texts = pa.RecordBatch.from_pydict({"doc_id": range(4000), "text": ["some plain words, again and again\n" * 60] * 4000})
    tracemalloc.start()
    assert sum(len(found) for found in quality._statistics([texts])) == 4000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6
