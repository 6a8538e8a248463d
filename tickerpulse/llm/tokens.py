"""Token ids of whole columns of text, by a byte-level BPE file of the ``tokenizers`` library.

Such a tokenizer cuts a text into words first and encodes each by itself. Here the
words of a batch are found with array operations and only new ones are encoded, so a
word costs its encoding once per task and not once per place.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickerpulse.llm import text_arrays as ta

#: Different words that a task remembers; beyond that it starts anew.
REMEMBERED = 1_500_000

LETTER, DIGIT, SPACE, OTHER, RARE = range(5)
_KIND = np.full(256, RARE, np.uint8)
_KIND[0x21:0x7F] = OTHER
_KIND[[0x20, 0x09, 0x0A, 0x0D]] = SPACE
_KIND[0x30:0x3A] = DIGIT
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = LETTER
_KIND[0x80:0xC0] = LETTER  # the rest of a letter that began with one of the next
_KIND[0xC3:0xCA] = LETTER  # Latin letters with marks, but for two signs


# Byte-level BPE names each byte by a character: printable ones by themselves, the others by those from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_NAMES = np.arange(256, dtype="<u2")
_NAMES[sorted(set(range(256)) - set(_PRINTABLE))] = np.arange(256, 512 - len(_PRINTABLE))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The contents of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks where words start in texts of common characters, as byte-level BPE splits them.

    A run of letters, digits or other signs is a word, with a blank before it; so are
    English endings such as ``'s``, and white space but for the last character before a
    word.
    """
    n = len(data)
    kind = _KIND[data]
    first = np.zeros(n + 3, bool)
    first[offsets[:-1]] = True
    first[n:] = True
    run = first[:n].copy()
    run[1:] |= kind[1:] != kind[:-1]
    blank_before = np.zeros(n, bool)
    blank_before[1:] = (data[:-1] == 0x20) & ~first[1:n]
    starts = run & ((kind == SPACE) | ~blank_before)
    # The last white space before a word starts a word, alone or with what follows.
    last_space = np.zeros(n, bool)
    last_space[:-1] = (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:n]
    starts |= last_space
    quote = np.flatnonzero((data == 0x27) & run & ~blank_before)
    after = np.concatenate([data, np.zeros(3, np.uint8)])
    inside = ~first[quote + 1]
    one, two = after[quote + 1], after[quote + 2]
    short = inside & np.isin(one, [0x73, 0x74, 0x6D, 0x64])
    pairs = (one.astype(int) << 8) | two
    long = inside & ~first[quote + 2] & np.isin(pairs, [0x7265, 0x7665, 0x6C6C])
    for found, size in ((quote[short], 2), (quote[long], 3)):
        starts[found + 1] = False
        end = found + size
        starts[end[~first[end]]] = True
    return starts


class WordEncoder:
    """Encodes columns of text; equal to encoding each text by itself without special tokens."""

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        #: Bytes of each token: its name has a character for each.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(name) for name in vocabulary]
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.filled = np.zeros(1 << 16, np.uint32), 0

    def _add(self, lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        new = np.fromiter((i for ids in lists for i in ids), np.uint32, counts.sum())
        while self.filled + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.filled:self.filled + len(new)] = new
        places = self.filled + np.cumsum(counts) - counts
        self.filled += len(new)
        return places, counts

    def _encode(self, raw: bytes, starts: list[int], ends: list[int], whole: list[bool]) -> list[list[int]]:
        names = _NAMES[np.frombuffer(raw, np.uint8)].tobytes().decode("utf-16-le")
        word = self.tokenizer.model.tokenize
        return [self.tokenizer.encode(raw[a:b].decode(), add_special_tokens=False).ids if text else [t.id for t in word(names[a:b])]
                for a, b, text in zip(starts, ends, whole)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start (one more at the end)."""
        if len(self.known) > REMEMBERED:
            self.forget()
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        odd = _KIND[data] == RARE
        odd[1:] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))
        rare = np.diff(np.concatenate([[0], np.cumsum(odd)])[offsets]) > 0
        starts = word_starts(data, offsets)
        for text in np.flatnonzero(rare):  # a text with rarer characters is one word here, split by the tokenizer
            starts[offsets[text] + 1:offsets[text + 1]] = False
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], len(data))
        keys, where, word = np.unique(ta.hashes(data, starts, ends, lower=False), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, keys)
        new = np.ones(len(keys), bool)
        new[at < len(self.known)] = self.known[at[at < len(self.known)]] != keys[at < len(self.known)]
        if new.any():
            first = where[new]
            text = np.searchsorted(offsets, starts[first], "right") - 1
            places, counts = self._add(self._encode(data.tobytes(), starts[first].tolist(), ends[first].tolist(), rare[text].tolist()))
            self.known = np.insert(self.known, at[new], keys[new])
            self.place = np.insert(self.place, at[new], places)
            self.count = np.insert(self.count, at[new], counts)
            at = np.searchsorted(self.known, keys)
        place, count = self.place[at][word], self.count[at][word]
        ends_of = np.cumsum(count)
        ids = self.ids[np.repeat(place - ends_of + count, count) + np.arange(ends_of[-1])]
        return ids, np.concatenate([[0], ends_of])[np.searchsorted(starts, offsets)]


_encoders: dict[int, WordEncoder] = {}


def encoder(file: str) -> WordEncoder:
    """The encoder of a tokenizer file's contents; each Python worker builds it once."""
    key = hash(file)
    if key not in _encoders:
        _encoders[key] = WordEncoder(file)
    return _encoders[key]


def encode_column(file: str, column: pa.Array):
    """Runs of rows of a column: first row, end row, bytes, offsets, ids and where each text's ids start."""
    words = encoder(file)
    for begin, end, data, offsets in ta.chunks(column):
        yield begin, end, data, offsets, *words.encode(data, offsets)
