"""Token ids of whole columns of text, by a BPE file that lower-cases words and drops white space.

Such a tokenizer encodes each word by itself, so each different word of a batch is
encoded once and its ids are copied to every place.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from tickerpulse.llm import text_arrays as ta
from tickerpulse.llm.tokens import DIGIT, RARE, REMEMBERED, SPACE, _KIND


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks where words start in texts of common characters.

    A run of letters or of other signs is a word, each digit is one, and so are English
    endings such as ``'s`` after anything but a sign. White space is marked as a word too.
    """
    n, kind = len(data), _KIND[data]
    first = np.zeros(n + 4, bool)
    first[offsets[:-1]] = True
    first[n:] = True
    starts = first[:n] | (kind == DIGIT)
    starts[1:] |= kind[1:] != kind[:-1]
    after = np.concatenate([ta.LOWER[data], np.zeros(3, np.uint8)])
    quote = np.flatnonzero((data == 0x27) & starts & ~first[1:n + 1])
    one, two = after[quote + 1], after[quote + 2]
    short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
    long = ~first[quote + 2] & np.isin((one.astype(int) << 8) | two, [int.from_bytes(pair, "big") for pair in (b"re", b"ve", b"ll")])
    for found, size in ((quote[short], 2), (quote[long], 3)):
        starts[found + 1] = False
        end = found + size
        starts[end[end < n]] = True
    return starts


class LowerWordEncoder:
    """Encodes columns of text; equal to encoding each text by itself without special tokens."""

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[int, np.ndarray] = {}

    def _ids(self, key: int, word: bytes) -> np.ndarray:
        if key not in self.known:
            self.known[key] = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, np.uint32)
        return self.known[key]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start (one more at the end)."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self.known) > REMEMBERED:
            self.known = {}
        odd = _KIND[data] == RARE
        # Among the letters: two signs, and the one whose lower case is a letter and a mark.
        odd[1:] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)) | (data[:-1] == 0xC4) & (data[1:] == 0xB0)
        rare = np.diff(np.concatenate([[0], np.cumsum(odd)])[offsets]) > 0
        marks = word_starts(data, offsets)
        for text in np.flatnonzero(rare):  # a text with rarer characters is one word here, split by the tokenizer
            marks[offsets[text] + 1:offsets[text + 1]] = False
        starts = np.flatnonzero(marks)
        ends = np.append(starts[1:], len(data))
        keys, where, word = np.unique(ta.hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        lists = [self._ids(key, raw[a:b]) for key, a, b in zip(keys.tolist(), starts[where].tolist(), ends[where].tolist())]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        place, count = (np.cumsum(sizes) - sizes)[word], sizes[word]
        ends_of = np.cumsum(count)
        ids = np.concatenate(lists)[np.repeat(place - ends_of + count, count) + np.arange(ends_of[-1])]
        return ids, np.concatenate([[0], ends_of])[np.searchsorted(starts, offsets)]
