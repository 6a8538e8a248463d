"""How many tokens each section of a document takes when the document is encoded as a whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.scratch import ready_workers
from tickerpulse.llm.tokens import encode_column, encoder

RULES = ("first", "most", "shared")


def section_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte where each section starts, and its text: sections are lines, each with its line end."""
    after = np.flatnonzero(data == 0x0A) + 1
    after = after[~np.isin(after, offsets)]
    starts = np.concatenate([offsets[:-1], after])
    text = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, after, "right") - 1])
    order = np.lexsort((starts, text))
    return starts[order], text[order]


def allocate(token_ends: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Join token spans to the sections they lie in and count them by the rule for tokens that cross a boundary."""
    begins = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
    first = np.searchsorted(starts, begins, "right") - 1
    last = np.searchsorted(starts, token_ends - 1, "right") - 1
    counts = np.bincount(first, minlength=len(starts)).astype(float)
    if rule != "first":
        bounds = np.append(starts, token_ends[-1] if len(token_ends) else 0)
        for token in np.flatnonzero(first != last):
            inside = np.arange(first[token], last[token] + 1)
            share = np.minimum(bounds[inside + 1], token_ends[token]) - np.maximum(bounds[inside], begins[token])
            counts[first[token]] -= 1
            if rule == "most":
                counts[inside[share.argmax()]] += 1
            else:
                counts[inside] += share / share.sum()
    return counts


def section_tokens(docs: DataFrame, tokenizer: str, rule: str = "first") -> DataFrame:
    """Attribute the tokens of whole documents to their lines.

    docs: ``doc_id`` long, ``text`` string; other columns are ignored. tokenizer:
    contents of a byte-level BPE file of the ``tokenizers`` library. Each text is encoded
    once, as a whole. Token spans come from the lengths of their bytes.

    Returns ``doc_id``, ``section`` (from 0), ``start_byte``, ``n_bytes`` (with the line
    end), ``n_tokens`` (double) and ``doc_tokens``. A token that crosses a line end counts

    * ``first``: for the section of its first byte,
    * ``most``: for the section with most of its bytes, the first of equals,
    * ``shared``: for each section by its share of the bytes.

    So the counts of a document always add up to ``doc_tokens``. A null or empty text has
    one section without tokens. Repeated rows stay repeated. An empty table gives an
    empty result.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {RULES}")
    ready_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, data, offsets, ids, first in encode_column(tokenizer, batch.column("text")):
                starts, text = section_starts(data, offsets)
                counts = allocate(np.cumsum(encoder(tokenizer).token_bytes[ids]), starts, rule)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(text + begin)), pa.array(np.arange(len(text)) - np.searchsorted(text, text)),
                    pa.array(starts - offsets[text]), pa.array(np.diff(np.append(starts, len(data)))), pa.array(counts), pa.array(np.diff(first)[text])],
                    names=["doc_id", "section", "start_byte", "n_bytes", "n_tokens", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, section long, start_byte long, n_bytes long, n_tokens double, doc_tokens long")
