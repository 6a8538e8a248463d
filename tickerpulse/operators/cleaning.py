"""Ticker cleaning: longest dictionary prefix, else a plain ticker, else the sentinel.

A raw spelling such as ``KROUSDT`` or ``$KRO`` is mapped to the longest
dictionary token it starts with (case-sensitive, code point by code point, no
trimming). Failing that, a spelling of exactly 1 to 4 ASCII letters is kept as
it is; anything else, null and the empty string included, becomes the sentinel.

The dictionary does not grow with the mention data. After a size check its
distinct tokens travel with the plan as one hash set per token length, and each
row tests ``substring(symbol, 1, L)`` against the set for length L, longest
first. Spark evaluates these as hash lookups (``InSet``) inside whole-stage
code generation, so mention rows are cleaned where they sit: no shuffle, no
join, no Python. A dictionary over the size bound takes the shuffle path
instead: the distinct spellings are exploded into their prefixes, equi-joined
with the tokens, and the best match is joined back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.symbols import fallback_symbol

# Largest dictionary (distinct tokens) shipped whole with the plan to every task.
MAX_INLINE_TOKENS = 200_000


@dataclass
class TokenLookup:
    """Distinct dictionary tokens, measured once and ready for matching."""

    tokens: DataFrame                      # token string, length int
    lengths: list[int]                     # distinct token lengths, longest first
    size: int                              # number of distinct tokens
    by_length: dict[int, list[str]] = field(default_factory=dict)  # filled when inline

    @property
    def inline(self) -> bool:
        return self.size <= MAX_INLINE_TOKENS


def distinct_tokens(dictionary: DataFrame) -> DataFrame:
    """Distinct non-empty tokens with their length in code points."""
    return (dictionary.select("token")
            .where(F.col("token").isNotNull() & (F.col("token") != ""))
            .distinct()
            .withColumn("length", F.char_length("token")))


def prepare_tokens(dictionary: DataFrame) -> TokenLookup:
    """Measure the dictionary; fetch its tokens only when under the size bound."""
    tokens = distinct_tokens(dictionary)
    stats = tokens.agg(F.count(F.lit(1)).alias("n"),
                       F.array_sort(F.collect_set("length")).alias("lengths")).first()
    lengths = sorted((int(x) for x in (stats["lengths"] or [])), reverse=True)
    lookup = TokenLookup(tokens=tokens, lengths=lengths, size=int(stats["n"]))
    if lookup.inline:
        for row in tokens.collect():
            lookup.by_length.setdefault(int(row["length"]), []).append(row["token"])
        for values in lookup.by_length.values():
            values.sort()
    return lookup


def _sql_string(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def longest_prefix(symbol_sql: str, lookup: TokenLookup) -> Column:
    """The longest inline token that prefixes the column ``symbol_sql``, or null.

    Built as one SQL expression so thousands of literals cross into the JVM in
    a single call.
    """
    branches = []
    for n in lookup.lengths:
        head = f"substring({symbol_sql}, 1, {n})"
        values = ", ".join(_sql_string(t) for t in lookup.by_length[n])
        branches.append(f"WHEN {head} IN ({values}) THEN {head}")
    if not branches:
        return F.lit(None).cast("string")
    return F.expr("CASE " + " ".join(branches) + " END")


def with_longest_prefix(df: DataFrame, lookup: TokenLookup, symbol_col: str = "symbol",
                        out_col: str = "prefix_token") -> DataFrame:
    """Add ``out_col``: the longest token that prefixes ``symbol_col``, or null."""
    if lookup.inline:
        return df.withColumn(out_col, longest_prefix(f"`{symbol_col}`", lookup))
    return _prefix_by_shuffle(df, lookup, symbol_col, out_col)


def _prefix_by_shuffle(df: DataFrame, lookup: TokenLookup, symbol_col: str,
                       out_col: str) -> DataFrame:
    max_len = lookup.lengths[0] if lookup.lengths else 0
    spellings = df.select(F.col(symbol_col).alias("_spelling")).where(F.col("_spelling").isNotNull()).distinct()
    prefixes = (spellings
                .withColumn("_n", F.explode(F.sequence(F.lit(1), F.least(F.char_length("_spelling"), F.lit(max_len)))))
                .withColumn("_prefix", F.expr("substring(_spelling, 1, _n)")))
    best = (prefixes.join(lookup.tokens, prefixes["_prefix"] == lookup.tokens["token"])
            .groupBy("_spelling")
            .agg(F.max_by("token", "length").alias(out_col)))
    return (df.join(best, F.col(symbol_col) == best["_spelling"], "left").drop("_spelling"))


def clean_expression(prefix_token: Column, raw_symbol: Column) -> Column:
    """Cleaned ticker from the matched prefix and the raw spelling."""
    return F.coalesce(prefix_token, fallback_symbol(raw_symbol))


def clean_symbols(df: DataFrame, lookup: TokenLookup, symbol_col: str = "symbol",
                  keep_raw_as: str | None = None) -> DataFrame:
    """Replace ``symbol_col`` by its cleaned ticker; optionally keep the raw value."""
    out = with_longest_prefix(df, lookup, symbol_col, "_prefix_token")
    if keep_raw_as:
        out = out.withColumn(keep_raw_as, F.col(symbol_col))
    return (out.withColumn(symbol_col, clean_expression(F.col("_prefix_token"), F.col(symbol_col)))
            .drop("_prefix_token"))
