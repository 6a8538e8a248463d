"""Column expressions for ticker spellings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label given to a raw spelling that is neither a dictionary prefix nor a
# plausible ticker. Rows keep it instead of being dropped.
SENTINEL = "NOT_A_SYMBOL"

# A plausible ticker when no dictionary token matches: exactly 1 to 4 ASCII
# letters. ``\A`` and ``\z`` anchor the whole string, so a trailing newline fails.
TICKER_PATTERN = r"\A[A-Za-z]{1,4}\z"


def is_plain_ticker(symbol: Column) -> Column:
    """True when the spelling is exactly 1 to 4 ASCII letters; null stays null."""
    return symbol.rlike(TICKER_PATTERN)


def fallback_symbol(symbol: Column) -> Column:
    """The raw spelling if it is a plain ticker, else the sentinel (null included)."""
    return F.when(F.coalesce(is_plain_ticker(symbol), F.lit(False)), symbol).otherwise(F.lit(SENTINEL))


def is_valid_symbol(symbol: Column) -> Column:
    """Rows that carry a real ticker rather than the sentinel."""
    return symbol != F.lit(SENTINEL)
