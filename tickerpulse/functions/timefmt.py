"""Time conversions that do not depend on the session time zone.

Stored times are UTC wall-clock values without zone (``timestamp_ntz``) or
epoch seconds. These helpers convert between the two by field arithmetic so a
job gives the same answer whatever ``spark.sql.session.timeZone`` says.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
HOUR_SECONDS = 3_600
# Length of the metrics look-back: 15 days.
LOOKBACK_SECONDS = 15 * DAY_SECONDS

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def day_of(ts_ntz: Column) -> Column:
    """Midnight of the UTC day of a ``timestamp_ntz``."""
    return ts_ntz.cast("date").cast("timestamp_ntz")


def hour_of(ts_ntz: Column) -> Column:
    """A ``timestamp_ntz`` floored to the hour."""
    return F.make_timestamp_ntz(F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz),
                                F.hour(ts_ntz), F.lit(0), F.lit(0))


def epoch_seconds(ts_ntz: Column) -> Column:
    """Whole epoch seconds of a UTC ``timestamp_ntz`` (fractions dropped)."""
    return (F.unix_date(ts_ntz.cast("date")).cast("long") * DAY_SECONDS
            + F.hour(ts_ntz).cast("long") * HOUR_SECONDS
            + F.minute(ts_ntz).cast("long") * 60
            + F.second(ts_ntz).cast("long"))


def from_epoch_seconds(seconds: Column) -> Column:
    """The UTC ``timestamp_ntz`` of epoch seconds."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH_NTZ))


def from_epoch_micros(micros: Column) -> Column:
    """The UTC ``timestamp_ntz`` of epoch microseconds."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def parse_iso_instant_micros(text: Column) -> Column:
    """Epoch microseconds of ISO-8601 text such as ``2024-03-07T14:05:31.418Z``.

    The text must be a full date and time (``T`` separator) with an explicit
    zone; anything else, including null, gives null.
    """
    iso = text.rlike(r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})\z")
    parsed = F.unix_micros(F.try_to_timestamp(text))
    return F.when(F.coalesce(iso, F.lit(False)), parsed)
