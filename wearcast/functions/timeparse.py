"""Parsing of hand-typed registry times.

Registry sheets mix several day-first formats.  A cell is trimmed and parsed
with the first pattern that fits the whole text; anything else (junk,
impossible dates) is left unparsed as null.  Two-digit years are 20yy, and
times with an offset are converted to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted registry time formats, in order of preference.  The fourth entry
# has two spellings of its offset (+00:00 and +0000) and counts as one format.
REGISTRY_TIME_FORMATS = (
    ("d/M/yy h:mm a",),
    ("d/M/yyyy h:mm a",),
    ("d/M/yyyy H:mm:ss",),
    ("yyyy-MM-dd'T'HH.mm.ssXXX", "yyyy-MM-dd'T'HH.mm.ssXX"),
    ("d/M/yyyy H:mm",),
    ("d/M/yy H:mm:ss",),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse_one(text: Column, spellings: tuple[str, ...]) -> Column:
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in spellings]) if len(spellings) > 1 \
        else F.try_to_timestamp(text, F.lit(spellings[0]))


def parse_registry_time(c: str | Column) -> Column:
    """The instant a registry cell names, or null when no format fits."""
    text = F.trim(_col(c))
    return F.coalesce(*[_parse_one(text, s) for s in REGISTRY_TIME_FORMATS])


def registry_time_format(c: str | Column) -> Column:
    """The 1-based number of the first format that fits, or null."""
    text = F.trim(_col(c))
    expr = F.lit(None).cast("int")
    for i in range(len(REGISTRY_TIME_FORMATS), 0, -1):
        expr = F.when(_parse_one(text, REGISTRY_TIME_FORMATS[i - 1]).isNotNull(), F.lit(i)).otherwise(expr)
    return expr


def parse_iso_time(c: str | Column) -> Column:
    """ISO-8601 text of the cleaned registries (``yyyy-MM-ddTHH:mm:ss``)."""
    return F.to_timestamp(_col(c))


def format_iso_time(c: str | Column) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss")


def from_epoch_millis(c: str | Column) -> Column:
    """Epoch milliseconds, as the labeller's device files store time."""
    return F.timestamp_millis(_col(c).cast("long"))
