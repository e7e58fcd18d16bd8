"""Decode raw upload paths into their source form and the keys they name.

Three sources upload device files under different naming schemes:

* ``day``   - ``yyyyMMdd/DEVICE/all_data.csv``: one folder per day
* ``pos``   - ``POS_pp_DEVICE.csv``: the second token is the pen, not the device
* ``range`` - ``DEVICE_from_to.csv`` with both dates as ``yyyyMMdd``

Each form has one anchored pattern, so a pen token is never mistaken for a
device and no file is matched by substring.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored patterns of the three raw file forms (device ids are 12 hex digits).
DAY_PATH = r"^([0-9]{8})/([0-9A-Fa-f]{12})/all_data\.csv$"
POS_PATH = r"^POS_([^_/]+)_([0-9A-Fa-f]{12})\.csv$"
RANGE_PATH = r"^([0-9A-Fa-f]{12})_([0-9]{8})_([0-9]{8})\.csv$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def source_of(path: str | Column) -> Column:
    """'day', 'pos', 'range', or null for a path of another form."""
    p = _col(path)
    return (
        F.when(p.rlike(DAY_PATH), F.lit("day"))
        .when(p.rlike(POS_PATH), F.lit("pos"))
        .when(p.rlike(RANGE_PATH), F.lit("range"))
    )


def device_of(path: str | Column) -> Column:
    """The device named by the path, lower-cased; null for other forms."""
    p = _col(path)
    return F.lower(
        F.when(p.rlike(DAY_PATH), F.regexp_extract(p, DAY_PATH, 2))
        .when(p.rlike(POS_PATH), F.regexp_extract(p, POS_PATH, 2))
        .when(p.rlike(RANGE_PATH), F.regexp_extract(p, RANGE_PATH, 1))
    )


def pen_of(path: str | Column) -> Column:
    p = _col(path)
    return F.when(p.rlike(POS_PATH), F.regexp_extract(p, POS_PATH, 1))


def _yyyymmdd(s: Column) -> Column:
    return F.try_to_timestamp(s, F.lit("yyyyMMdd")).cast("date")


def day_of(path: str | Column) -> Column:
    """The folder date of a day-form path."""
    p = _col(path)
    return F.when(p.rlike(DAY_PATH), _yyyymmdd(F.regexp_extract(p, DAY_PATH, 1)))


def range_of(path: str | Column) -> tuple[Column, Column]:
    """The (from, to) dates of a range-form path."""
    p = _col(path)
    ok = p.rlike(RANGE_PATH)
    return (
        F.when(ok, _yyyymmdd(F.regexp_extract(p, RANGE_PATH, 2))),
        F.when(ok, _yyyymmdd(F.regexp_extract(p, RANGE_PATH, 3))),
    )
