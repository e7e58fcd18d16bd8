"""The hours-to-event label of a reading.

Classes: 13 is background, 0 the event span, 1..12 the hours before an event
and -1 the hour after it.  All comparisons are done on integer microseconds so
that boundary readings get the same class on every engine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BACKGROUND = 13
EVENT = 0
AFTER = -1


@dataclass(frozen=True)
class LabelSpec:
    """Tolerances of the label rule, in microseconds.

    ``tolerance_us``: an event closer than this (298.8 s) to a reading cannot
    decide its class.  ``span_tail_us``: readings up to this long after the
    last event still count as the event span.  ``after_us`` and
    ``horizon_us`` bound class -1 and the hours-before classes.
    """

    tolerance_us: int = 298_800_000
    span_tail_us: int = 300_000_000
    after_us: int = 3_600_000_000
    horizon_us: int = 43_200_000_000
    hour_us: int = 3_600_000_000


DEFAULT_LABEL_SPEC = LabelSpec()

KIND_EVENT_NUMBER = {"Single": 1, "Double": 2, "Triple": 3}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_event(event_times: str | Column, event_kind: str | Column) -> Column:
    """Event 1, 2 or 3 for the declared kind; the first event otherwise."""
    ev, kind = _col(event_times), _col(event_kind)
    k = F.when(kind == "Single", 1).when(kind == "Double", 2).when(kind == "Triple", 3)
    return F.coalesce(F.get(ev, k - 1), F.get(ev, 0))


def hours_between(ts: str | Column, event: str | Column) -> Column:
    """Signed hours from an event to a reading, from integer microseconds."""
    return (F.unix_micros(_col(ts)) - F.unix_micros(_col(event))) / F.lit(3.6e9)


def time_to_event_label(
    ts: str | Column,
    event_times: str | Column,
    last: str | Column,
    spec: LabelSpec = DEFAULT_LABEL_SPEC,
) -> Column:
    """The class of a reading at ``ts`` given the listed events.

    With no events the class is background.  Between the first event and
    five minutes after ``last`` it is the event span.  Otherwise the first
    listed event farther than the tolerance decides: up to an hour after it
    is -1, up to twelve hours before it is the number of started hours.
    """
    t = F.unix_micros(_col(ts))
    ev = _col(event_times)
    first_us = F.unix_micros(F.get(ev, 0))
    last_us = F.unix_micros(_col(last))
    decider = F.get(F.filter(ev, lambda e: F.abs(t - F.unix_micros(e)) > F.lit(spec.tolerance_us)), 0)
    d = t - F.unix_micros(decider)
    before = -d
    hours_before = F.floor((before + F.lit(spec.hour_us - 1)) / F.lit(spec.hour_us)).cast("int")
    return (
        F.when(ev.isNull() | (F.size(ev) == 0), F.lit(BACKGROUND))
        .when((t >= first_us) & (t <= last_us + F.lit(spec.span_tail_us)), F.lit(EVENT))
        .when(decider.isNull(), F.lit(BACKGROUND))
        .when((d > 0) & (d <= F.lit(spec.after_us)), F.lit(AFTER))
        .when((d < 0) & (before <= F.lit(spec.horizon_us)), hours_before)
        .otherwise(F.lit(BACKGROUND))
        .cast("int")
    )
