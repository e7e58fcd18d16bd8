"""Settings of the jobs, as frozen dataclasses with the default deployment's values."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class SourcePeriods:
    """Valid period of each raw source, both ends inclusive.

    Near the hand-over between two sources a sample can be in both sources'
    files; each source is trusted only inside its own period.
    """

    day: tuple[dt.datetime, dt.datetime] = (dt.datetime(2025, 3, 4), dt.datetime(2025, 4, 13))
    pos: tuple[dt.datetime, dt.datetime] = (dt.datetime(2025, 4, 13), dt.datetime(2025, 4, 28, 23, 59, 59))
    range: tuple[dt.datetime, dt.datetime] = (dt.datetime(2025, 4, 29), dt.datetime(2025, 6, 2))

    def items(self):
        return (("day", self.day), ("pos", self.pos), ("range", self.range))


DEFAULT_PERIODS = SourcePeriods()

# Days the day-folder source is expected to cover, both ends inclusive.
DAY_FOLDER_DAYS = (dt.date(2025, 3, 4), dt.date(2025, 4, 12))


@dataclass(frozen=True)
class Trim:
    """Margins applied to a deployment: the registry trims the sheet times by
    ten minutes at each end; labelling trims a further ten minutes at the
    start and thirty at the end (so +20/-40 minutes from the sheet)."""

    registry_head_s: int = 600
    registry_tail_s: int = 600
    label_head_s: int = 600
    label_tail_s: int = 1800


DEFAULT_TRIM = Trim()

# Sample rates of the sweep with their bucket widths in microseconds.
RATE_BUCKET_US = {"0.5Hz": 2_000_000, "1Hz": 1_000_000, "2Hz": 500_000, "3Hz": 333_000}
RATE_HZ = {"0.5Hz": 0.5, "1Hz": 1.0, "2Hz": 2.0, "3Hz": 3.0}
SWEEP_RATES = ("0.5Hz", "1Hz", "2Hz")
SWEEP_WINDOWS = tuple(range(15, 181, 15))


@dataclass(frozen=True)
class FeatureSpec:
    """Resampling and look-back of the feature table."""

    rate: str = "2Hz"
    window_minutes: int = 15
    channels: tuple[str, ...] = ("acc_x", "acc_y", "acc_z", "temperature")
    scaled: tuple[str, ...] = ("acc_x", "acc_y", "acc_z")

    @property
    def bucket_us(self) -> int:
        return RATE_BUCKET_US[self.rate]

    @property
    def hz(self) -> float:
        return RATE_HZ[self.rate]


@dataclass(frozen=True)
class SplitSpec:
    seed: int = 42
    test_fraction: float = 0.2
    validation_fraction: float = 0.25
    prefixes: int = 1024
    parts: tuple[str, ...] = field(default=("test", "validation", "train"))
