"""Time helpers: look-back windows, audit times and run stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds used when the look-back window is switched off.
OPEN_WINDOW = (dt.date(1900, 1, 1), dt.date(2100, 1, 1))
DEFAULT_LOOKBACK_DAYS = 30


def window_bounds(as_of: dt.date | None = None, days: int = DEFAULT_LOOKBACK_DAYS,
                  enabled: bool = True) -> tuple[dt.date, dt.date]:
    """Inclusive date bounds: ``as_of - days`` to ``as_of`` (``days + 1`` dates)."""
    if not enabled:
        return OPEN_WINDOW
    as_of = as_of or dt.date.today()
    return as_of - dt.timedelta(days=days), as_of


def in_window(col: Column | str, bounds: tuple[dt.date, dt.date]) -> Column:
    """True when the date of ``col`` lies within the inclusive bounds.

    Written as a half-open range on the column itself (from the first day's start to
    the start of the day after the last), so Parquet scans can skip row groups; the
    date-string literals take the column's own type, date or timestamp. A NULL
    value gives NULL, which filters and ``count_if`` treat as outside.
    """
    col = F.col(col) if isinstance(col, str) else col
    lo, hi = bounds
    after_hi = hi + dt.timedelta(days=1)
    return (col >= F.lit(lo.isoformat())) & (col < F.lit(after_hi.isoformat()))


def date_window(df, cols, as_of: dt.date | None = None, days: int = DEFAULT_LOOKBACK_DAYS,
                enabled: bool = True):
    """Rows whose every column in ``cols`` has its date inside the look-back window."""
    bounds = window_bounds(as_of, days, enabled)
    cols = [cols] if isinstance(cols, str) else list(cols)
    out = df
    for c in cols:
        out = out.filter(in_window(c, bounds))
    return out


def ntz(value: dt.datetime) -> Column:
    """A zoneless timestamp literal, independent of the session time zone."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def run_stamp(now: dt.datetime | None = None) -> dt.datetime:
    """One stamp per run: UTC, without zone, to the second."""
    now = now or dt.datetime.now(dt.timezone.utc)
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return now.replace(microsecond=0)


# Zone the original reports were stamped in.
REPORT_ZONE = "America/Denver"


def zoned_stamp(col: Column | str, zone: str = REPORT_ZONE) -> Column:
    """A zoneless UTC stamp shown as local wall time of ``zone``, to the second.

    Histories store UTC; a report can show the stamp where its readers are.
    """
    col = F.col(col) if isinstance(col, str) else col
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), col.cast("timestamp_ntz"))
    return F.date_format(local, "yyyy-MM-dd HH:mm:ss")
