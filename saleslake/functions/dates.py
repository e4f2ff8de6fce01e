"""Calendar arithmetic on instants that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_time(ts: Column | str, zone: str = UTC) -> Column:
    """The wall-clock time (timestamp_ntz) of an instant in ``zone``."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), _col(ts).cast("timestamp_ntz"))


def local_date(ts: Column | str, zone: str = UTC) -> Column:
    """Calendar date of an instant in ``zone`` (default UTC), whatever the session zone."""
    return wall_time(ts, zone).cast("date")


def month_start(ts: Column | str, zone: str = UTC) -> Column:
    """First day of the calendar month of an instant in ``zone``."""
    return F.trunc(local_date(ts, zone), "month")


def folder_date(year: Column | str = "year", month: Column | str = "month", day: Column | str = "day") -> Column:
    """The date named by ``year=/month=/day=`` folder columns."""
    return F.make_date(_col(year), _col(month), _col(day))
