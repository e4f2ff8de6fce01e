"""Parsing of mixed-format timestamp text into UTC instants.

Formats are tried in order on the trimmed text and the first that parses to a valid
calendar time wins; nothing matching gives NULL. Each format is guarded by a pattern of
its exact shape and parsed with an explicit UTC offset, so the result does not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleslake.functions.text import strip

ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"
SPACED_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DAY_FIRST = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"
BARE_DATE = r"^\d{4}-\d{2}-\d{2}$"
EPOCH_SECONDS = r"^-?\d{1,12}$"
# Epoch seconds are accepted up to the end of year 9999.
MAX_EPOCH_SECONDS = 253402300799


def _utc_pattern(s: Column, pattern: str) -> Column:
    return F.try_to_timestamp(F.concat(s, F.lit(" +00:00")), F.lit(f"{pattern} XXX"))


def parse_mixed_timestamp(c: Column | str) -> Column:
    """ISO-8601 with zone; 'yyyy-MM-dd HH:mm:ss'; 'dd/MM/yyyy HH:mm'; 'yyyy-MM-dd'; epoch seconds."""
    s = strip(F.col(c) if isinstance(c, str) else c)
    epoch = s.try_cast("bigint")
    return F.coalesce(
        F.when(s.rlike(ISO_WITH_ZONE), s.try_cast("timestamp")),
        F.when(s.rlike(SPACED_DATETIME), _utc_pattern(s, "yyyy-MM-dd HH:mm:ss")),
        F.when(s.rlike(DAY_FIRST), _utc_pattern(s, "dd/MM/yyyy HH:mm")),
        F.when(s.rlike(BARE_DATE), _utc_pattern(s, "yyyy-MM-dd")),
        F.when(
            s.rlike(EPOCH_SECONDS) & (F.abs(epoch) <= MAX_EPOCH_SECONDS),
            F.timestamp_seconds(epoch),
        ),
    )
