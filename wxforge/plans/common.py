"""Shared defaults of the end-to-end jobs."""

from __future__ import annotations

import datetime as dt

# Default evaluation date of the jobs ("today"), passed explicitly instead of
# reading the clock so that every run is reproducible.
AS_OF = dt.date(2024, 6, 15)
# Default time zone of wall-clock times in the stored tables.
TZ = "Asia/Shanghai"


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
