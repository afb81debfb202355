"""Clock-time column expressions.

Stored clock times are text ``HH:mm:ss`` with no date or zone; page clock
texts are free-form (``11:05PM CET``, ``1:05 PM``, ``9h30``). All parsing is
built-in regular expressions and arithmetic, so it stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored clock: hour of one or two digits, then two-digit minutes and seconds.
STORED_CLOCK_PATTERN = r"^(\d{1,2}):(\d{2}):(\d{2})$"

# A page clock: the first "H:MM" or "HH:MM", optionally followed directly by AM or PM.
PAGE_CLOCK_PATTERN = r"(\d{1,2}):(\d{2})(AM|PM)?"


def clock_seconds(clock: Column) -> Column:
    """Seconds after midnight of a stored ``HH:mm:ss`` clock; NULL if unreadable."""
    parts = F.split(clock, ":")
    hi, mi, si = (F.get(parts, i).try_cast("int") for i in range(3))
    ok = clock.rlike(STORED_CLOCK_PATTERN) & (hi < 24) & (mi < 60) & (si < 60)
    return F.when(ok, (hi * 3600 + mi * 60 + si).cast("long"))


def page_clock(text: Column) -> Column:
    """A page clock text as 24-hour ``HH:mm:00``, or NULL.

    Takes the first ``H:MM`` substring, with ``AM``/``PM`` only when attached
    directly. With AM/PM the hour must be 1-12 (12AM is 00, 12PM is 12);
    without, 0-23. Minutes 0-59. Zones and other text are ignored.
    """
    def g(i: int) -> Column:
        return F.regexp_extract(text, PAGE_CLOCK_PATTERN, i)

    matched = F.coalesce(text.rlike(PAGE_CLOCK_PATTERN), F.lit(False))
    h, m, ampm = g(1).try_cast("int"), g(2).try_cast("int"), g(3)
    valid = matched & m.between(0, 59) & F.when(
        ampm == "", h.between(0, 23)
    ).otherwise(h.between(1, 12))
    hour24 = (
        F.when(ampm == "AM", F.pmod(h, F.lit(12)))
        .when(ampm == "PM", F.pmod(h, F.lit(12)) + 12)
        .otherwise(h)
    )
    return F.when(valid, F.format_string("%02d:%02d:00", hour24, m))
