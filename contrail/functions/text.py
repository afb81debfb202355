"""Text-cleaning column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three upper-case letters A-Z: the only accepted airport code shape.
AIRPORT_CODE_PATTERN = r"^[A-Z]{3}$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included.

    Spark's ``trim`` only removes spaces, so a regular expression is used.
    """
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_callsign(c: Column) -> Column:
    """Callsign as compared and stored: stripped, upper-cased, NULL as ''."""
    return F.upper(strip_ws(F.coalesce(c, F.lit(""))))


def airport_code(raw: Column) -> Column:
    """Raw airport text trimmed and upper-cased, kept only if exactly three letters A-Z."""
    v = F.upper(strip_ws(raw))
    return F.when(v.rlike(AIRPORT_CODE_PATTERN), v)


def non_empty(c: Column) -> Column:
    """True when the value is neither NULL nor the empty string."""
    return F.coalesce(c != "", F.lit(False))


# Free-text status prefixes (lower case) and the status each maps to, checked in this order.
STATUS_PREFIXES = [
    ("departing", ["expected", "scheduled", "taxiing"]),
    ("en route", ["en route", "arriving", "ready"]),
    ("arrived", ["just landed", "landed", "arrived"]),
]


def classify_status(raw: Column) -> Column:
    """Map free status text to departing, en route, arrived or unknown."""
    s = F.lower(F.regexp_replace(F.coalesce(raw, F.lit("")), "\n", " "))
    expr = None
    for status, prefixes in STATUS_PREFIXES:
        cond = None
        for p in prefixes:
            c = s.startswith(p)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    return expr.otherwise(F.lit("unknown"))
