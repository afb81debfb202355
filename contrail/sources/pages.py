"""Landed schedule pages -> raw field texts.

Positional HTML lookups cannot be written as built-in expressions, so pages
are parsed in Arrow batches with ``mapInPandas``: each task parses only its
own partition's pages, and only the page's key columns and html travel to
Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.html import FIELD_NAMES, extract_fields
from contrail.session import ship_package

PAGE_FIELDS_SCHEMA = (
    "page_id bigint, callsign string, icao24 string, observed_at timestamp_ntz, page_ok boolean, "
    + ", ".join(f"{n} string" for n in FIELD_NAMES)
)


def _extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        fields = [extract_fields(h if isinstance(h, str) else None) for h in pdf["html"]]
        out = pdf[["page_id", "callsign", "icao24", "observed_at"]].copy()
        out["page_ok"] = pdf["html"].notna()
        for name in FIELD_NAMES:
            out[name] = [f[name] for f in fields]
        yield out


def extract_page_fields(pages: DataFrame) -> DataFrame:
    """Raw airline, airport, status and four clock texts of each page; NULL where missing. Pages are parsed where they are read."""
    ship_package(pages.sparkSession)
    src = pages.select("page_id", "callsign", "icao24", "observed_at", "html")
    return src.mapInPandas(_extract_batches, PAGE_FIELDS_SCHEMA).withColumn("page_ok", F.coalesce("page_ok", F.lit(False)))
