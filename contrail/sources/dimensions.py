"""Airport and country dimensions, loaded from their source lists, and pattern search over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AIRPORTS_CSV_SCHEMA = (
    "airport_code string, airport_name string, latitude double, longitude double, country_code string, "
    "zone_code string"
)


# The list files: ';'-separated with a header; values kept exactly as written (no trimming).
CSV_OPTIONS = {"sep": ";", "header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """The airport list file: ';'-separated with a header, columns taken by position.

    ``line_no`` increases with the row's place in the file (task order, then
    row order), so "first line wins" survives splitting the file across tasks.
    """
    df = spark.read.options(**CSV_OPTIONS).schema(AIRPORTS_CSV_SCHEMA).csv(path)
    return df.withColumn("line_no", F.monotonically_increasing_id())


# Columns of the country list file kept by position (1-based): English name and two-letter code.
COUNTRY_NAME_COLUMN, COUNTRY_CODE_COLUMN = 2, 5


def read_countries_csv(spark: SparkSession, path: str) -> DataFrame:
    """The country list file: ';'-separated with a header, empty fields as NULL, quoted fields may span lines.

    Only the English name and the two-letter code are kept, taken by position.
    """
    df = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    cols = df.columns
    return df.select(
        F.monotonically_increasing_id().alias("line_no"),
        F.col(f"`{cols[COUNTRY_NAME_COLUMN - 1]}`").alias("name_en"),
        F.col(f"`{cols[COUNTRY_CODE_COLUMN - 1]}`").alias("iso2"),
    )


def load_airports(raw: DataFrame) -> DataFrame:
    """One row per exact airport code, with the values of its lowest-numbered line; zone dropped."""
    first = F.min_by(
        F.struct("airport_name", "latitude", "longitude", "country_code"), F.col("line_no")
    ).alias("a")
    return raw.groupBy("airport_code").agg(first).select("airport_code", "a.*")


def load_countries(raw: DataFrame) -> DataFrame:
    """One row per exact English name; an empty code is NULL; the smallest code wins."""
    iso2 = F.when(F.col("iso2") != "", F.col("iso2"))
    return (
        raw.filter(F.col("name_en").isNotNull())
        .groupBy(F.col("name_en").alias("country_name"))
        .agg(F.min(iso2).alias("country_code"))
    )


def _pattern_filters(df: DataFrame, whole: dict[str, str | None], contains: dict[str, str | None]) -> DataFrame:
    # A user's % and _ remain wildcards; NULL values never match.
    for col, pattern in whole.items():
        if pattern is not None:
            df = df.filter(F.col(col).ilike(pattern))
    for col, text in contains.items():
        if text is not None:
            df = df.filter(F.col(col).ilike(f"%{text}%"))
    return df


def search_airports(airports: DataFrame, code: str | None = None, name: str | None = None,
                    country: str | None = None, limit: int = 50) -> DataFrame:
    """Airports matching every given filter, ordered by code, first ``limit``."""
    if limit < 1:
        raise ValueError("limit must be at least 1")
    df = _pattern_filters(airports, {"airport_code": code, "country_code": country}, {"airport_name": name})
    return df.orderBy("airport_code").limit(limit)


def search_countries(countries: DataFrame, code: str | None = None, name: str | None = None,
                     limit: int = 20) -> DataFrame:
    """Countries matching every given filter, ordered by name, first ``limit``."""
    if limit < 1:
        raise ValueError("limit must be at least 1")
    df = _pattern_filters(countries, {"country_code": code}, {"country_name": name})
    return df.orderBy("country_name").limit(limit)
