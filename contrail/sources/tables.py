"""Typed scans of the stored tables.

Every scan uses the table's explicit schema, so column pruning and filter
pushdown reach the Parquet reader and no schema is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from contrail import schemas


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` of ``base_dir`` is stored."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def scan_table(spark: SparkSession, base_dir: str, name: str, *filters: Column, columns: list[str] | None = None) -> DataFrame:
    """Typed scan with bound filter expressions and an optional projection.

    Filters are Column expressions, never concatenated SQL text, so user
    values cannot change the query's shape; Catalyst pushes them to the scan.
    """
    df = read_table(spark, base_dir, name)
    for f in filters:
        df = df.filter(f)
    if columns:
        df = df.select(*columns)
    return df


def landed_source(base_dir: str, name: str) -> tuple[str, dict[str, str]]:
    """Path and options that let a file stream source read table ``name`` of ``base_dir``.

    A landing folder is normally a directory of files; a table stored as a
    single ``{name}.parquet`` is read through a glob rooted at its folder.
    """
    return f"{table_path(base_dir, name)}*", {"basePath": base_dir.rstrip("/")}
