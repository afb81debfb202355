"""Writing table versions as Parquet folders.

A job never overwrites a folder it reads: each write goes to a new folder
(the caller picks a fresh one per run, under the cluster-shared work folder),
and the written files are read back so later steps start from stored data
instead of re-running the lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail.session import path_exists


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to ``path`` (a folder that must not be in use)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def counted(df: DataFrame, write: Callable[[DataFrame], object]) -> int:
    """Run ``write`` on ``df`` and return how many rows went into it, counted by the write itself.

    The rows are counted last, in the tasks that write them, so a task that is run again counts once.
    """
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get.get("rows", 0)


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan a written Parquet folder (with ``schema`` when given)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# Exported times keep their microseconds.
TIME_FORMATS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_records(df: DataFrame, path: str, fmt: str = "json") -> int:
    """Write ``df`` as JSON records (missing values as null, never dropped or 'NaN') or CSV with a header.

    Returns the number of records written.
    """
    doubles = [c for c, t in df.dtypes if t in ("double", "float")]
    clean = df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(t)) for c, t in df.dtypes if c in doubles})
    if fmt == "json":
        return counted(clean, lambda rows: rows.write.mode("overwrite").options(ignoreNullFields="false", **TIME_FORMATS).json(path))
    if fmt == "csv":
        return counted(clean, lambda rows: rows.write.mode("overwrite").options(header="true", **TIME_FORMATS).csv(path))
    raise ValueError(f"format must be json or csv, not {fmt!r}")


class FlightStore:
    """Routes, legs and positions kept as base tables plus ordered per-batch change rows.

    Each load writes, under ``root``, the route and leg update rows and the new
    position rows of one batch, then a manifest row naming the batch and its
    polls; a batch without its manifest row is ignored by readers, so a load
    that dies half-way leaves no trace, and a poll already in the manifest is
    never loaded again. Current routes and legs are the keyed fold of base
    rows and all committed update rows in batch order; positions are the base
    rows plus every committed batch's appended rows. ``compact`` folds the
    committed changes into a new base.
    """

    def __init__(self, spark: SparkSession, base_dir: str, root: str):
        from contrail.sources.tables import read_table

        self.spark = spark
        self.root = root.rstrip("/")
        self._base = {n: read_table(spark, base_dir, n) for n in ("routes", "legs", "positions")}

    # -- reading -----------------------------------------------------------------
    def _committed(self, kind: str, schema) -> DataFrame | None:
        path = f"{self.root}/{kind}"
        if not path_exists(self.spark, path):
            return None
        manifest = self.manifest()
        if manifest is None:
            return None
        df = self.spark.read.schema(schema).parquet(path) if schema is not None else self.spark.read.option("mergeSchema", "true").parquet(path)
        return df.join(manifest.select("batch").distinct(), "batch", "left_semi")

    def manifest(self) -> DataFrame | None:
        path = f"{self.root}/manifest"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).withColumn("batch", F.col("batch").cast("bigint"))

    def loaded_polls(self) -> DataFrame:
        m = self.manifest()
        return m.select("request_id") if m is not None else self.spark.createDataFrame([], "request_id string")

    def next_batch(self) -> int:
        m = self.manifest()
        if m is None:
            return 0
        top = m.agg(F.max("batch")).first()[0]
        return 0 if top is None else int(top) + 1

    def routes(self, seen: DataFrame | None = None) -> DataFrame:
        """Current routes; with ``seen`` (rows with a callsign), only those callsigns' routes."""
        from contrail.operators.ingest import upsert_routes

        base = self._base["routes"]
        upd = self._committed("route_updates", None)
        if seen is not None:
            keys = seen.select("callsign").distinct()
            base = base.join(keys, "callsign", "left_semi")
            upd = None if upd is None else upd.join(keys, "callsign", "left_semi")
        return base if upd is None else upsert_routes(base, upd)

    def legs(self, seen: DataFrame | None = None) -> DataFrame:
        """Current legs; with ``seen`` (callsign, icao24 rows), only those aircraft's legs.

        Every row of one leg key shares its aircraft, so restricting base and
        update rows before the fold gives the same legs while reading only the
        aircraft a poll saw.
        """
        from contrail.operators.ingest import upsert_legs

        base = self._base["legs"]
        upd = self._committed("leg_updates", None)
        if seen is not None:
            keys = seen.select("callsign", "icao24").distinct()
            base = base.join(keys, ["callsign", "icao24"], "left_semi")
            upd = None if upd is None else upd.join(keys, ["callsign", "icao24"], "left_semi")
        return base if upd is None else upsert_legs(base, upd)

    def positions(self) -> DataFrame:
        from contrail import schemas

        added = self._committed("positions", None)
        base = self._base["positions"]
        return base if added is None else base.unionByName(added.select(*schemas.POSITION_COLUMNS))

    def max_indice(self) -> int:
        """Highest position serial in use.

        Every commit records its high-water mark in the manifest, so only the
        first load of a store scans the base positions' ``indice`` column.
        """
        m = self.manifest()
        if m is not None:
            top = m.agg(F.max("max_indice")).first()[0]
            if top is not None:
                return int(top)
        return self._base["positions"].agg(F.max("indice")).first()[0] or 0

    # -- writing -----------------------------------------------------------------
    def commit(self, batch: int, polls: DataFrame, route_updates: DataFrame, leg_updates: DataFrame,
               positions: DataFrame, counts: DataFrame, rejects: DataFrame) -> None:
        """Write one batch's change rows and rejected rows, then its manifest rows (the commit point)."""
        previous = self.max_indice()
        # Updates of a batch that holds several polls in order carry their poll's turn.
        route_updates, leg_updates = (df if "turn" in df.columns else df.withColumn("turn", F.lit(0).cast("bigint")) for df in (route_updates, leg_updates))
        for name, df in (("route_updates", route_updates), ("leg_updates", leg_updates), ("positions", positions),
                         ("run_counts", counts), ("rejects", rejects)):
            df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch}")
        added = self.spark.read.parquet(f"{self.root}/positions/batch={batch}").agg(F.max("indice")).first()[0]
        high = max(previous, added or 0)
        polls.select("request_id", F.lit(high).cast("bigint").alias("max_indice")).distinct().write.mode(
            "overwrite").parquet(f"{self.root}/manifest/batch={batch}")

    def run_counts(self) -> DataFrame | None:
        return self._committed("run_counts", None)

    def rejects(self) -> DataFrame | None:
        """Route, leg and position rows that loads refused, each with its reason."""
        return self._committed("rejects", None)

    def compact(self, out_dir: str) -> dict[str, str]:
        """Write the current routes, legs and positions as a new set of base tables under ``out_dir``.

        Legs and positions are partitioned by flight date, so date-bounded
        queries read only the days they ask for.
        """
        paths = {}
        for name, df, parts in (("routes", self.routes(), None), ("legs", self.legs(), ["flight_date"]),
                                ("positions", self.positions(), ["flight_date"])):
            paths[name] = write_table(df, f"{out_dir.rstrip('/')}/{name}.parquet", parts)
        return paths
