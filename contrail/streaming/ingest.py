"""Continuous ingestion: landed snapshot files are loaded into the flight store as they arrive.

Files are read with a file stream source (explicit schema). Each micro-batch
hands its fetch rows to the same loader as the batch job, which applies its
polls in time order. Progress is checkpointed by Structured Streaming; the store's manifest
makes a replayed micro-batch (after a failure or restart) a no-op for polls
already committed, so every poll is loaded exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail import schemas
from contrail.plans.loading import COUNT_COLUMNS, ingest_polls
from contrail.session import run_dir
from contrail.sources.store import FlightStore
from contrail.sources.tables import landed_source, read_table


def start_ingest_stream(spark: SparkSession, snapshots_path: str, pages: DataFrame, replies: DataFrame,
                        store: FlightStore, checkpoint: str, available_now: bool = True,
                        trigger_seconds: int = 120, max_files_per_trigger: int | None = None,
                        options: dict[str, str] | None = None):
    """Start the stream over landed snapshot files at ``snapshots_path``; returns the StreamingQuery."""
    reader = spark.readStream.schema(schemas.SNAPSHOTS).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.parquet(snapshots_path)

    def load(batch: DataFrame, _batch_id: int) -> None:
        ingest_polls(store, batch, pages, replies)

    writer = landed.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def ingest_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingestion stream over the landed snapshots until caught up; returns per-poll counts."""
    root = out_dir or run_dir(spark, "ingest_stream")
    store = FlightStore(spark, base_dir, f"{root}/store")
    path, options = landed_source(base_dir, "snapshots")
    query = start_ingest_stream(
        spark, path, read_table(spark, base_dir, "flight_pages"), read_table(spark, base_dir, "weather_replies"),
        store, f"{root}/checkpoint", options=options)
    query.awaitTermination()
    counts = store.run_counts()
    if counts is None:
        return spark.createDataFrame([], ", ".join(f"{c} {'string' if c == 'request_id' else 'bigint'}"
                                                   for c in COUNT_COLUMNS))
    return counts.select(*COUNT_COLUMNS)
