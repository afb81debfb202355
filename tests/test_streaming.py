"""Streams: the same results as the batch jobs, with nothing lost or repeated across a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from contrail.plans import loading
from contrail.sources.store import FlightStore
from contrail.sources.tables import read_table
from contrail.streaming.ingest import start_ingest_stream
from tests.conftest import sf_dir


# Each landed batch is written as its own folder of files.
NESTED = {"recursiveFileLookup": "true"}


def _land(df, folder: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_ingest_stream_equals_batch_and_survives_restart(spark):
    base = sf_dir("0.001")
    work = tempfile.mkdtemp(prefix="ingest-stream-")
    snapshots = read_table(spark, base, "snapshots")
    polls = [r[0] for r in snapshots.groupBy("request_id").agg(F.min("observed_at").alias("t"))
             .orderBy("t").select("request_id").collect()]
    landing = os.path.join(work, "landing")
    half = len(polls) // 2
    for i, p in enumerate(polls[:half]):
        _land(snapshots.filter(F.col("request_id") == p), landing, f"part-{i:03d}")
    pages, replies = read_table(spark, base, "flight_pages"), read_table(spark, base, "weather_replies")
    store = FlightStore(spark, base, os.path.join(work, "store"))
    ckpt = os.path.join(work, "checkpoint")
    start_ingest_stream(spark, landing, pages, replies, store, ckpt, max_files_per_trigger=1,
                        options=NESTED).awaitTermination()
    # More files land while the stream is stopped, one of them a second copy of an earlier poll.
    for i, p in enumerate(polls[half:], start=half):
        _land(snapshots.filter(F.col("request_id") == p), landing, f"part-{i:03d}")
    _land(snapshots.filter(F.col("request_id") == polls[0]), landing, "part-copy")
    start_ingest_stream(spark, landing, pages, replies, store, ckpt, max_files_per_trigger=2,
                        options=NESTED).awaitTermination()

    streamed = store.run_counts().drop("batch")
    assert streamed.count() == len(polls)
    assert streamed.select("request_id").distinct().count() == len(polls)

    batch_store = FlightStore(spark, base, os.path.join(work, "batch"))
    loading.ingest_polls(batch_store, snapshots, pages, replies)
    cols = loading.COUNT_COLUMNS
    assert sorted(tuple(r) for r in streamed.select(*cols).collect()) == \
        sorted(tuple(r) for r in batch_store.run_counts().select(*cols).collect())
    got = store.positions()
    assert got.count() == batch_store.positions().count()
    assert got.groupBy("indice").count().filter("count > 1").count() == 0
    assert store.legs().count() == batch_store.legs().count()


def test_poll_loading_invariants_and_replay(spark):
    base = sf_dir("0.001")
    work = tempfile.mkdtemp(prefix="poll-load-")
    snapshots = read_table(spark, base, "snapshots")
    pages, replies = read_table(spark, base, "flight_pages"), read_table(spark, base, "weather_replies")
    store = FlightStore(spark, base, os.path.join(work, "store"))
    loaded = loading.ingest_polls(store, snapshots, pages, replies)
    assert loaded == snapshots.select("request_id").distinct().count()
    top = read_table(spark, base, "positions").agg(F.max("indice")).first()[0]
    added = store.positions().filter(F.col("indice") > top)
    assert added.count() == store.run_counts().agg(F.sum("positions_accepted")).first()[0]
    assert added.groupBy("indice").count().filter("count > 1").count() == 0
    assert added.join(store.legs(), "unique_key", "left_anti").count() == 0
    assert store.legs().groupBy("unique_key").count().filter("count > 1").count() == 0
    # Landing the same polls again loads nothing.
    assert loading.ingest_polls(store, snapshots, pages, replies) == 0
    assert store.positions().filter(F.col("indice") > top).count() == added.count()


def test_polls_loaded_together_give_what_they_give_one_by_one(spark, tmp_path):
    base = sf_dir("0.001")
    tables = [read_table(spark, base, name) for name in ("snapshots", "flight_pages", "weather_replies")]
    together, single = (FlightStore(spark, base, str(tmp_path / name)) for name in ("together", "single"))
    polls = tables[0].groupBy("request_id").agg(F.min("observed_at").alias("t")).orderBy("t", "request_id").collect()
    assert loading.ingest_polls(together, *tables) == len(polls) > 1
    assert together.next_batch() == 1
    for batch, poll in enumerate(polls):
        loading.load_poll(single, *[table.filter(F.col("request_id") == poll["request_id"]) for table in tables], batch)
    for read in (lambda store: store.run_counts().drop("batch"), lambda store: store.rejects().drop("batch"), FlightStore.routes,
                 FlightStore.legs, FlightStore.positions):
        a, b = read(together), read(single)
        assert sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))
