"""Loads into the store: serials, closures, folders given as URIs, odd payloads and empty inputs."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from contrail import schemas
from contrail.operators import ingest as I
from contrail.operators import model as M
from contrail.operators.numbering import number_rows
from contrail.plans import loading
from contrail.plans import model as model_jobs
from contrail.session import path_exists
from contrail.sources import feed
from contrail.sources.store import FlightStore, export_records

from .conftest import sf_dir


def test_numbers_are_dense_over_many_stored_rows(spark, tmp_path):
    path = str(tmp_path / "rows")
    rows = spark.range(2_000_000).select(F.xxhash64("id").alias("a"), "id", F.sha2(F.col("id").cast("string"), 256).alias("b"))
    rows.write.parquet(path)
    numbered = number_rows(spark.read.parquet(path), [F.col("a"), F.col("id")], name="n", partitions=16)
    found = numbered.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(found) == (2_000_000, 0, 1_999_999)


def test_load_on_a_uri_folder_gives_distinct_serials_and_is_not_repeated(spark, tmp_path):
    root = f"file://{tmp_path}/store"
    loading.load_batch(spark, sf_dir("0.01"), root)
    store = FlightStore(spark, sf_dir("0.01"), root)
    added = store._committed("positions", None)
    assert added.count() == added.select("indice").distinct().count() > 0
    assert store.next_batch() == 1 and path_exists(spark, f"{root}/manifest")
    assert store.rejects().filter("reason IS NULL").isEmpty()
    counts = store.run_counts().agg(F.sum("positions_offered") - F.sum("positions_accepted")).first()[0]
    assert store.rejects().filter("table_name = 'positions'").count() == counts
    assert store.positions().count() == store._base["positions"].count() + added.count()


def test_a_page_seen_in_the_batch_outlasts_a_closure(spark):
    at = datetime(2026, 3, 30, 14)
    leg = ("K", "AB1", "aaaaaa", at.date(), "10:00:00", None, "12:00:00", None, "departing", datetime(2026, 3, 30, 10))
    legs = spark.createDataFrame([leg], spark.createDataFrame([], schemas.TABLES["legs"]).select(*schemas.LEG_COLUMNS).schema)
    seen = spark.createDataFrame([("AB1", "aaaaaa", at)], "callsign string, icao24 string, observed_at timestamp_ntz")
    closures = loading._closure_rows(I.close_stale_legs(legs, seen), legs, at).select(*loading.LEG_UPDATE_COLUMNS)
    assert closures.count() == 1
    page = legs.withColumns({"status": F.lit("en route"), "last_update": F.lit(at).cast("timestamp_ntz"),
                             "observed_at": F.lit(at).cast("timestamp_ntz"), "page_id": F.lit(7).cast("bigint")})
    updates = closures.unionByName(page.select(*loading.LEG_UPDATE_COLUMNS))
    assert I.upsert_legs(legs, updates).first()["status"] == "en route"


@pytest.mark.parametrize("time", [1.5, "soon", None])
def test_an_odd_feed_time_keeps_the_states(spark, time):
    """A made-up feed body."""
    body = json.dumps({"time": time, "states": [["aaaaaa", "AB1", "X", 1, 2, 3.5, 4.5]]})
    at = datetime(2026, 3, 30, 14)
    df = spark.createDataFrame([("r", 1, at, at, "200", body)], schemas.TABLES["snapshots"])
    assert feed.parse_snapshot_states(df).select("icao24", "longitude").collect() == [("aaaaaa", 3.5)]


def test_an_odd_weather_condition_keeps_the_temperature(spark):
    """Made-up weather replies."""
    bodies = [{"temp_c": 3.5, "condition": "Sunny"}, {"temp_c": 3.5, "condition": {"text": "Rain"}}]
    rows = [("r", 1.0, float(i), 200, json.dumps({"current": body}), datetime(2026, 3, 30)) for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, schemas.TABLES["weather_replies"])
    found = feed.parse_weather(df).orderBy("longitude").select("temperature", "global_condition").collect()
    assert found == [(3.5, None), (3.5, "Rain")]


@pytest.mark.parametrize("kind", ["json", "csv"])
def test_exports_keep_microseconds(spark, tmp_path, kind):
    at = datetime(2026, 3, 30, 1, 2, 3, 123456)
    df = spark.createDataFrame([(at,)], "t timestamp_ntz")
    export_records(df, str(tmp_path / kind), kind)
    assert ".123456" in "".join(path.read_text() for path in (tmp_path / kind).glob("part-*"))


def test_a_feature_without_values_stays_null(spark):
    kinds = ", ".join(f"{name} double" for name in M.NUMERIC_FEATURES)
    train = spark.createDataFrame([(1, *[None] * len(M.NUMERIC_FEATURES))], f"indice bigint, {kinds}")
    assert tuple(M.impute_means(train, train).first())[1:] == (None,) * len(M.NUMERIC_FEATURES)


def test_no_positions_give_no_training_run_and_no_predictions(spark, tmp_path):
    for name in ("positions", "legs", "model_runs"):
        table = spark.read.parquet(f"{sf_dir('0.001')}/{name}.parquet")
        (table if name == "model_runs" else table.limit(0)).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert model_jobs.train_and_promote_model(spark, str(tmp_path), str(tmp_path / "a")).isEmpty()
    assert model_jobs.score_current_flights(spark, str(tmp_path), str(tmp_path / "b")).isEmpty()
