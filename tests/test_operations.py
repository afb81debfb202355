"""Rejected rows, run metrics, overnight repairs, rotations, drift and splits, on small made-up rows and the sample tables."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions.html import extract_fields
from contrail.operators import ingest as I
from contrail.operators import model as M
from contrail.operators import repair
from contrail.operators.drift import feature_drift
from contrail.operators.numbering import running_totals
from contrail.operators.rotations import aircraft_rotations
from contrail.operators.run_metrics import run_samples
from contrail.plans import loading
from contrail.sources import feed
from contrail.sources.store import FlightStore

from .conftest import odd_dir, sf_dir

DAY = datetime(2026, 3, 30, 14)


@pytest.mark.parametrize("odd", ["<![foo[ x ]]>", "<![ endif]>", "<![if x]>", "<![foo", "<!", "<![CDATA[ x ]]>"])
def test_an_unknown_declaration_costs_no_field(odd):
    page = f'<div>{odd}<p class="flightPageSummaryStatus"> En route </p></div>'
    assert extract_fields(page)["status_raw"] in ("En route", None if ">" not in odd else "En route")
    assert extract_fields(f'<p class="flightPageSummaryStatus">Arrived</p>{odd}')["status_raw"].startswith("Arrived")


def snapshot_rows(spark, *rows):
    """Made-up feed bodies: (attempt, minutes until landed, outcome, body)."""
    values = [("p", attempt, DAY, DAY + timedelta(minutes=landed), outcome, body) for attempt, landed, outcome, body in rows]
    return spark.createDataFrame(values, schemas.SNAPSHOTS)


def body(*states) -> str:
    return json.dumps({"time": 1, "states": list(states)})


def test_one_successful_fetch_counts_for_each_poll(spark):
    one, two = body(["a"]), body(["b"])
    first = [row["icao24"] for row in feed.parse_snapshot_states(snapshot_rows(spark, (2, 1, "200", one), (1, 1, "200", two), (3, 0, "500", None))).collect()]
    assert first == ["b"]
    with_body = feed.parse_snapshot_states(snapshot_rows(spark, (1, 1, "200", None), (1, 1, "200", one)))
    assert [row["icao24"] for row in with_body.collect()] == ["a"]


def test_an_odd_state_costs_no_other(spark):
    df = feed.parse_snapshot_states(snapshot_rows(spark, (1, 0, "200", body(["a"], None, 5, {"x": 1}, ["b", " C\t"]))))
    assert [(row["pos"], row["icao24"], row["callsign"]) for row in df.orderBy("pos").collect()] == [(0, "a", None), (4, "b", " C\t")]


def test_routes_and_legs_are_checked_before_a_load(spark):
    routes = spark.createDataFrame(
        [("AB1", "x" * 100, "AAA", None), ("AB2", "x" * 101, None, None), (None, "x", None, None), ("AB3", "x", "AAAA", None)],
        "callsign string, airline_name string, origin_code string, destination_code string")
    assert [row["reason"] for row in I.route_reject_reason(routes).collect()] == [None, "too_long", "missing_field", "too_long"]
    rows = [(key, call, "a", day, clock, "arrived") for key, call, day, clock in (
        ("k1", "AB1", DAY.date(), "10:00:00"), ("k2", "AB2", DAY.date(), "10:00:00"), ("k3", "AB2", None, "10:00:00"), ("k4", "A" * 11, DAY.date(), "10:00:00"))]
    legs = spark.createDataFrame(rows, "unique_key string, callsign string, icao24 string, flight_date date, departure_scheduled string, status string")
    found = I.leg_reject_reason(routes.filter("callsign = 'AB1'"), legs)
    assert {row["unique_key"]: row["reason"] for row in found.collect()} == {
        "k1": None, "k2": "unknown_route", "k3": "missing_field", "k4": "too_long"}


def test_rejects_add_up(spark, tmp_path):
    """The odd copies of the sample tables: per table, what was offered and not accepted is what was rejected."""
    root, base = str(tmp_path / "store"), odd_dir()
    loaded = {row["table_name"]: row for row in loading.load_batch(spark, base, root).collect()}
    rejects = FlightStore(spark, base, root).rejects()
    counts = {row["table_name"]: row["count"] for row in rejects.groupBy("table_name").count().collect()}
    assert {name: row["rows_offered"] - row["rows_accepted"] for name, row in loaded.items()} == {name: counts.get(name, 0) for name in loaded}
    assert rejects.filter("reason IS NULL").isEmpty() and counts["positions"] > 0


def test_published_runs_add_up_and_are_not_repeated(spark, tmp_path):
    root, base = str(tmp_path / "store"), sf_dir("0.001")
    first = loading.publish_run_metrics(spark, base, root).collect()
    assert len(first) == 7 * spark.read.parquet(f"{base}/snapshots.parquet").select("request_id").distinct().count()
    assert len(loading.publish_run_metrics(spark, base, root).collect()) == len(first)


def test_run_samples_carry_totals_in_poll_order(spark):
    polls = [(f"p{at}", DAY + timedelta(minutes=at), "200" if at % 3 else "500") for at in range(40)]
    counts = [(poll, at, at, 0, at, 2 * at, 3 * at) for at, (poll, *_) in enumerate(polls)]
    df = spark.createDataFrame(counts, "request_id string, extracted long, scrape long, direct long, routes_upserted long, legs_upserted long, positions_accepted long")
    snapshots = spark.createDataFrame([(poll, at + timedelta(seconds=late), outcome) for poll, at, outcome in polls for late in (5, 0)], "request_id string, observed_at timestamp_ntz, outcome string")
    found = {(row["request_id"], row["metric"], tuple(label["value"] for label in row["labels"])): (row["ts"], row["value"]) for row in run_samples(df, snapshots).collect()}
    assert len(found) == 7 * len(polls)
    for at, (poll, ts, outcome) in enumerate(polls):
        assert found[poll, "etl_rows_loaded_total", ("etl", "legs")] == (ts, 2 * sum(range(at + 1)))
        assert found[poll, "etl_api_errors_run", ("etl",)] == (ts, float(outcome != "200"))
        assert found[poll, "etl_triage_run", ("etl", "scrape")] == (ts, at)


def test_running_totals_equal_a_plain_sum(spark):
    values = [(at * 7 % 501, at % 5) for at in range(501)]
    found = running_totals(spark.createDataFrame(values, "place long, n long").repartition(4), [F.col("place")], ["n"]).collect()
    ordered = sorted(values)
    assert {row["place"]: row["n_total"] for row in found} == {place: sum(n for _, n in ordered[: at + 1]) for at, (place, _) in enumerate(ordered)}


def test_split_by_leg_keeps_legs_whole(spark):
    rng = random.Random(4)
    sizes = [rng.randint(1, 60) for _ in range(300)]
    rows = [(leg * 100 + at, f"leg{leg}") for leg, size in enumerate(sizes) for at in range(size)]
    df = spark.createDataFrame(rows, "indice long, unique_key string")
    split = {row["indice"]: (row["unique_key"], row["side"]) for row in M.split_by_leg(df).collect()}
    assert len({*split.values()}) == len(sizes)
    assert abs(sum(side == "test" for _, side in split.values()) - len(rows) / 5) <= max(sizes)
    again = M.split_by_leg(df.repartition(7).orderBy(F.desc("indice"))).collect()
    assert {row["indice"]: (row["unique_key"], row["side"]) for row in again} == split
    assert M.split_by_leg(df.limit(0)).isEmpty()


def test_a_feature_without_values_does_not_stop_training(spark):
    rows = [(at, f"AB{at % 3}", "a", 1.0 * at, None if at % 4 else 2.0, None, 3.0, "Rain", 5.0 * at, 6.0 * at) for at in range(60)]
    train = spark.createDataFrame(rows, "indice long, callsign string, icao24 string, longitude double, latitude double, geo_altitude double, "
                                        "velocity double, global_condition string, departure_difference double, arrival_difference double")
    codes = M.fit_category_codes(train)
    assert {(row["feature"], row["value"], row["code"]) for row in codes.collect()} == {
        ("callsign", "AB0", 0), ("callsign", "AB1", 1), ("callsign", "AB2", 2), ("icao24", "a", 0), ("global_condition", "Rain", 0)}
    found = M.predict(M.train_delay_model(train, codes), train, codes).select("prediction", "arrival_difference").collect()
    assert max(abs(row[0] - row[1]) for row in found) < 60


def legs_frame(spark, rows):
    """Made-up legs: (callsign, date, scheduled departure, status, last update, actual arrival)."""
    made = [(f"{call}_a_{day}_{clock}", call, "a", day, f"{clock}:00", None, "12:00:00", arrived, status, update)
            for call, day, clock, status, update, arrived in rows]
    return spark.createDataFrame(made, schemas.LEGS).select(*schemas.LEG_COLUMNS)


def test_a_flight_dated_a_day_late_joins_its_first_leg(spark):
    night = datetime(2026, 3, 31, 0, 30)
    legs = legs_frame(spark, [
        ("AB1", date(2026, 3, 30), "22:00", "en route", datetime(2026, 3, 30, 23), None), ("AB1", date(2026, 3, 31), "22:00", "arrived", night, "00:20:00"),
        ("AB2", date(2026, 3, 31), "21:00", "en route", night, None), ("AB3", date(2026, 3, 31), "06:30", "en route", night, None),
        ("AB4", date(2026, 3, 31), "22:00", "departing", night, None), ("AB5", date(2026, 3, 31), "22:00", "arrived", None, None)])
    keys = ["AB1_a_2026-03-31_22:00"] * 3 + ["AB1_a_2026-03-30_22:00"] * 2 + ["AB3_a_2026-03-31_06:30"]
    empty = spark.createDataFrame([], schemas.POSITIONS)
    values = [{"indice": at, "unique_key": key, "flight_date": date(2026, 3, 31)} for at, key in enumerate(keys)]
    positions = spark.createDataFrame([tuple(value.get(name) for name in empty.columns) for value in values], "struct<" + ",".join(f"{n}:{t}" for n, t in empty.dtypes) + ">")
    misdated = repair.misdated_legs(legs)
    report = {row["unique_key"]: tuple(row)[1:] for row in repair.repair_report(legs, positions, misdated).collect()}
    assert report == {"AB1_a_2026-03-31_22:00": ("AB1_a_2026-03-30_22:00", True, 3), "AB2_a_2026-03-31_21:00": ("AB2_a_2026-03-30_21:00", False, 0)}
    after = {row["unique_key"]: row for row in repair.repaired_legs(legs, misdated).collect()}
    joined = after["AB1_a_2026-03-30_22:00"]
    assert len(after) == 5 and (joined["status"], joined["arrival_actual"], joined["last_update"], joined["flight_date"]) == ("arrived", "00:20:00", night, date(2026, 3, 30))
    moved = repair.repaired_positions(positions, misdated).groupBy("unique_key", "flight_date").count().collect()
    assert {(key, day.day): n for key, day, n in moved} == {("AB1_a_2026-03-30_22:00", 30): 3, ("AB1_a_2026-03-30_22:00", 31): 2, ("AB3_a_2026-03-31_06:30", 31): 1}


def test_rotations_chain_an_aircraft_over_its_callsigns(spark):
    at = lambda hour: datetime(2026, 3, 30, hour)
    rows = [("k1", "AB1", "a", "arrived", at(8), at(8), at(10), 5.0, 0.0), ("k2", "AB2", "a", "en route", at(11), at(12), None, None, 60.0),
            ("k3", "AB3", "a", "departing", at(13), None, None, None, None), ("k4", "AB1", "a", "arrived", at(14), at(14), at(15), 0.0, 0.0), ("k5", "AB1", "b", "arrived", at(14), at(14), at(15), 0.0, 0.0)]
    legs = spark.createDataFrame(rows, "unique_key string, callsign string, icao24 string, status string, departure_scheduled_ts timestamp_ntz, "
                                       "departure_actual_ts timestamp_ntz, arrival_actual_ts timestamp_ntz, arrival_difference double, departure_difference double")
    routes = spark.createDataFrame([("AB1", "AAA", "BBB"), ("AB2", "BBB", None)], "callsign string, origin_code string, destination_code string")
    found = {tuple(row) for row in aircraft_rotations(legs, routes).collect()}
    assert found == {("k2", "a", "k1", True, 120.0, 5.0, 60.0), ("k4", "a", "k2", None, None, None, 0.0)}


def plain_drift(a: list, b: list) -> float | None:
    """The largest gap between two cumulative shares, or half the gaps between the shares of texts."""
    a, b = ([v for v in side if v is not None and v == v] for side in (a, b))
    if not a or not b:
        return None
    if isinstance(a[0], str):
        return sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})


def test_drift_equals_comparing_all_values(spark):
    rng = random.Random(8)
    kinds = [(name, "double" if name in M.NUMERIC_FEATURES else "string") for name in M.FEATURES]

    def side(rows: int, shift: int):
        number = lambda: rng.choice([None, float("nan"), *[float(rng.randint(0, 9) + shift)] * 8])
        return [tuple(number() if kind == "double" else rng.choice([None, "a", "b ", "B"][: 3 + shift]) for _, kind in kinds) for _ in range(rows)]

    train, current = side(90, 0), side(40, 1)
    frames = [spark.createDataFrame(rows, ", ".join(f"{name} {kind}" for name, kind in kinds)) for rows in (train, current)]
    found = {row["feature"]: row for row in feature_drift(*frames).collect()}
    swapped = {row["feature"]: row["drift"] for row in feature_drift(*frames[::-1]).collect()}
    for at, (name, _) in enumerate(kinds):
        columns = [[row[at] for row in rows] for rows in (train, current)]
        assert found[name]["drift"] == pytest.approx(plain_drift(*columns)) == pytest.approx(swapped[name])
        assert found[name]["train_missing"] == pytest.approx(sum(v is None or v != v for v in columns[0]) / len(train))
    empty = {row["feature"]: tuple(row)[1:] for row in feature_drift(frames[0], frames[1].limit(0)).collect()}
    assert len(empty) == 8 and all(row[1:] == (None, None) for row in empty.values())
