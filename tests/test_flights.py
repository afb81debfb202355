"""Flight-store queries: golden leg cases and agreement with the reference SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from contrail import schemas
from contrail.operators import legs as L
from contrail.operators import positions as P
from contrail.plans import flights, flights_sql
from tests.conftest import assert_same, odd_dir, sf_dir

GOLDEN_AS_OF = "2026-01-14 02:00:00"


def _golden_legs(spark):
    d13, d14 = dt.date(2026, 1, 13), dt.date(2026, 1, 14)
    now = dt.datetime(2026, 1, 14, 2, 0)

    def leg(case, day, ds, da, as_, aa, status, age):
        last = None if age is None else now - dt.timedelta(minutes=age)
        return (case, "AFR1", "abc123", day, ds, da, as_, aa, status, last)

    rows = [
        leg("G1", d13, "23:50:00", "00:10:00", "01:00:00", "01:15:00", "arrived", 40),
        leg("G2", d13, "10:00:00", "10:05:00", "11:00:00", None, "en route", 600),
        leg("G3", d13, "10:00:00", "09:55:00", "11:00:00", "10:50:00", "arrived", 40),
        leg("G4", d14, "23:50:00", "23:55:00", "03:00:00", None, "en route", 5),
        leg("G5", d14, "23:50:00", "00:10:00", "01:00:00", "01:15:00", "arrived", 40),
        leg("G6", d13, "23:00:00", None, "01:00:00", "01:10:00", "arrived", 40),
        leg("G7", d13, "10:00:00", "10:05:00", None, None, "en route", 600),
        leg("G8", d13, "22:00:00", "21:55:00", "01:00:00", "00:50:00", "arrived", 40),
        leg("G9", d13, "10:00:00", "10:05:00", "11:00:00", None, "en route", 120),
        leg("G10", d13, "10:00:00", "10:05:00", "11:00:00", None, "arrived", 200),
        # Odd rows: unreadable clock, NULL status, NULL last_update.
        leg("X1", d13, "25:00:00", "bad", "11:00:00", None, None, None),
        leg("X2", d13, "10:00:00", None, "11:00:00", None, "departing", None),
    ]
    return spark.createDataFrame(rows, schemas.LEGS)


def test_golden_delays_and_sets(spark):
    norm = L.normalize_legs(_golden_legs(spark), GOLDEN_AS_OF)
    got = {r["unique_key"]: (r["departure_difference"], r["arrival_difference"]) for r in norm.collect()}
    assert got["G1"] == (20.0, 15.0)
    assert got["G3"] == (1435.0, 1430.0)
    assert got["G4"][0] == 5.0 and got["G4"][1] is None
    assert got["G5"] == (20.0, 15.0)
    assert got["G6"] == (None, -1430.0)
    assert got["G8"] == (1435.0, -10.0)
    assert got["X1"] == (None, None)
    done = {r["unique_key"] for r in L.done_legs(norm).collect()}
    current = {r["unique_key"] for r in L.current_legs(norm, GOLDEN_AS_OF).collect()}
    assert done == {"G1", "G3", "G5", "G6", "G8"}
    assert current == {"G4", "G7", "G9", "X2"}
    assert not done & current


def test_golden_timestamps_and_labels(spark):
    legs = _golden_legs(spark)
    ts = {r["unique_key"]: r for r in L.rebuild_timestamps(legs, GOLDEN_AS_OF).collect()}
    g1 = ts["G1"]
    assert g1["departure_scheduled_ts"] == dt.datetime(2026, 1, 13, 23, 50)
    assert g1["departure_actual_ts"] == dt.datetime(2026, 1, 14, 0, 10)
    assert g1["arrival_scheduled_ts"] == dt.datetime(2026, 1, 14, 1, 0)
    assert g1["arrival_actual_ts"] == dt.datetime(2026, 1, 14, 1, 15)
    audit = {r["unique_key"]: r for r in L.audit_day_shifts(legs, GOLDEN_AS_OF).collect()}
    assert audit["G4"]["day_shift_label"] == "shifted_J-1_global (scheduled+actual) + J+1_arr_sched"
    assert audit["G5"]["day_shift_label"].startswith("shifted_J-1_global")
    assert audit["G8"]["suspicious"] is True
    assert audit["G8"]["day_shift_label"].endswith(" [SUSPICIOUS_DURATION]")
    assert audit["G2"]["day_shift_label"] == "initial"
    assert audit["G6"]["day_shift_label"] == "shifted_J+1_arrival_scheduled"


def test_timeline_orders_and_limits(spark):
    norm = L.normalize_legs(_golden_legs(spark), GOLDEN_AS_OF)
    rows = L.leg_timeline(norm, GOLDEN_AS_OF, callsign="AFR1", limit=3).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    assert rows[0]["unique_key"] == "G4"
    with pytest.raises(ValueError):
        L.leg_timeline(norm, GOLDEN_AS_OF, limit=0)


def test_latest_leg_picks_newest(spark):
    rows = [
        ("a_1", "AFR1", "x1", dt.date(2026, 3, 1), "09:00:00", None, None, None, "arrived", None),
        ("a_2", "AFR1", "x1", dt.date(2026, 3, 2), "08:00:00", None, None, None, "arrived", None),
        ("a_3", "AFR1", "x1", dt.date(2026, 3, 2), "10:00:00", None, None, None, "en route", None),
        ("b_1", "AFR1", "x2", dt.date(2026, 3, 1), "23:00:00", None, None, None, "unknown", None),
    ]
    got = {(r["callsign"], r["icao24"]): r["unique_key"]
           for r in L.latest_leg(spark.createDataFrame(rows, schemas.LEGS)).collect()}
    assert got == {("AFR1", "x1"): "a_3", ("AFR1", "x2"): "b_1"}


def test_positions_split_is_a_partition(spark):
    base = sf_dir("0.01")
    positions = flights.read_table(spark, base, "positions")
    cur = flights.current_positions(spark, base).count()
    hist = flights.history_positions(spark, base).count()
    assert cur + hist == positions.count()
    assert cur > 0 and hist > 0


@pytest.mark.parametrize("name", [
    "latest_leg", "rebuild_timestamps", "audit_day_shifts", "normalize_legs", "done_legs", "current_legs",
    "leg_timeline", "current_positions", "history_positions", "current_position_view", "current_weather_view",
    "current_light_view", "current_routes", "callsign_difference", "distinct_polls", "reset_live_state",
    "purge_routes", "export_leg_timeline", "cascade_delete", "leg_tracks", "delay_report",
])
@pytest.mark.parametrize("base", ["sf", "odd"])
def test_matches_reference_sql(spark, name, base):
    folder = sf_dir("0.01") if base == "sf" else odd_dir()
    df = getattr(flights, name)(spark, folder)
    sql = getattr(flights_sql, f"{name.upper()}_SQL")
    assert_same(df, sql, folder)


def test_callsign_difference_tags_sides(spark):
    pos = spark.createDataFrame([("A",), ("B",), ("B",)], "callsign string")
    routes = spark.createDataFrame([("B",), ("C",)], "callsign string")
    got = {tuple(r) for r in P.callsign_difference(pos, routes).collect()}
    assert got == {("A", "positions_only"), ("C", "routes_only")}


def test_early_departure_tolerance(spark):
    legs = _golden_legs(spark).filter("unique_key = 'G3'")
    default = L.normalize_legs(legs, GOLDEN_AS_OF).first()
    tolerant = L.normalize_legs(legs, GOLDEN_AS_OF, early_tolerance_minutes=10).first()
    assert default["departure_difference"] == 1435.0
    assert tolerant["departure_difference"] == -5.0 and tolerant["arrival_difference"] == -10.0


def test_export_records_keeps_missing_values_as_null(spark, tmp_path):
    import json

    from contrail.sources.store import export_records

    df = spark.createDataFrame([("a", float("nan"), None), ("b", 1.5, "x")], "k string, v double, s string")
    assert export_records(df, str(tmp_path / "j"), "json") == 2
    lines = [json.loads(line) for f in sorted((tmp_path / "j").glob("part-*")) for line in f.read_text().splitlines()]
    by_key = {r["k"]: r for r in lines}
    assert by_key["a"] == {"k": "a", "v": None, "s": None}
    assert export_records(df, str(tmp_path / "c"), "csv") == 2


def test_dossier_date_range_reaches_both_scans(spark):
    from contrail.operators import positions as P

    base = sf_dir("0.01")
    df = P.flight_dossier(flights.read_table(spark, base, "routes"), flights.read_table(spark, base, "legs"),
                          flights.read_table(spark, base, "positions"), flights.STORE_AS_OF, callsign="AFR77",
                          date_from="2026-03-29", date_to="2026-03-30")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("GreaterThanOrEqual(flight_") >= 2
    rows = df.filter("unique_key IS NOT NULL").select("unique_key").distinct().collect()
    assert rows and all(r["unique_key"].split("_")[2] >= "2026-03-29" for r in rows)


def test_compacted_store_reads_back(spark, tmp_path):
    from contrail.sources.store import FlightStore

    base = sf_dir("0.001")
    store = FlightStore(spark, base, str(tmp_path / "store"))
    store.compact(str(tmp_path / "base"))
    again = FlightStore(spark, str(tmp_path / "base"), str(tmp_path / "store2"))
    assert again.legs().count() == flights.read_table(spark, base, "legs").count()
    assert again.positions().count() == flights.read_table(spark, base, "positions").count()


def test_dossier_positions_are_those_of_live_and_finished_legs(spark):
    from contrail.operators import positions as P

    base = sf_dir("0.01")
    legs, positions = flights.read_table(spark, base, "legs"), flights.read_table(spark, base, "positions")
    dossier = P.flight_dossier(flights.read_table(spark, base, "routes"), legs, positions, flights.STORE_AS_OF,
                               callsign="AFR77")
    norm = L.normalize_legs(legs, flights.STORE_AS_OF)
    shown = L.current_legs(norm, flights.STORE_AS_OF).unionByName(L.done_legs(norm)).filter("callsign = 'AFR77'")
    want = positions.filter("callsign = 'AFR77'").join(shown.select("unique_key", "callsign", "icao24"),
                                                       ["unique_key", "callsign", "icao24"], "left_semi")
    got = dossier.filter("indice IS NOT NULL")
    assert sorted(r[0] for r in got.select("indice").collect()) == sorted(r[0] for r in want.select("indice").collect())
    assert dossier.filter("unique_key IS NOT NULL").select("timeline").distinct().count() >= 1


@pytest.mark.parametrize("base", ["sf", "odd"])
def test_flattened_nested_dossier_is_the_flat_one(spark, base):
    folder = sf_dir("0.001") if base == "sf" else odd_dir()
    tables = [flights.read_table(spark, folder, name) for name in ("routes", "legs", "positions")]
    dates = {"date_from": "2026-03-28", "date_to": "2026-03-29"}
    flat = P.flight_dossier(*tables, flights.STORE_AS_OF, **dates).collect()
    nested = P.nested_dossier(*tables, flights.STORE_AS_OF, **dates).collect()
    assert len(nested) == tables[0].count()
    rows = []
    for route in nested:
        start = route.asDict() | {"live": None, "history": None}
        legs = [(kind, leg) for kind, name in (("live", "live"), ("historical", "history")) for leg in route[name]]
        for kind, leg in legs or [(None, None)]:
            for position in (leg["positions"] if leg else None) or [None]:
                rows.append(start | {"timeline": kind} | (leg.asDict() if leg else {}) | (position.asDict() if position else {}))
    columns = list(flat[0].asDict())
    assert any(r["indice"] is not None for r in flat)
    assert Counter(tuple(r.get(c) for c in columns) for r in rows) == Counter(tuple(r) for r in flat)


def test_nested_dossier_orders_legs_and_positions_and_has_no_nulls(spark):
    tables = [flights.read_table(spark, sf_dir("0.01"), name) for name in ("routes", "legs", "positions")]
    routes = P.nested_dossier(*tables, flights.STORE_AS_OF, "2026-01-01", "2026-03-30").collect()
    assert any(not r["live"] and not r["history"] for r in routes) and any(len(r["history"]) > 1 for r in routes)
    for legs in [r[name] for r in routes for name in ("live", "history")]:
        updates = [leg["last_update"] for leg in legs if leg["last_update"]]
        assert updates == sorted(updates, reverse=True)
        for leg in legs:
            places = [(p["request_id"], p["indice"]) for p in leg["positions"]]
            assert places == sorted(places)


def test_nested_dossier_needs_a_date_range(spark):
    tables = [flights.read_table(spark, sf_dir("0.001"), name) for name in ("routes", "legs", "positions")]
    with pytest.raises(ValueError):
        P.nested_dossier(*tables, flights.STORE_AS_OF, None, "2026-03-30")


def test_rows_are_counted_by_their_write(spark, tmp_path):
    from contrail.sources.store import counted, write_table

    runs = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            runs.add(batch.num_rows)
            yield batch

    rows = spark.range(1000, numPartitions=7).mapInArrow(seen, "id long")
    assert counted(rows, lambda df: write_table(df, str(tmp_path / "rows"))) == 1000 == runs.value
    assert counted(rows.filter("id < 0"), lambda df: write_table(df, str(tmp_path / "none"))) == 0
    assert counted(spark.createDataFrame([], "id long"), lambda df: write_table(df, str(tmp_path / "empty"))) == 0


def test_dossier_of_an_unknown_callsign_raises(spark):
    from contrail.operators import positions as P

    tables = [flights.read_table(spark, sf_dir("0.001"), name) for name in ("routes", "legs", "positions")]
    with pytest.raises(LookupError):
        P.flight_dossier(*tables, flights.STORE_AS_OF, callsign="NOBODY1")


def test_track_distance_skips_sightings_without_a_place(spark):
    rows = [("a", 1, "2026-03-01 10:00:00", 0.0, 0.0), ("a", 2, "2026-03-01 10:02:00", None, 5.0),
            ("a", 3, "2026-03-01 10:05:00", 90.0, 0.0), ("a", 4, "2026-03-01 10:05:00", 90.0, 0.0),
            ("b", 5, "2026-03-01 10:00:00", None, None)]
    positions = spark.createDataFrame(rows, "unique_key string, indice long, at string, longitude double, latitude double")
    positions = positions.selectExpr("unique_key", "indice", "CAST(at AS timestamp_ntz) AS observed_at", "longitude", "latitude",
                                     "CAST(NULL AS double) AS geo_altitude")
    a, b = flights.T.leg_tracks(positions).orderBy("unique_key").collect()
    assert (a["sightings"], a["longest_gap_minutes"], a["last_longitude"]) == (3, 3.0, 90.0)
    assert a["distance_km"] == pytest.approx(6371 * 3.141592653589793 / 2)
    assert (b["sightings"], b["distance_km"], b["last_longitude"]) == (1, 0.0, None)
