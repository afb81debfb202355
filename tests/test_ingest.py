"""Raw sources and ingestion: parsing, page fields, triage, folds, numbering, and reference SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions.clock import page_clock
from contrail.functions.html import extract_fields
from contrail.functions.text import airport_code, classify_status
from contrail.operators import ingest as I
from contrail.operators.numbering import number_rows
from contrail.plans import ingest, ingest_sql
from contrail.sources import feed
from tests.conftest import assert_same, odd_dir, sf_dir


@pytest.mark.parametrize("name", [
    "parse_snapshot_states", "filter_states", "triage_states", "attach_leg", "split_rejects", "run_counts",
    "triage_share", "source_error_counts", "parse_weather", "enrich_weather", "load_airports", "load_countries",
    "search_airports", "search_countries", "close_stale_legs", "append_positions",
])
@pytest.mark.parametrize("base", ["sf", "odd"])
def test_matches_reference_sql(spark, name, base):
    folder = sf_dir("0.01") if base == "sf" else odd_dir()
    df = getattr(ingest, name)(spark, folder)
    assert_same(df, getattr(ingest_sql, f"{name.upper()}_SQL"), folder)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_page_clock_texts(spark):
    texts = ["11:05PM CET", "12:05AM", "12:30PM", "1:05 PM", "13:05PM", "0:30AM", "24:00", "9h30", "", None,
             "07:04", "23:59", "dep 8:41AM"]
    got = _one_col(spark, texts, page_clock)
    assert got == ["23:05:00", "00:05:00", "12:30:00", "01:05:00", None, None, None, None, None, None,
                   "07:04:00", "23:59:00", "08:41:00"]


def test_status_classification(spark):
    texts = ["Taxiing to runway", "Arriving shortly", "Just landed", "Cancelled", None, "EN ROUTE\non time",
             "Scheduled", "Landed 5 min ago", "ready"]
    got = _one_col(spark, texts, classify_status)
    assert got == ["departing", "en route", "arrived", "unknown", "unknown", "en route", "departing", "arrived",
                   "en route"]


def test_airport_codes(spark):
    got = _one_col(spark, [" cdg ", "LFPG", "JFK", "\tabc\n", "A1C", None, ""], airport_code)
    assert got == ["CDG", None, "JFK", "ABC", None, None, None]


# Synthetic schedule page made up for the test, with the field layout of real pages.
PAGE = (
    "<html><body><div class='flightPageSummaryOrigin'><div class='flightPageSummaryAirportCode'>"
    "<span> cdg&nbsp;</span></div></div>"
    "<div class='flightPageSummaryDestination'><div class='flightPageSummaryAirportCode'><span>JFK</span></div></div>"
    "<div class='flightPageSummaryStatus'>\n Arriving\nsoon </div><div class='flightPageDetails'>"
    + "".join(f"<div>row {i}</div>" for i in range(1, 9))
    + "<div><div>Airline</div><div><div><a href='/x'>Test&nbsp;Air</a></div></div></div></div>"
    "<div class='timesBlock'>h</div><div class='timesBlock'><div class='flightPageDataTimesParent'>"
    "<div><div class='flightPageDataAncillaryText'><div><span>10:00</span></div></div>"
    "<div class='flightPageDataActualTimeText'>10:12AM</div></div><div>gate</div></div></div>"
    "<div class='timesBlock'>t</div><div class='timesBlock'><div class='flightPageDataTimesParent'><div>gate</div>"
    "<div><div class='flightPageDataAncillaryText'><br><span>9:30PM CET</span></div>"
    "<div class='flightPageDataActualTimeText'></div></div></div></div></body></html>"
)


def test_page_fields_from_markup():
    f = extract_fields(PAGE)
    assert f == {
        "airline_raw": "Test Air", "origin_raw": "cdg", "destination_raw": "JFK", "status_raw": "Arriving\nsoon",
        "dep_sched_text": "10:00", "dep_actual_text": "10:12AM", "arr_sched_text": "9:30PM CET",
        "arr_actual_text": None,
    }
    assert extract_fields(None)["airline_raw"] is None
    missing = extract_fields("<html><body><div class='flightPageSummaryStatus'>Landed</div></body></html>")
    assert missing["origin_raw"] is None and missing["status_raw"] == "Landed" and missing["dep_sched_text"] is None


def test_snapshot_bodies_odd_rows(spark):
    # Made-up feed responses: padded callsigns, text numbers, short arrays, repeats, broken bodies.
    t = dt.datetime(2026, 3, 30, 12, 0)
    good = ('{"time": 1, "states": [["abc123", " afr1\\t", "X", 1, 2, 0.0, "45.5", 100, true, 200.5, 1, -1.5, null,'
            ' 9000], ["abc124", "AFR2", "X", 1, 2, 1.5], ["abc123", " afr1\\t", "X", 1, 2, 0.0, "45.5"]]}')
    rows = [
        ("p1", 1, t, t, "200", good), ("p1", 1, t, t, "200", good),
        ("p2", 1, t, t, "500", None), ("p2", 2, t, t, "200", '{"time": 1, "states": null}'),
        ("p3", 1, t, t, "200", '{"time": 1, "states": [["x"'), ("p4", 1, t, t, "429", None),
    ]
    snaps = spark.createDataFrame(rows, schemas.SNAPSHOTS)
    states = feed.parse_snapshot_states(snaps).orderBy("request_id", "pos").collect()
    assert [(r["request_id"], r["pos"]) for r in states] == [("p1", 0), ("p1", 1), ("p1", 2)]
    first = states[0]
    assert first["callsign"] == " afr1\t" and first["longitude"] == 0.0 and first["latitude"] == 45.5
    assert first["on_ground"] is True and first["vertical_rate"] == -1.5 and first["geo_altitude"] == 9000.0
    assert states[1]["latitude"] is None and states[1]["geo_altitude"] is None
    kept = I.filter_states(feed.parse_snapshot_states(snaps)).collect()
    assert sorted((r["pos"], r["callsign"]) for r in kept) == [(0, "AFR1"), (2, "AFR1")]
    reasons = {r["request_id"]: r["reason"] for r in feed.unreadable_bodies(feed.poll_bodies(snaps)).collect()}
    assert reasons == {"p2": "no_states", "p3": "invalid_json"}
    errors = {r["status_code"]: (r["errors"], r["quota_exceeded"]) for r in feed.source_error_counts(snaps).collect()}
    assert errors["500"] == (1, False) and errors["429"] == (1, True) and errors["401"] == (0, False)


def _route_update(callsign, airline, origin, dest, minute, page_id):
    return (callsign, airline, origin, dest, True, dt.datetime(2026, 3, 30, 12, minute), page_id)


ROUTE_UPDATE_SCHEMA = ("callsign string, airline_name string, origin_code string, destination_code string, "
                       "commercial_flight boolean, observed_at timestamp_ntz, page_id bigint")


def _apply_routes_one_at_a_time(stored: dict, updates: list) -> dict:
    table = {k: dict(v) for k, v in stored.items()}
    for cs, airline, origin, dest, _c, _t, _p in sorted(updates, key=lambda u: (u[5], u[6])):
        if cs not in table:
            table[cs] = {"airline_name": airline, "origin_code": origin, "destination_code": dest,
                         "commercial_flight": True}
            continue
        row = table[cs]
        if airline is not None and airline != "Unknown Airline":
            row["airline_name"] = airline
        if origin is not None:
            row["origin_code"] = origin
        if dest is not None:
            row["destination_code"] = dest
    return table


def test_route_fold_equals_one_at_a_time(spark):
    stored = {"X1": {"airline_name": "X", "origin_code": "CDG", "destination_code": None, "commercial_flight": False},
              "X2": {"airline_name": "Unknown Airline", "origin_code": None, "destination_code": None,
                     "commercial_flight": True}}
    rnd = random.Random(7)
    airlines = [None, "Unknown Airline", "", "A", "B"]
    codes = [None, "JFK", "LHR"]
    updates = [_route_update(rnd.choice(["X1", "X2", "N1", "N2"]), rnd.choice(airlines), rnd.choice(codes),
                             rnd.choice(codes), rnd.randrange(0, 50), i) for i in range(60)]
    updates.append(_route_update("X1", "Unknown Airline", None, "JFK", 59, 999))
    routes = spark.createDataFrame([(k, v["airline_name"], v["origin_code"], v["destination_code"],
                                     v["commercial_flight"]) for k, v in stored.items()], schemas.ROUTES)
    upd = spark.createDataFrame(updates, ROUTE_UPDATE_SCHEMA)
    got = {r["callsign"]: r.asDict() for r in I.upsert_routes(routes, upd).collect()}
    want = _apply_routes_one_at_a_time(stored, updates)
    assert set(got) == set(want)
    for k, v in want.items():
        assert {c: got[k][c] for c in v} == v, k
    again = {r["callsign"]: r.asDict() for r in I.upsert_routes(I.upsert_routes(routes, upd), upd).collect()}
    assert again == got


def test_route_golden_case(spark):
    routes = spark.createDataFrame([("R", "X", "CDG", None, True)], schemas.ROUTES)
    upd = spark.createDataFrame([_route_update("R", "Unknown Airline", None, "JFK", 1, 1)], ROUTE_UPDATE_SCHEMA)
    row = I.upsert_routes(routes, upd).collect()[0]
    assert (row["airline_name"], row["origin_code"], row["destination_code"]) == ("X", "CDG", "JFK")


LEG_UPDATE_SCHEMA = ("page_id bigint, unique_key string, callsign string, icao24 string, flight_date date, "
                     "departure_scheduled string, departure_actual string, arrival_scheduled string, "
                     "arrival_actual string, status string, observed_at timestamp_ntz")


def test_leg_fold_equals_one_at_a_time_and_replay(spark):
    day = dt.date(2026, 3, 30)
    stored = [("K1", "AFR1", "a1", day, "10:00:00", None, "12:00:00", None, "departing", None)]
    rnd = random.Random(3)
    updates = []
    for i in range(40):
        key = rnd.choice(["K1", "K2", "K3"])
        updates.append((i, key, "AFR1", "a1", day if rnd.random() > 0.1 else None, f"1{rnd.randrange(10)}:00:00",
                        rnd.choice([None, "10:05:00", "10:07:00"]), f"1{rnd.randrange(10)}:30:00",
                        rnd.choice([None, "12:10:00"]), rnd.choice(["departing", "en route", "arrived"]),
                        dt.datetime(2026, 3, 30, 12, rnd.randrange(60))))
    legs = spark.createDataFrame(stored, schemas.LEGS)
    upd = spark.createDataFrame(updates, LEG_UPDATE_SCHEMA)
    got = {r["unique_key"]: r.asDict() for r in I.upsert_legs(legs, upd).collect()}
    table = {s[0]: dict(zip(schemas.LEG_COLUMNS, s)) for s in stored}
    for u in sorted(updates, key=lambda u: (u[10], u[0])):
        row = dict(zip([c.split(" ")[0] for c in LEG_UPDATE_SCHEMA.split(", ")], u))
        if row["flight_date"] is None:
            continue
        key = row["unique_key"]
        if key not in table:
            table[key] = {c: row.get(c) for c in schemas.LEG_COLUMNS if c != "last_update"}
            table[key]["last_update"] = row["observed_at"]
            continue
        t = table[key]
        t["status"] = row["status"]
        for c in ("departure_actual", "arrival_actual"):
            if row[c] is not None:
                t[c] = row[c]
        t["last_update"] = row["observed_at"]
    assert got == table
    replay = {r["unique_key"]: r.asDict() for r in I.upsert_legs(I.upsert_legs(legs, upd), upd).collect()}
    assert replay == got


def test_triage_age_limit(spark):
    t = dt.datetime(2026, 3, 30, 12, 0)
    states = spark.createDataFrame(
        [("p", t, 0, "a1", "AFR1"), ("p", t, 1, "a2", "AFR1"), ("p", t, 2, "a3", "AFR2")],
        "request_id string, observed_at timestamp_ntz, pos int, icao24 string, callsign string")
    routes = spark.createDataFrame([("AFR1", "Air", "CDG", "JFK", True), ("AFR2", "", "CDG", "JFK", True)],
                                   schemas.ROUTES)
    day = dt.date(2026, 3, 30)
    legs = spark.createDataFrame([
        ("k1", "AFR1", "a1", day, "10:00:00", None, None, None, "en route", t - dt.timedelta(minutes=10)),
        ("k2", "AFR1", "a2", day, "10:00:00", None, None, None, "en route", t - dt.timedelta(minutes=10, seconds=1)),
        ("k3", "AFR2", "a3", day, "10:00:00", None, None, None, "en route", t),
    ], schemas.LEGS)
    got = {r["pos"]: r["triage"] for r in I.triage_states(states, routes, legs).collect()}
    assert got == {0: "direct", 1: "scrape", 2: "scrape"}


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 997).select((F.col("id") * 7919 % 997).alias("v")).repartition(7)
    rows = number_rows(df, [F.col("v")], name="n", start=100).collect()
    assert sorted(r["n"] for r in rows) == list(range(100, 1097))
    assert all(r["n"] == r["v"] + 100 for r in rows)


def test_append_positions_numbers_above_existing(spark):
    folder = sf_dir("0.01")
    out = ingest.append_positions(spark, folder).collect()
    top = ingest.read_table(spark, folder, "positions").agg(F.max("indice")).first()[0]
    idx = [r["indice"] for r in out]
    assert len(set(idx)) == len(idx) and all(i > top for i in idx)
    order = sorted(out, key=lambda r: r["indice"])
    assert [r["pos"] for r in order if r["request_id"] == order[0]["request_id"]] == sorted(
        r["pos"] for r in order if r["request_id"] == order[0]["request_id"])


def test_dimension_files_round_trip(spark, tmp_path):
    from contrail.sources import dimensions as D

    base = sf_dir("0.01")
    airports = ingest.read_table(spark, base, "airports")
    keep_spaces = {"sep": ";", "header": "true", "ignoreLeadingWhiteSpace": "false",
                   "ignoreTrailingWhiteSpace": "false"}
    airports.orderBy("line_no").drop("line_no").coalesce(1).write.options(**keep_spaces).csv(str(tmp_path / "airports"))
    from_file = D.load_airports(D.read_airports_csv(spark, str(tmp_path / "airports")))
    from_table = D.load_airports(airports)
    assert sorted(map(tuple, from_file.collect()), key=str) == sorted(map(tuple, from_table.collect()), key=str)

    countries = ingest.read_table(spark, base, "countries")
    wide = countries.orderBy("line_no").select(
        F.lit("x").alias("c1"), "name_en", F.lit("y").alias("c3"), F.lit("z").alias("c4"), "iso2",
        *[F.lit(None).cast("string").alias(f"c{i}") for i in range(6, 53)])
    wide.coalesce(1).write.options(**keep_spaces).csv(str(tmp_path / "countries"))
    from_file = D.load_countries(D.read_countries_csv(spark, str(tmp_path / "countries")))
    from_table = D.load_countries(countries)
    assert sorted(map(tuple, from_file.collect()), key=str) == sorted(map(tuple, from_table.collect()), key=str)


def _render_page(f: dict) -> str:
    """Markup made up for the test, with fields at the places real schedule pages use."""
    def airport(block, code):
        if code is None:
            return ""
        return f"<div class='{block}'><div class='flightPageSummaryAirportCode'><span>{code}</span></div></div>"

    rows = "".join(f"<div class='detailRow'><span>field {i}</span></div>" for i in range(1, 9))
    airline = "" if f["airline"] is None else f"<a href='/a'>{f['airline']}</a>"
    details = (f"<div class='flightPageDetails'>{rows}<div class='detailRow'><div class='label'>Airline</div>"
               f"<div><div><div><div class='icon'></div><div>{airline}</div></div></div></div></div></div>")

    def times(sched, actual):
        return (f"<div><div class='flightPageDataAncillaryText'><div><span>{sched or ''}</span></div></div>"
                f"<div class='flightPageDataActualTimeText'>{actual or ''}</div></div>")

    blocks = ("<div class='timesBlock'>header</div>"
              f"<div class='timesBlock'><div class='flightPageDataTimesParent'>{times(f['ds'], f['da'])}"
              "<div><span>gate</span></div></div></div><div class='timesBlock'>taxi</div>"
              "<div class='timesBlock'><div class='flightPageDataTimesParent'><div><span>gate</span></div>"
              f"{times(f['as'], f['aa'])}</div></div>")
    return ("<!DOCTYPE html><html><head><title>t</title></head><body><div class='pageHeader'><p>promo</p></div>"
            + airport("flightPageSummaryOrigin", f["origin"]) + airport("flightPageSummaryDestination", f["dest"])
            + f"<div class='flightPageSummaryStatus'>{f['status']}</div>" + details + blocks + "</body></html>")


def test_page_fields_round_trip(spark):
    from contrail.sources.pages import extract_page_fields

    rnd = random.Random(11)
    statuses = ["\n  En route\non time\n", "Landed", "  ", "Scheduled&nbsp;", "arriving soon"]
    clocks = [None, "14:30 CET", "8h21", "6:56PM", "", " 19:03 "]
    fields, rows = {}, []
    for pid in range(60):
        f = {"airline": rnd.choice([None, "Orrator Air", "Air&nbsp;One", ""]),
             "origin": rnd.choice([None, "DOP", " cdg ", "LFPG"]), "dest": rnd.choice([None, "IKS", "jfk"]),
             "status": rnd.choice(statuses), "ds": rnd.choice(clocks), "da": rnd.choice(clocks),
             "as": rnd.choice(clocks), "aa": rnd.choice(clocks)}
        fields[pid] = f
        html = None if pid % 13 == 0 else _render_page(f)
        rows.append((pid, "r", "AFR1", "abc", dt.datetime(2026, 3, 30, 12, 0), html))
    pages = spark.createDataFrame(rows, schemas.FLIGHT_PAGES)

    def expect(text):
        if text is None:
            return None
        t = text.replace("&nbsp;", "\u00a0").replace("\u00a0", " ").strip()
        return t or None

    got = {r["page_id"]: r for r in extract_page_fields(pages).collect()}
    for pid, f in fields.items():
        r = got[pid]
        if pid % 13 == 0:
            assert r["page_ok"] is False and r["airline_raw"] is None and r["status_raw"] is None
            continue
        assert r["page_ok"] is True
        assert (r["airline_raw"], r["origin_raw"], r["destination_raw"], r["status_raw"]) == (
            expect(f["airline"]), expect(f["origin"]), expect(f["dest"]), expect(f["status"]))
        assert (r["dep_sched_text"], r["dep_actual_text"], r["arr_sched_text"], r["arr_actual_text"]) == (
            expect(f["ds"]), expect(f["da"]), expect(f["as"]), expect(f["aa"]))
