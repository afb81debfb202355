"""Plan shape of the relational queries: no cartesian products, no row-at-a-time Python, no global windows."""

from __future__ import annotations

import pytest

from contrail.plans import flights, ingest, model
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_leg_filters_reach_the_scan(spark):
    plan = _plan(flights.current_legs(spark, sf_dir("0.01")))
    assert "PushedFilters: [In(status, [departing,en route])" in plan


def test_view_pushes_callsign_to_both_scans(spark):
    base = sf_dir("0.01")
    plan = _plan(flights.current_position_view(spark, base))
    assert "EqualTo(callsign,AFR77)" in plan
    legs_side = flights.L.current_legs(flights._normalized(spark, base), flights.STORE_AS_OF).filter("callsign = 'AFR77'")
    assert "EqualTo(callsign,AFR77)" in _plan(legs_side)


def test_current_positions_are_planned_without_running_a_job(spark):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "")
    flights.current_positions(spark, sf_dir("0.01"))
    assert not tracker.getJobIdsForGroup("planning")
    spark.sparkContext.setJobGroup("", "")


def test_error_counts_do_not_read_bodies(spark):
    assert "body" not in _plan(ingest.source_error_counts(spark, sf_dir("0.01")))


def test_dossier_joins_positions_on_the_leg_only(spark):
    joins = [line for line in _plan(flights.flight_dossier(spark, sf_dir("0.01"))).splitlines() if "Join" in line]
    assert joins and all("unique_key" in line for line in joins if "icao24" in line)
