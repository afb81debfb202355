"""The counts of ingestion runs as monitoring samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.numbering import running_totals
from contrail.sources.feed import SUCCESS

INSTANCE = "etl"
# Rows loaded into each table: the column of a run's counts that adds to the table's counter.
LOADED = {"routes": "routes_upserted", "legs": "legs_upserted", "positions": "positions_accepted"}


def _sample(metric: str, value: Column, **labels: str) -> Column:
    named = [F.struct(F.lit(name).alias("name"), F.lit(text).alias("value")) for name, text in sorted({"instance": INSTANCE, **labels}.items())]
    return F.struct(F.lit(metric).alias("metric"), F.array(*named).alias("labels"), value.cast("double").alias("value"))


def run_samples(counts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Seven samples of each run in ``counts``, at the time of its poll.

    What a run extracted, how it was triaged and whether the feed failed are gauges of that run; the rows loaded into each
    table are counters that add up over the runs in poll order.
    """
    polls = snapshots.groupBy("request_id").agg(
        F.min("observed_at").alias("ts"), (F.count_if(F.col("outcome") == SUCCESS) == 0).cast("int").alias("failed"))
    runs = running_totals(counts.join(polls, "request_id"), [F.col("ts"), F.col("request_id")], list(LOADED.values()))
    samples = F.array(
        _sample("etl_extracted_flights_run", F.col("extracted")),
        *[_sample("etl_triage_run", F.col(triage), type=triage) for triage in ("scrape", "direct")],
        _sample("etl_api_errors_run", F.col("failed")),
        *[_sample("etl_rows_loaded_total", F.col(f"{column}_total"), table=table) for table, column in LOADED.items()],
    )
    return runs.select("request_id", "ts", F.inline(samples)).select("request_id", "metric", "labels", "ts", "value")
