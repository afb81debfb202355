"""Continuous alert evaluation over monitoring samples as they land.

Each micro-batch appends its samples to a sample table (one folder per batch
id), advances the event-time watermark (newest sample time minus the allowed
lateness), evaluates every rule at the two-minute instants that became final
(older than the watermark) from the stored samples, and continues each
rule's state from where the previous batch left it. A batch writes its alert
rows, with the rule state after each instant, into its own folder, so a
replayed batch rewrites the same rows and nothing is emitted twice. After the
input is exhausted, ``flush`` finalizes the remaining instants.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions.timeutil import ts_lit
from contrail.operators import alerts as AL
from contrail.operators.series import Grid
from contrail.session import path_exists, run_dir
from contrail.sources.tables import landed_source, read_table

ALLOWED_LATENESS_SECONDS = 600
EPOCH = datetime(1970, 1, 1)


class AlertStream:
    """Alert evaluation state kept under ``root``: samples, alert rows and rule state per batch."""

    def __init__(self, spark: SparkSession, rules: DataFrame, grid: Grid, root: str):
        self.spark = spark
        self.rules = rules
        self.grid = grid
        self.root = root.rstrip("/")
        self.max_window = max(
            [AL.LOOKBACK_SECONDS] + [int(r[0]) for r in rules.select("window_seconds").distinct().collect()])

    def _exists(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.root}/{name}")

    def _batches(self, name: str, before: int) -> DataFrame | None:
        if not self._exists(name):
            return None
        df = self.spark.read.parquet(f"{self.root}/{name}")
        return df.filter(F.col("batch") < before)

    def _done(self, before: int) -> tuple[int, DataFrame | None]:
        """Last finalized instant and each rule's state after it, from batches before ``before``."""
        out = self._batches("alerts", before)
        if out is None:
            return -1, None
        top = out.agg(F.max("k")).first()[0]
        if top is None:
            return -1, None
        last = out.filter(F.col("k") == top).select("rule_id", "breach_start", "clear_start", "firing", "state")
        return int(top), last

    def _evaluate(self, batch: int, samples: DataFrame, k_to: int) -> None:
        k_done, state = self._done(batch)
        k_from = k_done + 1
        k_to = min(k_to, self.grid.last_index)
        target = f"{self.root}/alerts/batch={batch}"
        if k_to < k_from:
            self.spark.createDataFrame([], AL.INSTANT_SCHEMA).write.mode("overwrite").parquet(target)
            return
        first, last = (EPOCH + timedelta(seconds=self.grid.start_epoch + k * self.grid.step_seconds) for k in (k_from, k_to))
        # Plain comparisons, so that the scan skips stored samples that no window of this batch reaches.
        needed = samples.filter((F.col("ts") > ts_lit(first - timedelta(seconds=self.max_window))) & (F.col("ts") <= ts_lit(last)))
        values = AL.rule_values(needed, self.rules, self.grid).filter(F.col("k").between(k_from, k_to))
        states = AL.rule_states(values, self.rules, self.grid, k_from, k_to, state)
        states.write.mode("overwrite").parquet(target)
        self._write_changes(batch, self.spark.read.parquet(target), state)

    def _write_changes(self, batch: int, states: DataFrame, before: DataFrame | None) -> None:
        """This batch's state changes per rule, the first instant compared with the state before it."""
        from pyspark.sql import Window

        w = Window.partitionBy("rule_id").orderBy("k")
        prior = (before.select("rule_id", F.col("state").alias("_before")) if before is not None
                 else self.spark.createDataFrame([], "rule_id string, _before string"))
        rows = states.join(prior, "rule_id", "left").withColumn(
            "previous_state", F.coalesce(F.lag("state").over(w), F.col("_before")))
        changes = rows.filter(F.col("previous_state").isNull() | (F.col("previous_state") != F.col("state")))
        changes.select("rule_id", self.grid.instant(F.col("k")).alias("ts"), "value", "previous_state", "state",
                       "severity").write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch}")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.select(*[f.name for f in schemas.METRIC_SAMPLES.fields]).write.mode("overwrite").parquet(
            f"{self.root}/samples/batch={batch_id}")
        # The newest time so far is kept beside the samples: one row a batch instead of all samples.
        landed = self.spark.read.schema(schemas.METRIC_SAMPLES).parquet(f"{self.root}/samples/batch={batch_id}")
        landed.agg(F.max("ts").alias("newest")).write.mode("overwrite").parquet(f"{self.root}/newest/batch={batch_id}")
        newest = self._batches("newest", batch_id + 1).agg(F.max("newest")).first()[0]
        samples = self._batches("samples", batch_id + 1)
        if newest is None:
            self._evaluate(batch_id, samples, -1)
            return
        watermark = (newest - EPOCH).total_seconds() - ALLOWED_LATENESS_SECONDS
        # Final instants: strictly older than the watermark.
        k_final = int((watermark - self.grid.start_epoch - 1e-6) // self.grid.step_seconds)
        self._evaluate(batch_id, samples, k_final)

    def flush(self) -> None:
        """Finalize every remaining instant of the grid (the input is complete)."""
        samples = self._batches("samples", 1 << 62)
        batch = (samples.agg(F.max("batch")).first()[0] if samples is not None else None)
        batch = 0 if batch is None else int(batch) + 1
        if samples is None:
            samples = self.spark.createDataFrame([], schemas.METRIC_SAMPLES)
        self._evaluate(batch, samples, self.grid.last_index)

    def results(self) -> DataFrame:
        out = self.spark.read.parquet(f"{self.root}/alerts")
        return out.select("rule_id", self.grid.instant(F.col("k")).alias("ts"), "value", "state", "severity")

    def changes(self) -> DataFrame:
        """The state changes per rule emitted by every batch."""
        return self.spark.read.parquet(f"{self.root}/changes").drop("batch")


def start_alert_stream(spark: SparkSession, samples_path: str, evaluator: AlertStream, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       options: dict[str, str] | None = None):
    """Start the stream over landed sample files at ``samples_path``; returns the StreamingQuery."""
    reader = spark.readStream.schema(schemas.METRIC_SAMPLES).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    samples = reader.parquet(samples_path)
    writer = samples.writeStream.foreachBatch(evaluator.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="120 seconds")
    return writer.start()


def alert_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Evaluate the alert rules continuously over the landed samples; returns every emitted row."""
    from contrail.plans.monitoring import EVERY_TWO_MINUTES

    root = out_dir or run_dir(spark, "alert_stream")
    evaluator = AlertStream(spark, read_table(spark, base_dir, "alert_rules"), EVERY_TWO_MINUTES, f"{root}/state")
    path, options = landed_source(base_dir, "metric_samples")
    query = start_alert_stream(spark, path, evaluator, f"{root}/checkpoint", options=options)
    query.awaitTermination()
    evaluator.flush()
    return evaluator.results()

