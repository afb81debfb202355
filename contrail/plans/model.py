"""Model jobs: labelled rows, split, preprocessing, training, evaluation, promotion and scoring.

Each public function takes ``(spark, base_dir)`` and returns a DataFrame.
Fitted models, code tables, the Parquet training hand-off, the run log and
scoring logs are written under a fresh run folder in the shared work folder.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from contrail import schemas
from contrail.operators import drift
from contrail.operators import model as M
from contrail.operators.legs import current_legs, normalize_legs
from contrail.operators.positions import current_positions
from contrail.session import at_least_one_task_each, path_exists, run_dir
from contrail.sources.store import counted, read_back, write_table
from contrail.sources.tables import read_table

STORE_AS_OF = "2026-03-30 12:00:00"
MODEL_NAME = "arrival_delay_forest"
LATENCY_SAMPLE_ROWS = 100
# Flight dates that a backtest predicts, each from the dates before it.
BACKTEST_FIRST, BACKTEST_DAYS = date(2026, 3, 24), 7


def _training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.training_set(read_table(spark, base_dir, "positions"), read_table(spark, base_dir, "legs"), STORE_AS_OF)


def _split(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.split_train_test(_training_set(spark, base_dir))


def training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Past positions of finished flights with departure delay as feature and arrival delay (-60..300 min) as label."""
    return _training_set(spark, base_dir)


def split_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train / test side of each labelled row, from a seeded hash of its indice (about a fifth held out)."""
    return _split(spark, base_dir).select("indice", "side")


def split_by_leg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train / test side of each labelled row, all rows of a flight leg together (about a fifth held out)."""
    rows = M.training_set(read_table(spark, base_dir, "positions"), read_table(spark, base_dir, "legs"), STORE_AS_OF, keep=("unique_key",))
    return M.split_by_leg(rows.select("indice", "unique_key"))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each model feature of the positions in progress is from the training rows."""
    positions, legs = read_table(spark, base_dir, "positions"), read_table(spark, base_dir, "legs")
    current = current_legs(normalize_legs(legs, STORE_AS_OF), STORE_AS_OF)
    delays = current.select("unique_key", "departure_difference")
    return drift.feature_drift(_training_set(spark, base_dir), current_positions(positions, current).join(delays, "unique_key"))


def impute_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric features with missing values replaced by their means over the training rows."""
    rows = _split(spark, base_dir)
    return M.impute_means(rows.filter(F.col("side") == "train"), rows)


def encode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordinal codes of callsign, aircraft and weather condition learned on training rows; -1 when unseen."""
    rows = _split(spark, base_dir)
    return M.encode_categories(rows.filter(F.col("side") == "train"), rows)


def write_training_set(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled rows as Parquet with 32-bit floats, read them back and check the row count."""
    out = out_dir or run_dir(spark, "write_training_set")
    rows = M.narrow_training_set(_training_set(spark, base_dir))
    written = counted(rows, lambda df: write_table(df, f"{out}/training_set"))
    back = read_back(spark, f"{out}/training_set")
    found = back.count()
    if found != written:
        raise RuntimeError(f"training hand-off holds {found} rows, but {written} were written")
    return back


def load_saved_model(spark: SparkSession, model_path: str | None):
    """The pipeline and code table saved under ``model_path`` by a training run, or None if absent."""
    if not model_path or not path_exists(spark, f"{model_path}/pipeline"):
        return None
    return PipelineModel.load(f"{model_path}/pipeline"), read_back(spark, f"{model_path}/codes")


def _fit(spark: SparkSession, base_dir: str, out: str):
    """Write the labelled rows, split them, fit codes and the forest; save both. Returns the pieces, or None without training rows."""
    labelled = M.training_set(read_table(spark, base_dir, "positions"), read_table(spark, base_dir, "legs"),
                              STORE_AS_OF)
    write_table(M.split_train_test(labelled), f"{out}/labelled")
    rows = at_least_one_task_each(read_back(spark, f"{out}/labelled"), "indice")
    train = rows.filter(F.col("side") == "train")
    test = rows.filter(F.col("side") == "test")
    if train.isEmpty():
        return None
    write_table(M.fit_category_codes(train), f"{out}/model/codes")
    codes = read_back(spark, f"{out}/model/codes")
    model = M.train_delay_model(train, codes)
    model.write().overwrite().save(f"{out}/model/pipeline")
    return rows, train, test, codes, model


def train_delay_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the forest on the training rows, save it with its preprocessing, predict the held-out rows."""
    out = out_dir or run_dir(spark, "train_delay_model")
    fitted = _fit(spark, base_dir, out)
    if fitted is None:
        return spark.createDataFrame([], "indice bigint, actual double, predicted double")
    _rows, _train, test, codes, model = fitted
    scored = M.predict(model, test, codes)
    return scored.select("indice", F.col(M.LABEL).alias("actual"), F.col("prediction").alias("predicted"))


def feature_importance(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Impurity importance of each of the eight features in a freshly trained forest, largest first."""
    out = out_dir or run_dir(spark, "feature_importance")
    fitted = _fit(spark, base_dir, out)
    if fitted is None:
        return spark.createDataFrame([], "feature string, importance double, rank int")
    *_rest, model = fitted
    return M.feature_importance(model, spark)


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """R², MAE, MSE, RMSE and max error of logged predictions per model alias and version, against finished flights."""
    return M.regression_metrics(read_table(spark, base_dir, "predictions"), read_table(spark, base_dir, "positions"),
                                read_table(spark, base_dir, "legs"), STORE_AS_OF)


def residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each logged prediction of a finished flight's position with the observed arrival delay and the error."""
    return M.residuals(read_table(spark, base_dir, "predictions"), read_table(spark, base_dir, "positions"),
                       read_table(spark, base_dir, "legs"), STORE_AS_OF)


def champion_challenger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model runs replayed in order, with which were promoted over the reigning champion and their versions."""
    return M.champion_challenger(read_table(spark, base_dir, "model_runs"))


def resolve_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The production version of each model name, the one scoring uses."""
    return M.resolve_model(read_table(spark, base_dir, "model_runs"))


def scoring_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight model features of every in-progress position, missing numbers as 0 and missing text as '0'."""
    return M.scoring_features(read_table(spark, base_dir, "positions"), read_table(spark, base_dir, "legs"),
                              STORE_AS_OF)


def prediction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring calls and scored rows per model alias and version."""
    return M.prediction_counts(read_table(spark, base_dir, "predictions"))


def prediction_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative histogram of predicted delays per model alias at fixed bounds, with sum and count."""
    return M.prediction_histogram(read_table(spark, base_dir, "predictions"))


def _latency_ms(model: PipelineModel, test: DataFrame, codes: DataFrame) -> float:
    """Scoring time per row, in ms, for a batch of up to 100 held-out rows."""
    sample = test.limit(LATENCY_SAMPLE_ROWS)
    n = max(sample.count(), 1)
    start = time.perf_counter()
    M.predict(model, sample, codes).select("prediction").collect()
    return (time.perf_counter() - start) * 1000.0 / n


RUN_SUMMARY = ("labelled_rows bigint, test_rows bigint, r2 double, mae double, mse double, max_error double, "
               "latency_ms double, promoted boolean")


def train_and_promote_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, evaluate on the held-out fifth, log the run and decide promotion against the champion.

    Without labelled rows the run is skipped: nothing is logged and no row returned.
    """
    out = out_dir or run_dir(spark, "train_and_promote_model")
    fitted = _fit(spark, base_dir, out)
    if fitted is None:
        return spark.createDataFrame([], RUN_SUMMARY)
    rows, _train, test, codes, model = fitted
    write_table(M.narrow_training_set(rows.drop("side")), f"{out}/training_set")
    scored = M.predict(model, test, codes)
    metrics = M.error_metrics(scored, M.LABEL, "prediction").first()
    latency = _latency_ms(model, test, codes)
    runs = read_table(spark, base_dir, "model_runs")
    next_seq = (runs.agg(F.max("run_seq")).first()[0] or 0) + 1
    new_run = spark.createDataFrame(
        [(next_seq, MODEL_NAME, metrics["r2"], metrics["mae"], metrics["mse"], metrics["max_error"], latency,
          f"{out}/model", datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0))],
        schemas.MODEL_RUNS,
    )
    write_table(runs.unionByName(new_run), f"{out}/model_runs")
    logged = read_back(spark, f"{out}/model_runs", schemas.MODEL_RUNS)
    decisions = M.champion_challenger(logged)
    write_table(decisions, f"{out}/registry")
    promoted = read_back(spark, f"{out}/registry").filter(F.col("run_seq") == next_seq).first()["promoted"]
    total = rows.count()
    return spark.createDataFrame(
        [(total, metrics["n"], metrics["r2"], metrics["mae"], metrics["mse"], metrics["max_error"], latency,
          bool(promoted))],
        RUN_SUMMARY,
    )


def score_current_flights(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict arrival delay for every in-progress position with the production model; log the call.

    The production run's saved pipeline is used when its model path holds one;
    otherwise the forest is trained as ``train_and_promote_model`` does.
    """
    out = out_dir or run_dir(spark, "score_current_flights")
    chosen = M.resolve_model(read_table(spark, base_dir, "model_runs")).filter(F.col("model_name") == MODEL_NAME)
    picked = chosen.select("version", "model_path").first()
    if picked is None:
        raise LookupError(f"no production version registered for {MODEL_NAME}")
    version = (picked["version"],)
    features = M.scoring_features(read_table(spark, base_dir, "positions"), read_table(spark, base_dir, "legs"),
                                  STORE_AS_OF)
    nothing = spark.createDataFrame([], "indice bigint, predicted_delay double")
    if features.isEmpty():
        return nothing
    saved = load_saved_model(spark, picked["model_path"])
    if saved is None:
        fitted = _fit(spark, base_dir, out)
        if fitted is None:
            return nothing
        *_rows, codes, model = fitted
    else:
        model, codes = saved
    scored = M.predict(model, features, codes).select(
        "indice", (F.rint(F.col("prediction") * 100.0) / 100.0).alias("predicted_delay"))
    call_id = uuid.uuid4().hex
    log = scored.select(
        F.lit(call_id).alias("call_id"), F.lit("production").alias("model_alias"),
        F.lit(int(version[0])).alias("model_version"), "indice", "predicted_delay",
        F.current_timestamp().cast("timestamp_ntz").alias("called_at"))
    write_table(log, f"{out}/predictions")
    return read_back(spark, f"{out}/predictions").select("indice", "predicted_delay")


def backtest_delay_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each day of a week, errors of a forest trained on earlier flight dates, beside those of the plain mean.

    All positions of a leg share its flight date, so no leg is on both sides. Days without test or training rows are
    left out. The days do not depend on each other, so two forests are fitted at a time.
    """
    out = out_dir or run_dir(spark, "backtest_delay_model")
    legs = read_table(spark, base_dir, "legs")
    dates = legs.select("unique_key", F.col("flight_date").alias("leg_date"))
    positions = read_table(spark, base_dir, "positions").join(dates, "unique_key")
    write_table(M.training_set(positions, legs, STORE_AS_OF, keep=("leg_date",)), f"{out}/labelled")
    labelled = read_back(spark, f"{out}/labelled")
    rows = at_least_one_task_each(labelled, "indice")
    partitions = M.partitions_beside_another(labelled.count(), spark.sparkContext.defaultParallelism)

    def errors(day: date) -> Row | None:
        train, test = rows.filter(F.col("leg_date") < F.lit(day)), rows.filter(F.col("leg_date") == F.lit(day))
        train_rows, mean = train.agg(F.count("*"), F.avg(M.LABEL)).first()
        if not train_rows or test.isEmpty():
            return None
        write_table(M.fit_category_codes(train), f"{out}/{day}/codes")
        codes = read_back(spark, f"{out}/{day}/codes")
        scored = M.predict(M.train_delay_model(train, codes, partitions), test, codes)
        error = F.abs(F.col(M.LABEL) - F.col("prediction"))
        return scored.agg(
            F.count("*").alias("test_rows"), F.avg(error).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
            F.max(error).alias("max_error"), F.avg(F.abs(F.col(M.LABEL) - mean)).alias("baseline_mae"),
        ).select(F.lit(day).alias("test_date"), F.lit(train_rows).cast("long").alias("train_rows"), "*").first()

    days = [BACKTEST_FIRST + timedelta(days=n) for n in range(BACKTEST_DAYS)]
    with ThreadPoolExecutor(M.FORESTS_AT_ONCE) as pool:
        found = [row for row in pool.map(inheritable_thread_target(spark)(errors), days) if row]
    columns = "test_date date, train_rows long, test_rows long, mae double, rmse double, max_error double, baseline_mae double"
    return spark.createDataFrame(found, columns)
