"""Delay model: reference SQL for deterministic steps, golden promotion case and training laws."""

from __future__ import annotations

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from contrail import schemas
from contrail.operators import model as M
from contrail.plans import model, model_sql
from tests.conftest import assert_same, odd_dir, sf_dir


@pytest.mark.parametrize("name", [
    "training_set", "scoring_features", "regression_metrics", "residuals", "champion_challenger", "resolve_model",
    "prediction_counts", "prediction_histogram", "write_training_set",
])
@pytest.mark.parametrize("base", ["sf", "odd"])
def test_matches_reference_sql(spark, name, base):
    folder = sf_dir("0.01") if base == "sf" else odd_dir()
    df = getattr(model, name)(spark, folder)
    assert_same(df, getattr(model_sql, f"{name.upper()}_SQL"), folder)


def _runs(spark, pairs, name="m"):
    t = dt.datetime(2026, 1, 1)
    rows = [(i + 1, name, r2, 1.0, 1.0, 1.0, float(ms), f"p{i}", t) for i, (r2, ms) in enumerate(pairs)]
    return spark.createDataFrame(rows, schemas.MODEL_RUNS)


def test_promotion_golden_case(spark):
    got = M.champion_challenger(_runs(spark, [(0.5, 10), (0.5, 10), (0.9, 200), (0.6, 10), (None, 1)]))
    rows = got.orderBy("run_seq").collect()
    assert [r["promoted"] for r in rows] == [True, False, False, True, False]
    assert [r["version"] for r in rows] == [1, None, None, 2, None]
    assert [r["is_production"] for r in rows] == [False, False, False, True, False]
    assert rows[0]["champion_r2"] == -1.0 and rows[0]["champion_r2_shown"] == 0.0
    resolved = M.resolve_model(_runs(spark, [(0.5, 10), (0.6, 10)])).collect()
    assert [(r["version"], r["run_seq"], r["alias"]) for r in resolved] == [(2, 2, "production")]
    assert M.resolve_model(_runs(spark, [(0.5, 300)])).count() == 0


def test_label_bounds(spark):
    day = dt.date(2026, 3, 1)
    legs = []
    positions = []
    # Arrival delays of -61, -60, 300 and 301 minutes against a 10:00 scheduled arrival.
    for i, arr in enumerate(["08:59:00", "09:00:00", "15:00:00", "15:01:00"]):
        key = f"K{i}"
        legs.append((key, "AFR1", f"a{i}", day, "08:00:00", "08:00:00", "10:00:00", arr, "arrived", None))
        positions.append((i, "r", "AFR1", f"a{i}", day, "08:00:00", 1.0, 2.0, None, 3.0, False, 4.0, None,
                          None, None, None, None, None, None, "Clear", key, dt.datetime(2026, 3, 1, 9)))
    ts = M.training_set(spark.createDataFrame(positions, schemas.POSITIONS), spark.createDataFrame(legs, schemas.LEGS),
                        "2026-03-30 12:00:00")
    assert sorted(r["arrival_difference"] for r in ts.collect()) == [-60.0, 300.0]


def test_split_is_reproducible_and_near_a_fifth(spark):
    rows = spark.range(0, 20000).withColumnRenamed("id", "indice")
    a = M.split_train_test(rows)
    share = a.filter(F.col("side") == "test").count() / 20000
    assert abs(share - 0.2) <= 0.02
    b = M.split_train_test(rows.repartition(13))
    assert a.join(b, ["indice", "side"]).count() == 20000


def test_codes_sorted_unseen_and_null(spark):
    train = spark.createDataFrame([(1, "b", "x", "Sun"), (2, "a", "x", None), (3, "B", "y", "Rain")],
                                  "indice long, callsign string, icao24 string, global_condition string")
    rows = spark.createDataFrame([(4, "a", "z", None), (5, "B", "y", "Rain"), (6, None, "x", "Snow")],
                                 "indice long, callsign string, icao24 string, global_condition string")
    got = {r["indice"]: (r["callsign_code"], r["icao24_code"], r["global_condition_code"])
           for r in M.encode_categories(train, rows).collect()}
    # Code point order: "B" < "a" < "b"; "Rain" < "Sun".
    assert got == {4: (1, -1, None), 5: (0, 1, 0), 6: (None, 0, -1)}


def test_error_metrics_against_numpy(spark):
    import numpy as np

    y = np.array([1.0, 5.0, -3.0, 10.0, 2.0])
    p = np.array([2.0, 4.0, 0.0, 8.0, 2.0])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "y double, p double")
    r = M.error_metrics(df, "y", "p").first()
    assert r["n"] == 5
    assert r["mae"] == pytest.approx(np.mean(np.abs(y - p)))
    assert r["mse"] == pytest.approx(np.mean((y - p) ** 2))
    assert r["max_error"] == pytest.approx(np.max(np.abs(y - p)))
    assert r["r2"] == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2))


def test_histogram_is_cumulative(spark):
    rows = model.prediction_histogram(spark, sf_dir("0.01")).collect()
    by_alias = {}
    for r in rows:
        by_alias.setdefault(r["model_alias"], {})[r["le"]] = r
    for buckets in by_alias.values():
        counts = [buckets[b]["cumulative_count"] for b in M.HISTOGRAM_BOUNDS]
        assert counts == sorted(counts) and counts[-1] == buckets["+Inf"]["count"]


def test_forest_beats_the_mean_and_reports_importances(spark):
    folder = sf_dir("0.001")
    out = model.train_delay_model(spark, folder).collect()
    assert out
    split = M.split_train_test(M.training_set(model.read_table(spark, folder, "positions"),
                                              model.read_table(spark, folder, "legs"), model.STORE_AS_OF))
    train_mean = split.filter(F.col("side") == "train").agg(F.avg(M.LABEL)).first()[0]
    lo, hi = split.filter(F.col("side") == "train").agg(F.min(M.LABEL), F.max(M.LABEL)).first()
    mae = sum(abs(r["actual"] - r["predicted"]) for r in out) / len(out)
    base = sum(abs(r["actual"] - train_mean) for r in out) / len(out)
    assert mae < base
    assert all(lo - 1e-9 <= r["predicted"] <= hi + 1e-9 for r in out)
    imp = model.feature_importance(spark, folder).collect()
    assert len(imp) == 8 and abs(sum(r["importance"] for r in imp) - 1.0) < 1e-6
    assert sorted(r["rank"] for r in imp) == list(range(1, 9))


def test_training_run_saves_a_loadable_model(spark, tmp_path):
    folder = sf_dir("0.001")
    out = str(tmp_path / "run")
    row = model.train_and_promote_model(spark, folder, out).first()
    assert row["mse"] >= row["mae"] ** 2 - 1e-9 and row["max_error"] >= row["mae"]
    loaded = model.load_saved_model(spark, f"{out}/model")
    assert loaded is not None
    pipeline, codes = loaded
    labelled = M.training_set(model.read_table(spark, folder, "positions"), model.read_table(spark, folder, "legs"),
                              model.STORE_AS_OF)
    assert M.predict(pipeline, labelled, codes).count() == labelled.count()
    assert model.load_saved_model(spark, str(tmp_path / "nothing-here")) is None


def test_forest_rows_lie_in_one_partition_per_task_slot(spark, monkeypatch):
    class Fitted:
        def fit(self, inputs):
            return inputs.rdd.getNumPartitions(), inputs.count()

    monkeypatch.setattr(M, "forest_pipeline", lambda means: Fitted())
    names = ", ".join([f"{c} double" for c in M.NUMERIC_FEATURES] + [f"{c} string" for c in M.TEXT_FEATURES])
    rows = [(i, float(i), *[1.0] * len(M.NUMERIC_FEATURES), *["a"] * len(M.TEXT_FEATURES)) for i in range(200)]
    train = spark.createDataFrame(rows, f"indice long, {M.LABEL} double, {names}").repartition(50)
    assert M.train_delay_model(train, M.fit_category_codes(train)) == (spark.sparkContext.defaultParallelism, 200)


def test_forest_does_not_depend_on_the_order_of_its_rows(spark, monkeypatch):
    monkeypatch.setattr(M, "NUM_TREES", 5)
    names = ", ".join([f"{c} double" for c in M.NUMERIC_FEATURES] + [f"{c} string" for c in M.TEXT_FEATURES])
    rows = [(i, float(i * 37 % 101), *[float(i * k % 53) for k in (3, 5, 7, 11, 13)], *[f"v{i * k % 17}" for k in (2, 3, 5)]) for i in range(400)]
    predicted = []
    for ordered in (rows, rows[::-1]):
        train = spark.createDataFrame(ordered, f"indice long, {M.LABEL} double, {names}")
        codes = M.fit_category_codes(train)
        predicted.append({r["indice"]: r["prediction"] for r in M.predict(M.train_delay_model(train, codes), train, codes).collect()})
    assert predicted[0] == pytest.approx(predicted[1])


def test_backtest_fits_the_forests_of_its_days_side_by_side(spark, tmp_path, monkeypatch):
    legs, positions = [], []
    for n in range(20):
        day, key = dt.date(2026, 3, 23) + dt.timedelta(days=n // 4), f"K{n}"
        late = 10 * (n % 4)
        legs.append((key, f"AFR{n % 4}", f"a{n % 4}", day, "08:00:00", f"08:{late:02}:00", "10:00:00", f"10:{late + n // 4:02}:00", "arrived", None))
        positions += [(10 * n + i, "r", f"AFR{n % 4}", f"a{n % 4}", day, "08:00:00", float(i), 2.0, None, 3.0, False, 4.0, None, None, None, None,
                       None, None, None, "Clear", key, dt.datetime.combine(day, dt.time(9))) for i in range(5)]
    spark.createDataFrame(legs, schemas.LEGS).write.parquet(f"{tmp_path}/legs.parquet")
    spark.createDataFrame(positions, schemas.POSITIONS).write.parquet(f"{tmp_path}/positions.parquet")
    # Opens only when two of the four days with earlier rows have reached their training.
    together, fit = threading.Barrier(2, timeout=60), M.train_delay_model

    def fit_together(*args):
        together.wait()
        return fit(*args)

    monkeypatch.setattr(M, "NUM_TREES", 5)
    monkeypatch.setattr(M, "train_delay_model", fit_together)
    got = model.backtest_delay_model(spark, str(tmp_path), str(tmp_path / "out")).orderBy("test_date").collect()
    assert [(r["test_date"].day, r["train_rows"], r["test_rows"]) for r in got] == [(24, 20, 20), (25, 40, 20), (26, 60, 20), (27, 80, 20)]
    # Mean delay of the earlier days: 15, 15.5, 16 and 16.5 minutes; that of the day's flights is 0, 10, 20 or 30 and 1 to 4 more.
    assert [r["baseline_mae"] for r in got] == pytest.approx([10.0] * 4)
    assert all(r["mae"] <= r["rmse"] <= r["max_error"] and r["mae"] < r["baseline_mae"] for r in got)


def test_forest_beside_another_gets_as_many_partitions_as_its_rows_fill():
    assert [M.partitions_beside_another(rows, 12) for rows in (0, 100_000, 400_000, 10_000_000)] == [6, 6, 8, 12]
    assert M.partitions_beside_another(0, 1) == 1
