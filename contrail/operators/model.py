"""Arrival-delay model: labelled rows, split, preprocessing, random forest, metrics, promotion, scoring.

Training and scoring run as MLlib stages over DataFrames. Text features are
coded by a code table (distinct training values numbered in sorted order)
that is joined on, so the number of distinct values never passes through the
driver; missing numbers are filled with the training means by a stage of the saved pipeline.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.legs import current_legs, done_legs, normalize_legs
from contrail.operators.numbering import number_rows, running_totals
from contrail.operators.positions import current_positions

NUMERIC_FEATURES = ["longitude", "latitude", "geo_altitude", "velocity", "departure_difference"]
TEXT_FEATURES = ["callsign", "icao24", "global_condition"]
# Feature order of the model's input vector.
FEATURES = ["callsign", "icao24", "longitude", "latitude", "geo_altitude", "velocity", "global_condition",
            "departure_difference"]
LABEL = "arrival_difference"
LABEL_RANGE = (-60.0, 300.0)
TEST_SHARE = 0.2
SPLIT_SEED = 42
NUM_TREES = 100
MAX_DEPTH = 10
UNSEEN_CODE = -1
# Memory for split statistics per pass over the data: more nodes are split per pass, so fewer passes.
FOREST_MEMORY_MB = 1024
# Training rows for which a partition's own split statistics are worth their cost, when other forests can use the slots.
ROWS_PER_PARTITION = 50_000
# Forests fitted side by side: one computes while the other's next nodes are chosen. The driver holds all nodes of each.
FORESTS_AT_ONCE = 2
# Order of the training rows in a partition: a flight's positions lie together, and the row id settles the rest.
SORTED_BY = ["departure_difference", "callsign_code", "icao24_code", "longitude", "indice"]
# Promotion rule: the challenger must beat the champion's R² and score fast enough.
LATENCY_LIMIT_MS = 200.0
NO_CHAMPION_R2 = -1.0
# Upper bounds of the prediction histogram buckets, in minutes.
HISTOGRAM_BOUNDS = ["-15", "0", "15", "30", "60", "120", "240", "+Inf"]

TRAINING_COLUMNS = ["indice", "callsign", "icao24", "longitude", "latitude", "geo_altitude", "velocity",
                    "global_condition", "departure_difference", "arrival_difference"]


def training_set(positions: DataFrame, legs: DataFrame, as_of: datetime | str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Past positions with their finished leg's departure delay (feature) and arrival delay (label).

    Past positions are those not matching a current leg. A finished leg is
    never current and leg keys are unique, so a position joined to a finished
    leg on its key is always a past one: a single join on ``unique_key``
    gives exactly the past positions of finished legs, reading legs once.
    ``keep`` names further columns of ``positions`` to return.
    """
    done = done_legs(normalize_legs(legs, as_of)).select("unique_key", "departure_difference", "arrival_difference")
    lo, hi = LABEL_RANGE
    rows = positions.join(done, "unique_key", "inner").filter(
        F.col("departure_difference").isNotNull() & F.col("arrival_difference").between(lo, hi))
    return rows.select(*TRAINING_COLUMNS, *keep)


def split_train_test(rows: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``side`` ('train' / 'test'): a seeded hash of the row's indice against the test share.

    The side depends only on the indice and the seed, so reruns and any
    repartitioning give the same split, with no shuffle.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("indice")), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return rows.withColumn("side", F.when(bucket < test_share, F.lit("test")).otherwise(F.lit("train")))


def split_by_leg(rows: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``side`` ('train' / 'test') so that all rows of a leg (``unique_key``) are on one side.

    Legs stand in the order of a seeded hash, and the first ones that together hold the test share of all rows are the
    test side. That order has one cut, which is found from the legs' sizes; rows are then told apart by it without a join.
    """
    place = F.xxhash64(F.lit(seed), F.col("unique_key"))
    sizes = rows.groupBy("unique_key").agg(F.count("*").alias("n")).withColumn("place", place)
    summed = running_totals(sizes, [F.col("place"), F.col("unique_key")], ["n"])
    total = F.lit(rows.count() * test_share)
    cut = summed.filter(F.col("n_total") - F.col("n") >= total).agg(F.min(F.struct("place", "unique_key")).alias("cut")).first()["cut"]
    if cut is None:
        return rows.withColumn("side", F.lit("test"))
    before = (place < cut["place"]) | ((place == cut["place"]) & (F.col("unique_key") < cut["unique_key"]))
    return rows.withColumn("side", F.when(before, "test").otherwise("train"))


def training_means(train: DataFrame) -> dict[str, float | None]:
    """Each numeric feature's mean over the training rows that have a value, None without any."""
    means = train.agg(*[F.avg(F.nanvl(F.col(c).cast("double"), F.lit(None))).alias(c) for c in NUMERIC_FEATURES])
    return means.first().asDict()


def impute_means(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace missing numeric features with their means over the training rows; one without any value stays NULL."""
    means = training_means(train)
    return rows.select("indice", *[
        F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(means[c]).cast("double")).alias(c)
        for c in NUMERIC_FEATURES])


def fit_category_codes(train: DataFrame) -> DataFrame:
    """Code table (feature, value, code): each text feature's distinct training values numbered 0.. in sorted order."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in TEXT_FEATURES])
    distinct = train.select(F.inline(pairs)).filter(F.col("value").isNotNull()).distinct()
    # All features are numbered in one go; each one's codes then begin at its own first number.
    numbered = number_rows(distinct, [F.col("feature"), F.col("value")], name="number")
    firsts = numbered.groupBy("feature").agg(F.min("number").alias("first"))
    return numbered.join(F.broadcast(firsts), "feature").select("feature", "value", (F.col("number") - F.col("first")).cast("int").alias("code"))


def apply_category_codes(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``{feature}_code``: the value's code, -1 for values unseen in training, NULL for NULL."""
    out = rows
    for c in TEXT_FEATURES:
        table = codes.filter(F.col("feature") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
        out = out.join(table, c, "left").withColumn(
            f"{c}_code", F.when(F.col(c).isNull(), F.lit(None).cast("int"))
            .otherwise(F.coalesce(F.col(f"{c}_code"), F.lit(UNSEEN_CODE))))
    return out


def encode_categories(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Category codes of the text features for ``rows``, learned on ``train``."""
    coded = apply_category_codes(rows, fit_category_codes(train))
    return coded.select("indice", *[f"{c}_code" for c in TEXT_FEATURES])


def model_inputs(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows with coded text features (NULL coded as unseen) ready for the model pipeline."""
    coded = apply_category_codes(rows, codes)
    return coded.withColumns({f"{c}_code": F.coalesce(F.col(f"{c}_code"), F.lit(UNSEEN_CODE)).cast("double")
                              for c in TEXT_FEATURES})


def _vector_columns() -> list[str]:
    names = []
    for f in FEATURES:
        names.append(f"{f}_code" if f in TEXT_FEATURES else f"{f}_filled")
    return names


def forest_pipeline(means: dict[str, float | None], seed: int = SPLIT_SEED) -> Pipeline:
    """Missing numbers filled -> assembler -> random forest (100 trees, depth 10, all features at each split).

    A feature without a mean is 0 throughout, so that no tree splits on it.
    """
    filled = ", ".join(
        f"CAST(0 AS DOUBLE) AS {c}_filled" if mean is None else f"coalesce(nanvl(CAST({c} AS DOUBLE), NULL), CAST('{mean!r}' AS DOUBLE)) AS {c}_filled"
        for c, mean in means.items())
    imputer = SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")
    assembler = VectorAssembler(inputCols=_vector_columns(), outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                                   numTrees=NUM_TREES, maxDepth=MAX_DEPTH, featureSubsetStrategy="all", seed=seed,
                                   maxMemoryInMB=FOREST_MEMORY_MB)
    return Pipeline(stages=[imputer, assembler, forest])


def train_delay_model(train: DataFrame, codes: DataFrame, partitions: int | None = None) -> PipelineModel:
    """Fit the forest pipeline on coded training rows.

    At each depth every partition sends the split statistics of all nodes, some hundred MB however few rows it has, so
    the rows lie in as many partitions as the cluster has task slots and no more, or in ``partitions`` when forests are
    fitted side by side. They are sorted by their features: similar rows fall into the same nodes of all trees, whose
    statistics then stay in the processor's cache.
    """
    inputs = model_inputs(train, codes).select("indice", *NUMERIC_FEATURES, *[f"{c}_code" for c in TEXT_FEATURES], LABEL)
    partitions = partitions or train.sparkSession.sparkContext.defaultParallelism
    return forest_pipeline(training_means(train)).fit(inputs.repartition(partitions, "indice").sortWithinPartitions(*SORTED_BY))


def partitions_beside_another(rows: int, slots: int) -> int:
    """Partitions for a forest on up to ``rows`` rows while another is fitted: as many as its rows fill, from half of the task slots to all."""
    return min(slots, max(1, slots // 2, -(-rows // ROWS_PER_PARTITION)))


def predict(model: PipelineModel, rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Model predictions (column ``prediction``) for rows coded with the training code table."""
    return model.transform(model_inputs(rows, codes))


def feature_importance(model: PipelineModel, spark) -> DataFrame:
    """The forest's impurity importance per feature (summing to 1), ranked largest first."""
    imp = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(zip(FEATURES, imp)), "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")))


def error_metrics(scored: DataFrame, y: str, p: str, by: list[str] | None = None) -> DataFrame:
    """n, R², MAE, MSE, RMSE and max absolute error of prediction ``p`` against ``y``."""
    err = F.col(y) - F.col(p)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(F.col(y)) * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.max(F.abs(err)).alias("max_error"),
    ]
    g = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    g = g.withColumns({
        "r2": F.lit(1.0) - F.try_divide(F.col("_sse"), F.when(F.col("_sst") != 0, F.col("_sst"))),
        "rmse": F.sqrt("mse"),
    })
    return g.select(*(by or []), "n", "r2", "mae", "mse", "rmse", "max_error")


def scored_predictions(predictions: DataFrame, positions: DataFrame, legs: DataFrame, as_of: datetime | str) -> DataFrame:
    """Logged predictions of positions whose leg has finished, with the observed arrival delay."""
    done = done_legs(normalize_legs(legs, as_of)).select("unique_key", F.col("arrival_difference").alias("actual"))
    pos = positions.select("indice", "unique_key")
    return predictions.join(pos, "indice", "inner").join(done, "unique_key", "inner")


def regression_metrics(predictions: DataFrame, positions: DataFrame, legs: DataFrame, as_of: datetime | str) -> DataFrame:
    """Error metrics of logged predictions per alias and version, against finished flights."""
    scored = scored_predictions(predictions, positions, legs, as_of)
    return error_metrics(scored, "actual", "predicted_delay", by=["model_alias", "model_version"])


def residuals(predictions: DataFrame, positions: DataFrame, legs: DataFrame, as_of: datetime | str) -> DataFrame:
    """Each logged prediction of a finished flight's position with its observed delay and error."""
    scored = scored_predictions(predictions, positions, legs, as_of)
    return scored.select("call_id", "indice", F.col("predicted_delay").alias("predicted"), "actual",
                         (F.col("actual") - F.col("predicted_delay")).alias("residual"))


def champion_challenger(model_runs: DataFrame) -> DataFrame:
    """Replay runs per model in run_seq order and decide which were promoted.

    A run is promoted when its R² beats the reigning champion's (-1 when none)
    and it scored in under 200 ms. Promoted R² values only increase, so the
    champion's R² is the best R² of earlier eligible runs (floored at -1).
    """
    eligible = F.col("r2").isNotNull() & (F.col("latency_ms") < LATENCY_LIMIT_MS)
    earlier = Window.partitionBy("model_name").orderBy("run_seq").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("model_name").orderBy("run_seq").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("model_name")
    df = model_runs.withColumn(
        "champion_r2", F.greatest(F.lit(NO_CHAMPION_R2), F.coalesce(F.max(F.when(eligible, F.col("r2"))).over(earlier),
                                                                     F.lit(NO_CHAMPION_R2))))
    df = df.withColumn("promoted", F.coalesce(eligible & (F.col("r2") > F.col("champion_r2")), F.lit(False)))
    df = df.withColumn("version", F.when(F.col("promoted"),
                                         F.sum(F.col("promoted").cast("int")).over(upto)).cast("int"))
    df = df.withColumn("is_production", F.col("promoted") & (
        F.col("run_seq") == F.max(F.when(F.col("promoted"), F.col("run_seq"))).over(whole)))
    return df.select(
        "run_seq", "model_name", "champion_r2",
        F.when(F.col("champion_r2") == NO_CHAMPION_R2, F.lit(0.0)).otherwise(F.col("champion_r2")).alias("champion_r2_shown"),
        "promoted", "version", F.coalesce(F.col("is_production"), F.lit(False)).alias("is_production"),
    )


def resolve_model(model_runs: DataFrame) -> DataFrame:
    """The production version of each model name (names without a promotion give no row)."""
    decided = champion_challenger(model_runs).filter(F.col("is_production"))
    return decided.join(model_runs.select("run_seq", "model_path"), "run_seq").select(
        "model_name", F.lit("production").alias("alias"), "version", "run_seq", "model_path")


def scoring_features(positions: DataFrame, legs: DataFrame, as_of: datetime | str) -> DataFrame:
    """The eight features of every in-progress position; missing numbers 0 and missing text '0'."""
    cur = current_legs(normalize_legs(legs, as_of), as_of)
    rows = current_positions(positions, cur).join(cur.select("unique_key", "departure_difference"), "unique_key", "left")
    return rows.select(
        "indice",
        *[F.coalesce(F.col(c), F.lit("0")).alias(c) if c in TEXT_FEATURES else F.coalesce(F.col(c), F.lit(0.0)).alias(c)
          for c in FEATURES],
    )


def narrow_training_set(rows: DataFrame) -> DataFrame:
    """64-bit floats narrowed to 32-bit; text and the row id unchanged."""
    return rows.select(*[F.col(c).cast("float").alias(c) if t == "double" else F.col(c) for c, t in rows.dtypes])


def prediction_counts(predictions: DataFrame) -> DataFrame:
    """Distinct scoring calls and scored rows per model alias and version."""
    return predictions.groupBy("model_alias", "model_version").agg(
        F.count_distinct("call_id").alias("calls"), F.count(F.lit(1)).alias("scored_rows"))


def prediction_histogram(predictions: DataFrame) -> DataFrame:
    """Cumulative counts of predicted delays at each bucket bound per alias, with sum and count."""
    aggs = []
    for b in HISTOGRAM_BOUNDS:
        cond = F.lit(True) if b == "+Inf" else (F.col("predicted_delay") <= float(b))
        aggs.append(F.count_if(cond).alias(f"b{len(aggs)}"))
    g = predictions.groupBy("model_alias").agg(*aggs, F.sum("predicted_delay").alias("sum"),
                                               F.count(F.lit(1)).alias("count"))
    pairs = ", ".join(f"'{b}', b{i}" for i, b in enumerate(HISTOGRAM_BOUNDS))
    return g.select("model_alias", F.expr(f"stack({len(HISTOGRAM_BOUNDS)}, {pairs}) AS (le, cumulative_count)"),
                    "sum", "count")
