"""Call volume: the current call table, hourly series, and the next-hour forecast.

The call distributor delivers call records in 15-minute files; late records and
corrections arrive as new records with a later ``upload_date``. The current call
table keeps the latest version of every call; the hourly series counts those
calls per hour with empty hours as zero, and the forecast predicts the next
hour's count from the previous 60.
"""

from __future__ import annotations

import json
import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.columns import MICROS_PER_HOUR
from switchboard.operators.ordering import one_per_key
from switchboard.operators.timeseries import (
    hour_bounds,
    hourly_counts,
    sliding_windows,
    zero_filled_series,
)
from switchboard.session import latest_version, mark_complete, new_version, sized_for_fit, stored
from switchboard.sources.tables import CALLS_SCHEMA, read_calls, read_table, write_table

CALL_COLUMNS = [f.name for f in CALLS_SCHEMA.fields]
WINDOW = 60
TRAIN_FRACTION = 0.8
MAX_ROUNDS = 100
PATIENCE = 40
MIN_IMPROVEMENT = 1e-4


def latest_records(calls: DataFrame) -> DataFrame:
    """One row per call_id: the record with the greatest upload_date.

    Written as ``row_number() = 1`` over (call_id, upload_date desc), which
    Spark plans with a partial group limit before the shuffle: each task keeps
    only its newest version of every call, so re-deliveries and superseded
    versions -- however many copies one call has -- collapse before the
    exchange. Records with equal call_id and upload_date are identical, so
    ties are moot.
    """
    return one_per_key(calls, ["call_id"], newest="upload_date").select(*CALL_COLUMNS)


def latest_values(calls: DataFrame, columns: list[str]) -> DataFrame:
    """``call_id`` plus ``columns`` taken from each call's latest delivered version.

    Each column is its own ``max_by`` over upload_date, which keeps fixed-width
    buffers in a hash aggregation and reads only the named columns; versions
    with equal upload_date are identical, so the columns stay consistent.
    """
    return calls.groupBy("call_id").agg(*[F.max_by(c, "upload_date").alias(c) for c in columns])


def call_log_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current call table: the latest delivered version of every call."""
    return latest_records(read_calls(spark, root))


def write_call_log_latest(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the current call table; re-running on the same input writes the same rows."""
    write_table(call_log_latest(spark, root), out_dir)


def hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """``hour_start, position, calls`` over the whole span of the current call table."""
    latest = latest_values(read_calls(spark, root), ["call_start"])
    return zero_filled_series(latest, "call_start")


def hourly_call_volume(spark: SparkSession, root: str) -> DataFrame:
    """Calls per UTC hour from the first to the last call hour, empty hours as 0."""
    return hourly_series(spark, root).select("hour_start", "calls")


def hourly_call_volume_by_skill(spark: SparkSession, root: str) -> DataFrame:
    """Calls per routing skill and hour, every skill over the whole span, empty hours as 0.

    Skills are the skills table plus any other skill_id seen in calls. The counts are stored, so that the call log is
    read once; the hour grid is generated per skill from literal bounds and joined with them.
    """
    latest = latest_values(read_calls(spark, root), ["skill_id", "call_start"])
    counts = stored(hourly_counts(latest, "call_start", ["skill_id"]))
    bounds = hour_bounds(counts, "hour_start")
    if bounds is None:
        return spark.createDataFrame([], "skill_id int, skill_name string, hour_start timestamp, calls bigint")
    skills = read_table(spark, root, "skills").select("skill_id", "skill_name")
    every = skills.join(counts.select("skill_id").distinct(), "skill_id", "full")
    hours = F.sequence(F.lit(0), F.lit((bounds[1] - bounds[0]) // MICROS_PER_HOUR))
    grid = every.select("skill_id", "skill_name", F.explode(hours).alias("i")).select(
        "skill_id", "skill_name",
        F.timestamp_micros(F.lit(bounds[0]) + F.col("i") * F.lit(MICROS_PER_HOUR)).alias("hour_start"))
    return grid.join(counts, ["skill_id", "hour_start"], "left").select(
        "skill_id", "skill_name", "hour_start",
        F.coalesce(F.col("calls"), F.lit(0)).cast("bigint").alias("calls"),
    )


def split_series(series: DataFrame, fraction: float = TRAIN_FRACTION) -> tuple[DataFrame, int, int]:
    """Add ``split``: the first floor(fraction * n) hours train, the rest test.

    Returns the frame, n and the number of training hours.
    """
    n = series.count()
    cut = math.floor(fraction * n)
    out = series.withColumn("split", F.when(F.col("position") <= cut, "train").otherwise("test"))
    return out, n, cut


def volume_ordered_split(spark: SparkSession, root: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """The hourly series with split 'train' for the first 80% of hours, 'test' after."""
    out, _, _ = split_series(hourly_series(spark, root), fraction)
    return out.select("hour_start", "calls", "split")


def with_parts(series: DataFrame, fraction: float = TRAIN_FRACTION) -> tuple[DataFrame, int, int]:
    """Add ``part``: train, then the held-out hours halved into validation and test.

    With an odd number of held-out hours the extra one goes to validation.
    Returns the frame, the training cut and the validation cut (positions).
    """
    out, n, cut = split_series(series, fraction)
    m = n - cut
    val_cut = cut + (m + 1) // 2
    part = (
        F.when(F.col("position") <= cut, "train")
        .when(F.col("position") <= val_cut, "validation")
        .otherwise("test")
    )
    return out.withColumn("part", part), cut, val_cut


def volume_holdout_halves(spark: SparkSession, root: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Held-out hours in time order: the first half validation, the second half test."""
    out, _, _ = with_parts(hourly_series(spark, root), fraction)
    return out.where(F.col("split") == "test").select("hour_start", "calls", "part")


def volume_batch_trim(spark: SparkSession, root: str, batch: int = 50) -> DataFrame:
    """The hourly series without its oldest (n mod batch) hours."""
    series = hourly_series(spark, root)
    n = series.count()
    return series.where(F.col("position") > n % batch).select("hour_start", "calls")


def volume_sliding_windows(spark: SparkSession, root: str, window: int = WINDOW) -> DataFrame:
    """Supervised samples: each hour's calls with the previous ``window`` hours' calls."""
    series = hourly_series(spark, root)
    samples = sliding_windows(series, "position", "calls", window, keep=["hour_start"])
    return samples.select("hour_start", F.col("target").cast("bigint").alias("target"),
                          F.col("history").cast("array<bigint>").alias("history"))


def training_range(split: DataFrame) -> tuple[float, float]:
    """Minimum and maximum calls over the training hours."""
    row = split.where(F.col("split") == "train").agg(F.min("calls"), F.max("calls")).first()
    return float(row[0]), float(row[1])


def scaled(col: F.Column | str, lo: float, hi: float) -> F.Column:
    """(x - lo) / (hi - lo), or 0 when hi = lo; values outside the range are not clipped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lit(0.0) if hi == lo else (c - F.lit(lo)) / F.lit(hi - lo)


def unscaled(col: F.Column | str, lo: float, hi: float) -> F.Column:
    """Inverse of ``scaled``: y * (hi - lo) + lo."""
    c = F.col(col) if isinstance(col, str) else col
    return c * F.lit(hi - lo) + F.lit(lo)


def volume_min_max_scaling(spark: SparkSession, root: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Counts scaled with training-hour statistics, and restored from the scaled values."""
    split, _, _ = split_series(hourly_series(spark, root), fraction)
    lo, hi = training_range(split)
    out = split.withColumn("scaled", scaled("calls", lo, hi))
    return out.select("hour_start", "split", "calls", "scaled",
                      unscaled("scaled", lo, hi).alias("restored"))


def volume_last_value_mse(spark: SparkSession, root: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Error of repeating the previous hour's count, over the test hours.

    The previous hour is found with an equi-join on position - 1, which needs
    no global ordering.
    """
    split, _, _ = split_series(hourly_series(spark, root), fraction)
    lo, hi = training_range(split)
    prev = split.select((F.col("position") + 1).alias("position"), F.col("calls").alias("forecast"))
    test = split.where(F.col("split") == "test").join(prev, "position")
    err = F.pow(F.col("calls") - F.col("forecast"), 2)
    out = test.agg(F.count(F.lit(1)).alias("hours"), F.avg(err).alias("mse_calls"))
    scale = (hi - lo) ** 2
    return out.select(
        "hours", "mse_calls",
        (F.lit(0.0) if scale == 0 else F.col("mse_calls") / F.lit(scale)).alias("mse_scaled"),
    )


# ---------------------------------------------------------------- forecast model


def forecast_samples(series: DataFrame, window: int = WINDOW, fraction: float = TRAIN_FRACTION,
                     fitted: dict | None = None) -> tuple[DataFrame, dict]:
    """Scaled sliding-window samples labelled with the part of their target hour.

    ``fitted``: statistics saved with a model. Its range and its borders between parts then hold, also when the log has
    grown since; hours after its last one belong to the test part.
    """
    if fitted:
        window, lo, hi = fitted["window"], fitted["lo"], fitted["hi"]
        cut, val_cut = fitted["train_hours"], fitted["validation_cut"]
        parted = series.withColumn("part", F.when(F.col("position") <= cut, "train")
                                   .when(F.col("position") <= val_cut, "validation").otherwise("test"))
    else:
        parted, cut, val_cut = with_parts(series, fraction)
        lo, hi = training_range(parted)
    scaled_series = parted.withColumn("scaled", scaled("calls", lo, hi))
    samples = sliding_windows(scaled_series, "position", "scaled", window,
                              keep=["hour_start", "part", "calls"])
    samples = samples.withColumn("features", array_to_vector("history")).withColumnRenamed("target", "label")
    stats = {"lo": lo, "hi": hi, "window": window, "train_hours": cut, "validation_cut": val_cut}
    return samples, stats


def stop_round(validation_losses: list[float], patience: int = PATIENCE,
               min_improvement: float = MIN_IMPROVEMENT) -> tuple[int, int]:
    """(rounds_run, best_round) under early stopping on a per-round validation curve.

    Training stops after ``patience`` consecutive rounds that fail to beat the
    best loss so far by more than ``min_improvement``; the best round is the
    earliest with the smallest loss among the rounds run.
    """
    best_loss = math.inf
    stale = 0
    rounds_run = len(validation_losses)
    for r, loss in enumerate(validation_losses, start=1):
        if loss < best_loss - min_improvement:
            best_loss = loss
            stale = 0
        else:
            stale += 1
            if stale >= patience:
                rounds_run = r
                break
    run = validation_losses[:rounds_run]
    best = min(range(len(run)), key=lambda i: (run[i], i)) + 1
    return rounds_run, best


def _gbt(rounds: int, seed: int = 7) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="label", maxIter=rounds, maxDepth=5,
                        stepSize=0.1, seed=seed, lossType="squared", cacheNodeIds=True)


def train_volume_forecast(spark: SparkSession, root: str, max_rounds: int = MAX_ROUNDS,
                          refit: bool = False) -> str:
    """Fit the forecast, or reuse the newest saved fit; returns its folder.

    The learner is gradient-boosted regression trees on the last 60 scaled
    counts. It is fitted on training samples for up to ``max_rounds`` rounds;
    the per-round losses on training and validation samples give the learning
    curve, early stopping picks the best round, and the kept model is refitted
    to exactly that many rounds (boosting is deterministic, so it equals the
    best-round model). Saved: model, scaling statistics, curve and stop point.
    """
    if not refit:
        found = latest_version(spark, "volume_forecast", root)
        if found:
            return found
    series = hourly_series(spark, root)
    samples, stats = forecast_samples(series)
    samples = sized_for_fit(samples).persist()
    try:
        train = samples.where(F.col("part") == "train")
        val = samples.where(F.col("part") == "validation")
        full = _gbt(max_rounds).fit(train)
        train_curve = full.evaluateEachIteration(train, "squared")
        val_curve = full.evaluateEachIteration(val, "squared") if val.take(1) else []
        if val_curve:
            rounds_run, best = stop_round(list(val_curve))
        else:
            rounds_run, best = len(train_curve), len(train_curve)
        kept = full if best == max_rounds else _gbt(best).fit(train)
        path = new_version(spark, "volume_forecast", root)
        kept.write().save(f"{path}/model")
        curve = [
            (r, float(train_curve[r - 1]), float(val_curve[r - 1]) if val_curve else None)
            for r in range(1, rounds_run + 1)
        ]
        spark.createDataFrame(curve, "round int, train_loss double, validation_loss double") \
            .coalesce(1).write.parquet(f"{path}/curve")
        stats.update({
            "rounds_run": rounds_run, "best_round": best,
            "best_validation_loss": float(val_curve[best - 1]) if val_curve else None,
            "last_hour_micros": hour_bounds(series.select("hour_start"), "hour_start")[1],
        })
        spark.createDataFrame([(json.dumps(stats),)], "stats string").coalesce(1) \
            .write.parquet(f"{path}/stats")
        mark_complete(spark, path)
        return path
    finally:
        samples.unpersist()


def load_forecast(spark: SparkSession, path: str) -> tuple[GBTRegressionModel, dict]:
    """The saved forecast model and its statistics."""
    stats = json.loads(spark.read.parquet(f"{path}/stats").first()["stats"])
    return GBTRegressionModel.load(f"{path}/model"), stats


def call_volume_forecast(spark: SparkSession, root: str, refit: bool = False) -> DataFrame:
    """Predicted against actual calls for every validation and test hour."""
    path = train_volume_forecast(spark, root, refit=refit)
    model, stats = load_forecast(spark, path)
    samples, _ = forecast_samples(hourly_series(spark, root), fitted=stats)
    held = samples.where(F.col("part").isin("validation", "test"))
    lo, hi = stats["lo"], stats["hi"]
    return model.transform(held).select(
        "hour_start", "part", F.col("calls").cast("bigint").alias("actual"),
        unscaled("prediction", lo, hi).alias("predicted"),
    )


def forecast_test_error(spark: SparkSession, root: str) -> DataFrame:
    """Test mean squared error of the forecast in scaled units and in calls."""
    path = train_volume_forecast(spark, root)
    _, stats = load_forecast(spark, path)
    lo, hi = stats["lo"], stats["hi"]
    test = call_volume_forecast(spark, root).where(F.col("part") == "test")
    err = F.pow(F.col("predicted") - F.col("actual"), 2)
    scale = (hi - lo) ** 2
    return test.agg(F.avg(err).alias("mse_calls")).select(
        (F.lit(0.0) if scale == 0 else F.col("mse_calls") / F.lit(scale)).alias("mse_scaled"), "mse_calls"
    )


def forecast_learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Training and validation loss (scaled MSE) after each boosting round."""
    path = train_volume_forecast(spark, root)
    return spark.read.parquet(f"{path}/curve").select("round", "train_loss", "validation_loss")


def forecast_early_stopping(spark: SparkSession, root: str) -> DataFrame:
    """Rounds run, best round and its validation loss under patience-based stopping."""
    path = train_volume_forecast(spark, root)
    _, stats = load_forecast(spark, path)
    return spark.createDataFrame(
        [(stats["rounds_run"], stats["best_round"], stats["best_validation_loss"])],
        "rounds_run int, best_round int, best_validation_loss double",
    )


def next_hour_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Predicted calls for the hour after the latest hour of the call log.

    Loads the saved model and statistics (fitting them only when none exist)
    and scores the latest ``window`` hours of the zero-filled series.
    """
    path = train_volume_forecast(spark, root)
    model, stats = load_forecast(spark, path)
    window = stats["window"]
    lo, hi = stats["lo"], stats["hi"]
    series = hourly_series(spark, root)
    n = series.count()
    last = series.where(F.col("position") > n - window)
    hist = last.agg(
        F.max("hour_start").alias("last_hour"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", scaled("calls", lo, hi).alias("v")))),
            lambda s: s["v"],
        ).alias("history"),
    )
    scored = model.transform(hist.withColumn("features", array_to_vector("history")))
    return scored.select(
        F.timestamp_micros(F.unix_micros("last_hour") + F.lit(MICROS_PER_HOUR)).alias("hour_start"),
        unscaled("prediction", lo, hi).alias("predicted"),
    )


# Expected results of the exact call-volume queries, as DuckDB SQL over views named like the tables.
CALL_LOG_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY upload_date DESC) AS rn FROM calls
) WHERE rn = 1
"""

_SERIES_SQL = f"""
latest AS ({CALL_LOG_LATEST_SQL}),
c AS (SELECT date_trunc('hour', call_start) AS hour_start, count(*) AS calls FROM latest GROUP BY 1),
b AS (SELECT min(hour_start) AS lo, max(hour_start) AS hi FROM c),
grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM b),
series AS (
  SELECT g.hour_start, coalesce(c.calls, 0)::BIGINT AS calls,
         row_number() OVER (ORDER BY g.hour_start) AS position
  FROM grid g LEFT JOIN c USING (hour_start)
),
n AS (SELECT count(*) AS n, floor(0.8 * count(*)) AS cut FROM series)
"""

HOURLY_CALL_VOLUME_SQL = f"WITH {_SERIES_SQL} SELECT hour_start, calls FROM series"

HOURLY_CALL_VOLUME_BY_SKILL_SQL = f"""
WITH latest AS ({CALL_LOG_LATEST_SQL}),
b AS (SELECT date_trunc('hour', min(call_start)) AS lo, date_trunc('hour', max(call_start)) AS hi FROM latest),
grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM b),
sk AS (
  SELECT coalesce(s.skill_id, l.skill_id) AS skill_id, s.skill_name
  FROM skills s FULL JOIN (SELECT DISTINCT skill_id FROM latest) l ON s.skill_id = l.skill_id
),
c AS (SELECT skill_id, date_trunc('hour', call_start) AS hour_start, count(*) AS calls FROM latest GROUP BY ALL)
SELECT sk.skill_id, sk.skill_name, grid.hour_start, coalesce(c.calls, 0)::BIGINT AS calls
FROM sk CROSS JOIN grid LEFT JOIN c ON c.skill_id = sk.skill_id AND c.hour_start = grid.hour_start
"""

VOLUME_ORDERED_SPLIT_SQL = f"""
WITH {_SERIES_SQL}
SELECT hour_start, calls, CASE WHEN position <= cut THEN 'train' ELSE 'test' END AS split FROM series, n
"""

VOLUME_HOLDOUT_HALVES_SQL = f"""
WITH {_SERIES_SQL}
SELECT hour_start, calls,
  CASE WHEN position <= cut + ceil((n - cut) / 2.0) THEN 'validation' ELSE 'test' END AS part
FROM series, n WHERE position > cut
"""

VOLUME_BATCH_TRIM_SQL = f"""
WITH {_SERIES_SQL}
SELECT hour_start, calls FROM series, n WHERE position > n % 50
"""

VOLUME_SLIDING_WINDOWS_SQL = f"""
WITH {_SERIES_SQL}
SELECT hour_start, calls AS target,
  list(calls) OVER (ORDER BY position ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS history
FROM series QUALIFY position > 60
"""

VOLUME_MIN_MAX_SCALING_SQL = f"""
WITH {_SERIES_SQL},
r AS (SELECT min(calls)::DOUBLE AS lo, max(calls)::DOUBLE AS hi FROM series, n WHERE position <= cut),
s AS (
  SELECT hour_start, CASE WHEN position <= cut THEN 'train' ELSE 'test' END AS split, calls,
         CASE WHEN hi = lo THEN 0.0 ELSE (calls - lo) / (hi - lo) END AS scaled, lo, hi
  FROM series, n, r
)
SELECT hour_start, split, calls, scaled, scaled * (hi - lo) + lo AS restored FROM s
"""

VOLUME_LAST_VALUE_MSE_SQL = f"""
WITH {_SERIES_SQL},
r AS (SELECT min(calls)::DOUBLE AS lo, max(calls)::DOUBLE AS hi FROM series, n WHERE position <= cut),
e AS (
  SELECT s.calls - p.calls AS err FROM series s JOIN series p ON p.position = s.position - 1, n
  WHERE s.position > cut
)
SELECT count(*) AS hours, avg(err * err) AS mse_calls,
  CASE WHEN hi = lo THEN 0.0 ELSE avg(err * err) / ((hi - lo) * (hi - lo)) END AS mse_scaled
FROM e, r GROUP BY hi, lo
"""
