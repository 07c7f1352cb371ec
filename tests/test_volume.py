"""Call log merge, hourly series and forecast: DuckDB SQL, worked cases and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from switchboard.operators.timeseries import sliding_windows
from switchboard.plans import volume
from tests.conftest import assert_same_rows, duck_query, table_root

CASES = [
    (volume.call_log_latest, volume.CALL_LOG_LATEST_SQL),
    (volume.hourly_call_volume, volume.HOURLY_CALL_VOLUME_SQL),
    (volume.hourly_call_volume_by_skill, volume.HOURLY_CALL_VOLUME_BY_SKILL_SQL),
    (volume.volume_ordered_split, volume.VOLUME_ORDERED_SPLIT_SQL),
    (volume.volume_holdout_halves, volume.VOLUME_HOLDOUT_HALVES_SQL),
    (volume.volume_batch_trim, volume.VOLUME_BATCH_TRIM_SQL),
    (volume.volume_sliding_windows, volume.VOLUME_SLIDING_WINDOWS_SQL),
    (volume.volume_min_max_scaling, volume.VOLUME_MIN_MAX_SCALING_SQL),
    (volume.volume_last_value_mse, volume.VOLUME_LAST_VALUE_MSE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, query, sql, scale):
    root = table_root(scale)
    assert_same_rows(query(spark, root).toPandas(), duck_query(sql, root))


def test_sliding_window_example(spark):
    df = spark.range(6).select((F.col("id") + 1).alias("position"), F.col("id").alias("v"))
    got = sorted((r.target, list(r.history)) for r in sliding_windows(df, "position", "v", 3).collect())
    assert got == [(3, [0, 1, 2]), (4, [1, 2, 3]), (5, [2, 3, 4])]


def test_sliding_windows_cross_blocks(spark):
    df = spark.range(50).select((F.col("id") + 1).alias("position"), (F.col("id") * 10).alias("v"))
    rows = sliding_windows(df, "position", "v", 4, block=7).collect()
    assert len(rows) == 46
    for r in rows:
        assert list(r.history) == [(r.position - k - 1) * 10 for k in range(4, 0, -1)]


def test_stop_round():
    losses = [1.0, 0.5, 0.4] + [0.41] * 50
    assert volume.stop_round(losses, patience=40) == (43, 3)
    assert volume.stop_round([3.0, 2.0, 1.0], patience=40) == (3, 3)


def test_forecast_beats_last_value(spark):
    root = table_root("sf0.01")
    fc = volume.call_volume_forecast(spark, root).where("part = 'test'")
    mse = fc.agg(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))).first()[0]
    base = volume.volume_last_value_mse(spark, root).first()["mse_calls"]
    assert mse < base
    stop = volume.forecast_early_stopping(spark, root).first()
    curve = volume.forecast_learning_curve(spark, root).orderBy("round").collect()
    assert [r["round"] for r in curve] == list(range(1, stop.rounds_run + 1))
    assert stop.best_round <= stop.rounds_run <= 100
    assert min(r.validation_loss for r in curve) == pytest.approx(stop.best_validation_loss)
    scaling = volume.volume_min_max_scaling(spark, root).where("split = 'train'")
    lo, hi = scaling.agg(F.min("calls"), F.max("calls")).first()
    val = volume.call_volume_forecast(spark, root).where("part = 'validation'")
    val_mse = val.agg(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))).first()[0] / float(hi - lo) ** 2
    assert val_mse == pytest.approx(stop.best_validation_loss, rel=1e-9)
    nxt = volume.next_hour_volume_forecast(spark, root).first()
    last = volume.hourly_call_volume(spark, root).agg(F.max("hour_start")).first()[0]
    assert (nxt.hour_start - last).total_seconds() == 3600


def test_forecast_keeps_its_scale_when_the_log_has_grown(spark):
    def series(hours):
        return spark.range(1, hours + 1).select(
            F.timestamp_seconds(F.col("id") * 3600).alias("hour_start"), F.col("id").alias("position"),
            F.col("id").alias("calls"))

    _, stats = volume.forecast_samples(series(100), window=5)
    assert (stats["lo"], stats["hi"]) == (1.0, 80.0)
    grown, _ = volume.forecast_samples(series(200), fitted=stats)
    rows = {r.position: r for r in grown.select(F.col("calls").alias("position"), "part", "label").collect()}
    assert rows[80].label == 1.0 and rows[80].part == "train"
    assert rows[81].part == "validation" and rows[200].part == "test"
