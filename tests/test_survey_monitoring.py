"""Drift and drivers of the survey models, against DuckDB SQL and the models' own predictions."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from switchboard.plans import survey_models, survey_monitoring
from switchboard.plans.surveys import NUMERIC_80
from tests.conftest import assert_same_rows, duck_query, table_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_matches_duckdb_sql(spark, scale):
    root = table_root(scale)
    found = survey_monitoring.survey_model_drift(spark, root).toPandas()
    assert_same_rows(found, duck_query(survey_monitoring.SURVEY_MODEL_DRIFT_SQL, root))


def test_drift_of_worked_groups(spark):
    rows = [("f", "a", "train")] * 3 + [("f", None, "train")] + [("f", "a", "test"), ("f", "b", "test")] + [("g", "x", "train"), ("g", "x", "test")]
    found = {r.feature: r for r in survey_monitoring.group_drift(spark.createDataFrame(rows, "feature string, value string, split string")).collect()}
    expected = sum((q - p) * math.log(q / p) for p, q in [(0.75, 0.5), (0.25, 0.0001), (0.0001, 0.5)])
    assert found["f"].drift == pytest.approx(expected) and (found["f"].null_share_train, found["f"].null_share_test) == (0.25, 0)
    assert (found["g"].drift, found["g"].drift_rank) == (0, 2)


def test_contributions_and_intercept_give_the_prediction(spark):
    root = table_root("sf0.01")
    model = PipelineModel.load(f"{survey_models.train_score_model(spark, root)}/model")
    rows = survey_models.model_rows(spark, root, NUMERIC_80, "score").withColumn("score_d", F.col("score").cast("double"))
    scored = model.transform(rows)
    total = sum(survey_monitoring.score_contributions(model).values(), F.lit(model.stages[-2].intercept))
    assert scored.agg(F.max(F.abs(total - F.col("prediction")))).first()[0] < 1e-9


def test_drivers_follow_the_test_error(spark):
    root = table_root("sf0.01")
    drivers = survey_monitoring.survey_score_drivers(spark, root).toPandas()
    assert len(drivers) == 99 and sorted(drivers.driver_rank) == list(range(1, 100))
    assert drivers.base_mse.nunique() == 1
    assert drivers.base_mse[0] == pytest.approx(survey_models.survey_score_error(spark, root).first().mse_score)
    assert drivers.importance.max() > 0
    again = survey_monitoring.survey_score_drivers(spark, root).toPandas()
    assert_same_rows(again, drivers, digits=9)
