"""Survey models: quality bars on held-out responses, rebalancing laws and saved-model scoring."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from switchboard.plans import survey_models
from tests.conftest import table_root

ROOT = table_root("sf0.1")


def test_score_prediction_beats_training_mean(spark):
    survey_models.survey_score_prediction(spark, ROOT, refit=True)
    err = survey_models.survey_score_error(spark, ROOT).first()
    assert err.mse_score < err.baseline_mse_score


def test_stored_classifier_beats_majority(spark):
    pred = survey_models.stored_sentiment_classifier(spark, ROOT, refit=True)
    train = pred.where("split = 'train'").groupBy("actual").count().orderBy(F.desc("count"), "actual").first()[0]
    test = pred.where("split = 'test'")
    row = test.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")),
                   F.avg((F.col("actual") == F.lit(train)).cast("double"))).first()
    assert row[0] >= row[1]
    sums = test.select((F.col("prob_negative") + F.col("prob_natural") + F.col("prob_positive")).alias("s"))
    assert sums.agg(F.max(F.abs(F.col("s") - 1))).first()[0] < 1e-9


def test_null_and_unseen_categories_are_zero_in_every_dummy(spark):
    stages, (hot,) = survey_models.category_encoders(["gender"])
    train = spark.createDataFrame([("M",), ("F",), ("M",), (None,)], "gender string")
    encoded = Pipeline(stages=stages).fit(train).transform(spark.createDataFrame([("M",), ("F",), (None,), ("X",)], "gender string"))
    assert {r.gender: r[hot].toArray().tolist() for r in encoded.collect()} == {"M": [1, 0], "F": [0, 1], None: [0, 0], "X": [0, 0]}


def test_only_needed_columns_are_numbered(spark):
    rows = survey_models.balanced_rows(spark, ROOT, ["sentiment"])
    assert set(rows.columns) == {"survey_ts", "response_id", "sentiment", "position", "split"}


def test_rebalance_laws(spark):
    train = survey_models.balanced_rows(spark, ROOT).where("split = 'train'")
    sizes = {r.sentiment: r["count"] for r in train.groupBy("sentiment").count().collect()}
    out = survey_models.sentiment_rebalance(spark, ROOT).toPandas()
    ranked = sorted(sizes.items(), key=lambda t: (-t[1], t[0]))
    middle, m = ranked[(len(ranked) + 1) // 2 - 1]
    assert out.groupby("sentiment").size().to_dict() == {c: m for c in sizes}
    members = {r.response_id: r.sentiment for r in train.select("response_id", "sentiment").collect()}
    assert all(members[r] == s for r, s in zip(out.response_id, out.sentiment))
    for c, s in sizes.items():
        if c == middle:
            continue
        distinct = out[out.sentiment == c].response_id.nunique()
        expected = s * (1 - (1 - 1 / s) ** m)
        assert abs(distinct - expected) <= 4 * math.sqrt(m)


def test_balanced_classifier_quality_and_batch_scoring(spark):
    scored = survey_models.balanced_sentiment_classifier(spark, ROOT, refit=True)
    recalls = survey_models.balanced_sentiment_report(spark, ROOT)["per_class"].toPandas()
    assert recalls.recall.mean() >= 0.40
    batch = survey_models.sentiment_batch_scoring(spark, ROOT)
    a = scored.select("response_id", F.col("prob_positive").alias("p1"))
    diff = batch.join(a, "response_id").where(F.abs(F.col("prob_positive") - F.col("p1")) > 1e-12)
    assert diff.count() == 0


def test_prior_cross_entropy(spark):
    row = survey_models.sentiment_prior_cross_entropy(spark, ROOT).first()
    assert row.test_rows > 0 and 0 < row.cross_entropy < 5
