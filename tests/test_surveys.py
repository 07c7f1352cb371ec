"""Survey cleaning, encodings and stored-sentiment metrics against DuckDB SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from switchboard.operators.metrics import overall_metrics, per_class_precision_recall
from switchboard.plans import surveys
from tests.conftest import assert_same_rows, duck_query, table_root

CASES = [
    (surveys.survey_ingest_clean, surveys.SURVEY_INGEST_CLEAN_SQL),
    (surveys.survey_valid_answers, surveys.SURVEY_VALID_ANSWERS_SQL),
    (surveys.survey_sentiment_bands, surveys.SURVEY_SENTIMENT_BANDS_SQL),
    (surveys.survey_text_feature_parse, surveys.SURVEY_TEXT_FEATURE_PARSE_SQL),
    (surveys.survey_table_profile, surveys.SURVEY_TABLE_PROFILE_SQL),
    (surveys.sentiment_frequency_rank, surveys.SENTIMENT_FREQUENCY_RANK_SQL),
    (surveys.survey_category_index, surveys.SURVEY_CATEGORY_INDEX_SQL),
    (surveys.survey_one_hot, surveys.SURVEY_ONE_HOT_SQL),
    (surveys.stored_sentiment_confusion, surveys.STORED_SENTIMENT_CONFUSION_SQL),
    (surveys.stored_sentiment_class_metrics, surveys.STORED_SENTIMENT_CLASS_METRICS_SQL),
    (surveys.stored_sentiment_overall_metrics, surveys.STORED_SENTIMENT_OVERALL_METRICS_SQL),
    (surveys.survey_ordered_split, surveys.SURVEY_ORDERED_SPLIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, query, sql, scale):
    root = table_root(scale)
    assert_same_rows(query(spark, root).toPandas(), duck_query(sql, root))


def test_valid_answer_and_band_cases(spark):
    df = spark.createDataFrame(
        [("7",), ("07",), ("7.0",), ("11",), ("good",), (None,)], "short_answer string"
    )
    assert [r[0] for r in df.where(surveys.is_valid_answer()).collect()] == ["7"]
    rows = [("HOTLINE CSAT", s) for s in (1, 2, 3, 4)] + [("HOTLINE NPS", s) for s in (6, 7, 8, 9)]
    bands = spark.createDataFrame(rows, "survey_name string, score int").withColumn("sentiment", F.lit(None).cast("string"))
    got = [r[0] for r in bands.select(surveys.banded_sentiment()).collect()]
    assert got == ["NEGATIVE", "NATURAL", "NATURAL", "POSITIVE"] * 2


def test_metric_worked_case(spark):
    rows = [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(rows, "actual int, predicted int")
    overall = overall_metrics(df, "actual", "predicted").first()
    assert overall.accuracy == pytest.approx(0.7) and overall.micro_f1 == pytest.approx(0.7)
    cls = {r.label: r for r in per_class_precision_recall(df, "actual", "predicted", [1, 0]).collect()}
    assert cls[1].precision == pytest.approx(0.75) and cls[1].recall == pytest.approx(0.6)


def test_exact_resample_law(spark):
    root = table_root("sf0.1")
    draws = surveys.survey_exact_resample(spark, root)
    n_clean = surveys.survey_ingest_clean(spark, root).count()
    stats = draws.agg(F.count("*"), F.countDistinct("draw"), F.countDistinct("response_id")).first()
    assert stats[0] == stats[1] == n_clean
    expected = n_clean * (1 - 1 / math.e)
    assert abs(stats[2] - expected) <= 4 * math.sqrt(0.1 * n_clean)
    again = surveys.survey_exact_resample(spark, root)
    assert sorted(draws.collect()) == sorted(again.repartition(3).collect())
