"""Contact features of surveyed customers, and the windowed sums that they come from."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from switchboard.plans import contacts
from tests.conftest import assert_same_rows, duck_query, table_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, scale):
    root = table_root(scale)
    expected = duck_query(contacts.SIX_MONTH_CONTACT_FEATURES_SQL, root)
    assert_same_rows(contacts.six_month_contact_features(spark, root).toPandas(), expected)


def test_window_ends_on_the_last_day_of_a_shorter_month(spark):
    survey = dt.datetime(2026, 8, 31, 12)
    edge = dt.datetime(2026, 2, 28, 12)
    tick = dt.timedelta(microseconds=1)
    responses = spark.createDataFrame([(1, 7, survey), (2, 8, survey)], "response_id long, subscriber_id long, survey_ts timestamp")
    calls = [(7, edge - tick, 1.0, 1.0), (7, edge, 2.0, None), (7, survey - tick, None, 4.5), (7, survey, 8.0, 8.0), (9, edge, 1.0, 1.0)]
    schema = "subscriber_id long, call_start timestamp, duration_queue double, duration_tot double"
    features = contacts.contact_features(responses, spark.createDataFrame(calls, schema))
    assert sorted(tuple(r)[0:2] + tuple(r)[3:] for r in features.collect()) == [(1, 7, 2, 2.0, 4.5), (2, 8, 0, 0.0, 0.0)]
    later = spark.createDataFrame([*calls, (7, survey + tick, 5.0, 5.0)], schema)
    assert contacts.contact_features(responses, later).exceptAll(features).count() == 0
