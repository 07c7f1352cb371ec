"""Call propensity: exact scaling, split, quality and saved-model scoring."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from switchboard.operators.metrics import binary_auc
from switchboard.plans import propensity
from tests.conftest import assert_same_rows, duck_query, table_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scaled_features_match_duckdb_sql(spark, scale):
    root = table_root(scale)
    assert_same_rows(propensity.propensity_scaled_features(spark, root).toPandas(),
                     duck_query(propensity.PROPENSITY_SCALED_FEATURES_SQL, root))


def test_scores_quality_and_batch_scoring(spark):
    root = table_root("sf0.1")
    scores = propensity.call_propensity_scores(spark, root, refit=True)
    test = scores.where("split = 'test'")
    assert binary_auc(test, "called", "probability") >= 0.60
    err = propensity.propensity_test_error(spark, root).first()
    assert err.mse < err.baseline_mse
    batch = propensity.propensity_batch_scoring(spark, root)
    other = scores.select("subscriber_id", F.col("probability").alias("scored"))
    joined = batch.join(other, "subscriber_id").where(F.col("probability") != F.col("scored"))
    assert joined.count() == 0
    assert batch.count() == scores.count()


def test_training_shuffle_is_a_permutation(spark):
    root = table_root("sf0.01")
    a = propensity.propensity_training_shuffle(spark, root).toPandas().sort_values("position")
    assert a.position.to_list() == list(range(1, len(a) + 1))
    b = propensity.propensity_training_shuffle(spark, root, seed=2).toPandas()
    assert not a.sort_values("subscriber_id").position.equals(b.sort_values("subscriber_id").position)
