"""Attrition models: quality on held-out rows, model laws and exact DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from switchboard.operators.metrics import binary_auc
from switchboard.plans import attrition
from tests.conftest import assert_same_rows, duck_query, table_root

ROOT = table_root("sf0.1")

CASES = [
    (attrition.attrition_silhouette_by_label, attrition.ATTRITION_SILHOUETTE_BY_LABEL_SQL),
    (attrition.attrition_slot_indexing, attrition.ATTRITION_SLOT_INDEXING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, query, sql, scale):
    root = table_root(scale)
    assert_same_rows(query(spark, root).toPandas(), duck_query(sql, root))


def _test_accuracy(scored):
    test = scored.where("split = 'test'")
    row = test.agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
        F.avg("label").alias("share1"),
    ).first()
    return row.acc, max(row.share1, 1 - row.share1)


def test_forest_beats_majority(spark):
    scored = attrition.attrition_random_forest(spark, ROOT, refit=True)
    acc, majority = _test_accuracy(scored)
    assert acc >= majority + 0.05
    pdf = scored.toPandas()
    assert ((pdf.probability >= 0) & (pdf.probability <= 1)).all()
    overall, per_label = attrition.attrition_metrics(scored)
    assert overall.first().accuracy == pytest.approx(acc)


def test_boosted_trees_beat_majority(spark):
    acc, majority = _test_accuracy(attrition.attrition_boosted_trees(spark, ROOT, rounds=20, refit=True))
    assert acc >= majority + 0.05


def test_svm_margin_law(spark):
    scored = attrition.attrition_linear_svm(spark, ROOT, refit=True)
    acc, majority = _test_accuracy(scored)
    assert acc >= majority - 1e-12
    coef = {r.feature: r.coefficient for r in attrition.attrition_svm_coefficients(spark, ROOT).collect()}
    rows = attrition.model_rows(spark, ROOT)
    model, _ = attrition._svm(spark, ROOT, refit=False)
    vecs = model.transform(rows).select("emp_no", "features").toPandas()
    margins = scored.toPandas()
    for (_, v), m in zip(vecs.head(50).iterrows(), margins.head(50).itertuples()):
        x = v.features.toArray()
        expected = coef["intercept"] + sum(w * xi for w, xi in zip(list(coef.values())[:-1], x))
        assert m.margin == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_reload_scores_equal(spark):
    pdf = attrition.attrition_model_reload(spark, table_root("sf0.01")).toPandas()
    assert len(pdf) > 0
    assert (pdf.probability_fitted == pdf.probability_reloaded).all()


def test_kmeans_laws_and_agreement(spark):
    km = attrition.attrition_kmeans(spark, ROOT).toPandas()
    assert set(km.cluster) <= {0, 1}
    agree = attrition.attrition_cluster_label_agreement(spark, ROOT).toPandas()
    assert agree["rows"].sum() == (km.split == "test").sum()
    centres = attrition.attrition_kmeans_centres(spark, ROOT).toPandas()
    ten = centres[centres.feature == "tenure_years"].sort_values("cluster").centre.to_list()
    assert ten[0] <= ten[1]
    assert -1 <= attrition.attrition_kmeans_test_silhouette(spark, ROOT) <= 1


def test_risk_ranking_quality(spark):
    ranked = attrition.attrition_risk_ranking(spark, ROOT)
    auc = binary_auc(ranked.withColumn("leaver", (F.col("label") == 0.0).cast("int")), "leaver", "risk")
    assert auc >= 0.70
    pdf = ranked.where("label = 1.0").toPandas().sort_values("risk_rank")
    assert pdf.risk_rank.to_list() == list(range(1, len(pdf) + 1))
    assert pdf.risk.is_monotonic_decreasing


def test_compared_scores_match_brute_force(spark):
    leavers, current = [0.9, 0.5, 0.5, 0.1], [0.5, 0.2, 0.1, 0.05, 0.7]
    scored = [(0.0, s) for s in leavers] + [(1.0, s) for s in current]
    rows = [(name, label, sign * score, 0.0 if score > limit else 1.0)
            for name, sign, limit in (("b", 1, 0.4), ("a", 1, 9), ("c", -1, 0.4)) for label, score in scored]
    table = attrition.compare_scores(spark.createDataFrame(rows, "model string, label double, leaver_score double, prediction double"))
    auc = sum((a > b) + (a == b) / 2 for a in leavers for b in current) / len(leavers) / len(current)
    found = [tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in table.orderBy("model_rank").collect()]
    assert found == [("a", 9, round(5 / 9, 9), 0.0, 0.0, round(auc, 9), 1), ("b", 9, round(6 / 9, 9), 0.6, 0.75, round(auc, 9), 2),
                     ("c", 9, round(6 / 9, 9), 0.6, 0.75, round(1 - auc, 9), 3)]
