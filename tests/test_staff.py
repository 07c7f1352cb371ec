"""Staff exports: exact comparison with DuckDB SQL and worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from switchboard.plans import staff
from tests.conftest import assert_same_rows, duck_query, table_root

ROOT = table_root("sf0.01")

CASES = [
    (staff.staff_roster_merge, staff.STAFF_ROSTER_MERGE_SQL),
    (staff.staff_monthly_activity, staff.STAFF_MONTHLY_ACTIVITY_SQL),
    (staff.staff_ingest_quarantine, staff.STAFF_INGEST_QUARANTINE_SQL),
    (staff.attrition_features, staff.ATTRITION_FEATURES_SQL),
    (staff.leaver_profile, staff.LEAVER_PROFILE_SQL),
    (staff.staff_summary_statistics, staff.STAFF_SUMMARY_STATISTICS_SQL),
    (staff.staff_tenure_zscores, staff.STAFF_TENURE_ZSCORES_SQL),
    (staff.attrition_category_index, staff.ATTRITION_CATEGORY_INDEX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, query, sql, scale):
    root = table_root(scale)
    actual = query(spark, root).toPandas()
    expected = duck_query(sql, root)
    assert_same_rows(actual, expected)


def _one_row(spark, **months):
    cols = {m: "-" for m in staff.MONTHS}
    cols.update(months)
    return spark.createDataFrame([cols])


@pytest.mark.parametrize(
    "months,avg",
    [
        ({"february": "10", "march": "20"}, 15.0),
        ({"january": "10", "february": "20"}, 15.0),
        ({"january": "10"}, 10.0),
        ({"february": "-5"}, -5.0),
        ({"february": "10", "march": ""}, None),
        ({}, None),
    ],
)
def test_monthly_average_cases(spark, months, avg):
    df = _one_row(spark, **months)
    got = df.select(*staff.monthly_columns(staff.parsed_months())).first()["monthly_avg"]
    assert got == avg


def test_older_report_options(spark):
    df = _one_row(spark, january="10", february="20")
    older = df.select(*staff.monthly_columns(staff.parsed_months(), staff.MONTHS[1:])).first()
    assert older["monthly_avg"] == 30.0
    dash = _one_row(spark, february="-5").select(
        *staff.monthly_columns(staff.parsed_months(replace_every_dash=True))
    ).first()
    assert dash["monthly_avg"] == 5.0


def test_roster_merge_current_wins(spark):
    cols = ["emp_no", *staff.STAFF_TEXT_COLUMNS]
    cur = spark.createDataFrame([(1, *["x"] * 21), (2, *["c"] * 21)], cols)
    past = spark.createDataFrame([(2, *["p"] * 21), (3, *["p"] * 21), (None, *["p"] * 21)],
                                 "emp_no bigint, " + ", ".join(f"{c} string" for c in staff.STAFF_TEXT_COLUMNS))
    got = sorted(((r.emp_no or 0, r.label, r.gender) for r in staff.roster_merge(cur, past).collect()))
    assert got == [(0, 0.0, "p"), (1, 1.0, "x"), (2, 1.0, "c"), (3, 0.0, "p")]


def test_random_split_is_repeatable_and_balanced(spark):
    root = table_root("sf0.1")
    a = staff.attrition_random_split(spark, root).orderBy("emp_no", "label", "split").collect()
    b = staff.attrition_random_split(spark.createDataFrame([], "x int").sparkSession, root).orderBy(
        "emp_no", "label", "split").collect()
    assert a == b
    n = len(a)
    share = sum(r.split == "train" for r in a) / n
    assert abs(share - 0.7) <= 3 * (0.21 / n) ** 0.5
    other = staff.attrition_random_split(spark, root, seed=2).orderBy("emp_no", "label", "split").collect()
    assert other != a


def test_tenure_uses_as_of(spark):
    feats = staff.attrition_features(spark, ROOT, as_of=dt.date(2030, 1, 1))
    row = feats.select((F.datediff(F.lit("2030-01-01").cast("date"), "doj") / 365.0 - F.col("tenure_years")).alias("d")).agg(F.max(F.abs("d"))).first()[0]
    assert row < 1e-12


def test_split_counts_add_up_to_the_split_rows(spark):
    root = table_root("sf0.01")
    split = staff.attrition_random_split(spark, root).toPandas()
    counts = {(r.split, r.label): r.rows for r in staff.attrition_split_class_counts(spark, root).collect()}
    assert counts == split.groupby(["split", "label"]).size().to_dict()
    assert sum(counts.values()) == staff.attrition_features(spark, root).count()
    share = sum(n for (part, _), n in counts.items() if part == "train") / len(split)
    assert abs(share - 0.7) < 4 * (0.21 / len(split)) ** 0.5
