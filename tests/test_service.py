"""Service measures: first-contact resolution and agent workload against DuckDB SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from switchboard.operators.quantiles import exact_quantile


@pytest.mark.parametrize("share", [0.0001, 0.5, 0.7, 0.9, 1.0])
def test_exact_quantile_matches_brute_force(spark, share):
    values = {"a": [0.0] * 50 + [0.5, 0.25, -3.5], "b": [float(i % 37) + i / 1000 for i in range(100)], "c": [7.0], "d": [None]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double").repartition(4)
    found = {r.k: r.q for r in exact_quantile(rows, ["k"], "v", share, "q").collect()}
    expected = {k: min(v for v in vs if sum(w <= v for w in vs) * 10000 >= round(share * 10000) * len(vs))
                for k, vs in values.items() if vs != [None]}
    assert found == expected
