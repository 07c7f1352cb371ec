"""Operator laws: exact positions, splits and draws that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from switchboard.operators.ordering import (
    exact_resample,
    numbered,
    ordered_split,
    rebalance_to_middle,
    seeded_order,
    seeded_split,
    with_positions,
)
from switchboard.operators.profiling import standardise
from switchboard.session import sized_for_fit


def test_positions_are_exact_with_ties_and_groups(spark):
    df = spark.range(0, 2000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") % 37).alias("k"), F.col("id").alias("id")
    )
    out = with_positions(df.repartition(7), ["k", "id"], group=["g"]).toPandas()
    for _, part in out.groupby("g"):
        part = part.sort_values(["k", "id"])
        assert part.position.to_list() == list(range(1, len(part) + 1))


def test_ordered_split_counts(spark):
    df = spark.range(11).withColumnRenamed("id", "k")
    out = ordered_split(df, ["k"], 0.8).toPandas().sort_values("k")
    assert out.split.to_list() == ["train"] * 8 + ["test"] * 3


def test_seeded_operators_ignore_partitioning(spark):
    df = spark.range(500).select(F.col("id").alias("k"), (F.col("id") * 3 % 11).alias("v"))
    a = seeded_split(df, 0.7, 5).orderBy("k").collect()
    b = seeded_split(df.repartition(13), 0.7, 5).orderBy("k").collect()
    assert a == b
    p1 = seeded_order(df, "k", 9).orderBy("k").collect()
    p2 = seeded_order(df.repartition(3), "k", 9).orderBy("k").collect()
    assert p1 == p2 and sorted(r.position for r in p1) == list(range(1, 501))
    d1 = exact_resample(df, "k", 300, 123).orderBy("draw").collect()
    d2 = exact_resample(df.repartition(5), "k", 300, 123).orderBy("draw").collect()
    assert d1 == d2 and [r.draw for r in d1] == list(range(1, 301))


def test_rebalance_sizes(spark):
    rows = [(i, "a") for i in range(60)] + [(100 + i, "b") for i in range(30)] + [(200 + i, "c") for i in range(10)]
    df = spark.createDataFrame(rows, "k long, label string")
    out = rebalance_to_middle(df, "label", "k", 123).toPandas()
    assert out.groupby("label").size().to_dict() == {"a": 30, "b": 30, "c": 30}
    assert sorted(out[out.label == "b"].k) == list(range(100, 130))


def test_standardise_cases(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    pop, _ = standardise(df, ["x"], ddof=0)
    assert sorted(r.z_x for r in pop.collect()) == [-1.0, 1.0]
    samp, _ = standardise(df, ["x"], ddof=1)
    assert [round(r.z_x, 4) for r in samp.orderBy("x").collect()] == [-0.7071, 0.7071]


def test_one_per_key_keeps_newest(spark):
    from switchboard.operators.ordering import one_per_key

    rows = [(1, 10, "a"), (1, 30, "c"), (1, 20, "b"), (2, 5, "x")] + [(3, 1, "hot")] * 500
    df = spark.createDataFrame(rows, "k long, t long, v string").repartition(7)
    got = sorted(tuple(r) for r in one_per_key(df, ["k"], newest="t").collect())
    assert got == [(1, 30, "c"), (2, 5, "x"), (3, 1, "hot")]


def test_positions_spread_rows_that_tie_in_the_first_column(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(4000).select(F.lit(0.5).alias("risk"), (F.col("id") * 7919 % 4000).alias("id"))
        out, n = numbered(rows, [F.col("risk").desc(), "id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert n == 4000 and out.where("position != id + 1").isEmpty()
    assert len(out.inputFiles()) > 4


def test_large_training_sets_are_dealt_evenly(spark):
    uneven = spark.range(0, 100_000, 1, 2).union(spark.range(0, 3_000, 1, 10))
    sizes = [r["count"] for r in sized_for_fit(uneven, even=True).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) % spark.sparkContext.defaultParallelism == 0
    assert sum(sizes) == 103_000 and max(sizes) - min(sizes) <= 100
