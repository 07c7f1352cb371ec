"""Hourly series: zero-filled counts, positions, supervised sliding windows.

A dense hourly series needs no sort to be numbered: an hour's position is its
distance in hours from the first hour. Sliding windows are built per block of
positions, each block carrying a copy of the last T rows of the block before it,
so the window function runs in parallel over blocks instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.functions.columns import MICROS_PER_HOUR, hour_start
from switchboard.session import stored

DEFAULT_BLOCK = 8192


def hour_bounds(df: DataFrame, ts: str) -> tuple[int, int] | None:
    """First and last hour (as UTC micros) of timestamp column ``ts``; None if empty."""
    row = df.select(F.unix_micros(hour_start(ts)).alias("h")).agg(F.min("h"), F.max("h")).first()
    if row[0] is None:
        return None
    return int(row[0]), int(row[1])


def hours_between(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Every hour from ``first`` to ``last`` (UTC micros), with ``position`` 1, 2, ..."""
    n = (last - first) // MICROS_PER_HOUR + 1
    return spark.range(0, n).select(
        F.timestamp_micros(F.lit(first) + F.col("id") * F.lit(MICROS_PER_HOUR)).alias("hour_start"),
        (F.col("id") + 1).alias("position"),
    )


def hourly_counts(df: DataFrame, ts: str, keys: list[str] | None = None) -> DataFrame:
    """Rows per hour of ``ts`` (and per ``keys``), as ``hour_start, *keys, calls``."""
    keys = keys or []
    return df.groupBy(hour_start(ts).alias("hour_start"), *keys).agg(F.count(F.lit(1)).alias("calls"))


def zero_filled_series(df: DataFrame, ts: str) -> DataFrame:
    """Hourly row counts from the first to the last hour of ``ts``, empty hours as 0.

    Returns ``hour_start, position, calls``; the hour grid comes from
    ``spark.range`` and is joined with the per-hour counts, which are stored so
    that ``df`` is read once however often the series is used.
    """
    spark = df.sparkSession
    counts = stored(hourly_counts(df, ts))
    bounds = hour_bounds(counts, "hour_start")
    if bounds is None:
        return spark.createDataFrame([], "hour_start timestamp, position bigint, calls bigint")
    grid = hours_between(spark, *bounds)
    return grid.join(counts, "hour_start", "left").select(
        "hour_start", "position", F.coalesce(F.col("calls"), F.lit(0)).cast("bigint").alias("calls")
    )


def sliding_windows(df: DataFrame, position: str, value: str | Column, window: int,
                    block: int = DEFAULT_BLOCK, keep: list[str] | None = None) -> DataFrame:
    """For each row with at least ``window`` earlier positions: the previous ``window`` values.

    Positions must be dense (1, 2, ..., n). Returns ``*keep, position, target,
    history`` where history is oldest first and always ``window`` long.
    """
    keep = keep or []
    block = max(block, window)
    val = F.col(value) if isinstance(value, str) else value
    base = df.select(*keep, F.col(position).alias("__pos"), val.alias("__val"))
    blk = F.floor((F.col("__pos") - 1) / block)
    own = base.withColumn("__block", blk).withColumn("__own", F.lit(True))
    carry = (
        base.where(F.pmod(F.col("__pos") - 1, F.lit(block)) >= block - window)
        .withColumn("__block", blk + 1)
        .withColumn("__own", F.lit(False))
    )
    w = Window.partitionBy("__block").orderBy("__pos").rowsBetween(-window, -1)
    framed = own.unionByName(carry).withColumn(
        "history", F.flatten(F.collect_list(F.array("__val")).over(w))
    )
    return framed.where(F.col("__own") & (F.col("__pos") > window)).select(
        *keep, F.col("__pos").alias(position), F.col("__val").alias("target"), "history"
    )
