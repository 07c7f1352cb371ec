"""Exact quantiles per group from counts of values, without bringing a group's rows into one task."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantile(df: DataFrame, keys: list[str], value: str, share: float, name: str, step: float = 1.0) -> DataFrame:
    """Per group: the smallest value that at least ``share`` of its values do not exceed. Nulls are left out.

    Values are counted, so equal ones collapse before the shuffle. The counts are first totalled in steps of ``step``,
    which tells the step that holds the quantile; only that step's values are then put in order. Groups without a value
    are left out, and keys must not be null.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    counts = counts.withColumn("__step", F.floor(F.col(value) / F.lit(step)))
    steps = counts.groupBy(*keys, "__step").agg(F.sum("__n").alias("__n"))
    up_to = Window.partitionBy(*keys).orderBy("__step").rowsBetween(Window.unboundedPreceding, 0)
    need = F.lit(Decimal(str(share))) * F.sum("__n").over(Window.partitionBy(*keys))
    steps = steps.select(*keys, "__step", (F.sum("__n").over(up_to) - F.col("__n")).alias("__before"), "__n", need.alias("__need"))
    held = steps.where("__before < __need AND __before + __n >= __need").drop("__n")
    within = Window.partitionBy(*keys, "__step").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.join(held, [*keys, "__step"]).withColumn("__sum", F.col("__before") + F.sum("__n").over(within))
    return reached.where("__sum >= __need").groupBy(*keys).agg(F.min(value).alias(name))
