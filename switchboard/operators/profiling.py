"""Table profiles and per-column statistics as small result tables.

Each function runs one aggregation over the input (partial aggregates on every
partition, one tiny final merge) and reshapes the single result row into one
row per column with an ``explode`` over literal structs; no per-column job and
no driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summary_statistics(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample standard deviation, min and max of each numeric column.

    Returns ``column_name, n, mean, stddev, min, max``; ``stddev`` is NULL for
    fewer than two values and every statistic is NULL for none.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").alias("n"),
                    F.col(f"mean{i}").alias("mean"),
                    F.col(f"sd{i}").alias("stddev"),
                    F.col(f"min{i}").alias("min"),
                    F.col(f"max{i}").alias("max"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return one.select(rows.alias("s")).select("s.*")


def column_ranges(df: DataFrame, columns: list[str]) -> DataFrame:
    """Non-missing count, min and max per numeric column; min and max are 0 when none.

    NaN counts as missing, as it does for the Gower distance that uses these ranges.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.coalesce(F.min(x), F.lit(0.0)).alias(f"lo{i}"),
            F.coalesce(F.max(x), F.lit(0.0)).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").alias("present"),
                    F.col(f"lo{i}").alias("min"),
                    F.col(f"hi{i}").alias("max"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return one.select(rows.alias("s")).select("s.*")


BLANK_PATTERN = r"^[ \t\r\n]*$"  # empty after trimming spaces, tabs and line breaks


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: SQL type name, table row count, NULL count and blank-text count.

    ``blanks`` counts non-NULL strings that are empty or only spaces, tabs and
    line breaks; it is NULL for non-string columns.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"nulls{i}"))
        if f.dataType.simpleString() == "string":
            aggs.append(F.count_if(c.rlike(BLANK_PATTERN)).alias(f"blanks{i}"))
    one = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col("rows").alias("rows"),
                    F.col(f"nulls{i}").alias("nulls"),
                    (
                        F.col(f"blanks{i}")
                        if f.dataType.simpleString() == "string"
                        else F.lit(None).cast("bigint")
                    ).alias("blanks"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return one.select(rows.alias("s")).select("s.*")


def column_moments(df: DataFrame, columns: list[str], ddof: int) -> dict[str, tuple[float, float]]:
    """Mean and standard deviation (divisor n - ddof) of each column, as model-sized state."""
    sd = F.stddev_pop if ddof == 0 else F.stddev_samp
    row = df.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
        *[sd(c).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def standardise(df: DataFrame, columns: list[str], ddof: int, prefix: str = "z_",
                zero_when_constant: bool = False) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """z = (x - mean) / sd for each column, with the statistics inlined as literals.

    ``ddof`` 0 uses the population deviation, 1 the sample deviation. With a zero
    or undefined deviation z is NULL, or 0 when ``zero_when_constant``.
    Returns the frame with ``prefix + column`` added and the fitted statistics.
    """
    stats = column_moments(df, columns, ddof)
    out = []
    for c in columns:
        mean, sd = stats[c]
        if sd is None or sd == 0 or mean is None:
            z = F.lit(0.0) if zero_when_constant and mean is not None else F.lit(None).cast("double")
        else:
            z = (F.col(c) - F.lit(mean)) / F.lit(sd)
        out.append(z.alias(prefix + c))
    return df.select("*", *out), stats
