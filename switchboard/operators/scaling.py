"""Fitted scalers as saveable MLlib stages.

Statistics are computed with one aggregation on the training rows and written
into a ``SQLTransformer`` statement as literals, so the fitted scaler saves,
reloads and composes inside a ``PipelineModel`` like any MLlib stage, and its
arithmetic stays in generated code. Min-max scaling maps a constant column to 0
(MLlib's own scaler maps it to 0.5) and never clips unseen values.
"""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_max_stats(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each column."""
    row = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(columns)],
                 *[F.max(c).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    return {c: (float(row[f"lo{i}"] or 0.0), float(row[f"hi{i}"] or 0.0)) for i, c in enumerate(columns)}


def min_max_expr(c: str, lo: float, hi: float) -> str:
    """SQL text for (c - lo) / (hi - lo), or 0 for a constant column."""
    if hi == lo:
        return "CAST(0.0 AS DOUBLE)"
    return f"(CAST(`{c}` AS DOUBLE) - ({lo!r})) / ({hi - lo!r})"


def min_max_stage(stats: dict[str, tuple[float, float]], suffix: str = "_scaled") -> SQLTransformer:
    """Stage adding ``<c><suffix>`` = min-max scaled ``c`` for every fitted column."""
    cols = ", ".join(f"{min_max_expr(c, lo, hi)} AS `{c}{suffix}`" for c, (lo, hi) in stats.items())
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def zscore_stats(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    return {c: (float(row[f"m{i}"] or 0.0), float(row[f"s{i}"] or 0.0)) for i, c in enumerate(columns)}


def zscore_stage(stats: dict[str, tuple[float, float]], suffix: str = "_z") -> SQLTransformer:
    """Stage adding ``<c><suffix>`` = (c - mean) / sd, or 0 for a constant column."""
    parts = []
    for c, (m, s) in stats.items():
        expr = "CAST(0.0 AS DOUBLE)" if s == 0 else f"(CAST(`{c}` AS DOUBLE) - ({m!r})) / ({s!r})"
        parts.append(f"{expr} AS `{c}{suffix}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")
