"""Ordered and seeded row operators: positions, ordered splits, seeded splits,
shuffles and exact resampling.

A window with an ORDER BY and no PARTITION BY runs in a single task, which does
not survive a large table. Positions therefore come from a range-partitioned
sort: Spark deals the rows into ranges of all order columns together, so rows
that tie in the first one still spread over tasks. The sorted rows are written
once with their place in their partition, and shifted by the row counts of the
partitions before theirs. Only those counts, one per partition, reach the driver.

Seeded draws hash the seed with the row's own values (``seeded_unit``), so they
do not depend on partitioning, row order or cluster size.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.columns import seeded_unit
from switchboard.session import stored

PLACE_BITS = 33  # monotonically_increasing_id keeps the place within a partition in its lower 33 bits


def numbered(df: DataFrame, order: list[Column | str], name: str = "position") -> tuple[DataFrame, int]:
    """``df`` with ``name`` = 1, 2, ... in ``order``, and its row count.

    ``order`` must make rows unique, so that the numbering is exact and repeatable.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ordered.withColumn("__place", F.monotonically_increasing_id()))
    part = F.shiftright("__place", PLACE_BITS).cast("int")
    sizes = dict(placed.groupBy(part.alias("part")).count().collect())
    starts = list(accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0))
    start = F.element_at(F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>"), part + 1)
    place = F.col("__place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return placed.withColumn(name, start + place + 1).drop("__place"), starts[-1]


def with_positions(df: DataFrame, order: list[Column | str], group: list[str] | None = None,
                   name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` within each ``group``; ``order`` must make rows unique in a group."""
    if not group:
        return numbered(df, order, name)[0]
    overall, _ = numbered(df, [*group, *order], name)
    firsts = overall.groupBy(*group).agg(F.min(name).alias("__first"))
    return overall.join(firsts, group).withColumn(name, F.col(name) - F.col("__first") + 1).drop("__first")


def one_per_key(df: DataFrame, key: list[str], newest: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``newest`` (any row when None).

    Written as ``row_number() = 1``, which Spark plans with a partial group
    limit before the shuffle, so every task keeps a single row per key and
    copies collapse before the exchange -- also for a key with very many rows.
    """
    order = F.col(newest).desc() if newest else F.col(key[0])
    w = Window.partitionBy(*key).orderBy(order)
    return df.withColumn("__one", F.row_number().over(w)).where(F.col("__one") == 1).drop("__one")


def first_rows(df: DataFrame, order: list[Column | str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n sort: each task keeps only n rows)."""
    return df.orderBy(*order).limit(n)


def group_counts(df: DataFrame, group: list[str] | None = None, name: str = "__total") -> DataFrame:
    """Attach the row count of each group (or of the whole frame) as ``name``."""
    group = group or []
    if not group:
        n = df.count()
        return df.withColumn(name, F.lit(n).cast("bigint"))
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, group)


def ordered_split(df: DataFrame, order: list[Column | str], fraction: float,
                  labels: tuple[str, str] = ("train", "test"), name: str = "split") -> DataFrame:
    """First floor(fraction * n) rows in ``order`` get ``labels[0]``, the rest ``labels[1]``.

    Adds ``position`` (1-based) as well as ``name``.
    """
    positioned, n = numbered(df, order)
    cut = math.floor(fraction * n)
    return positioned.withColumn(
        name, F.when(F.col("position") <= F.lit(cut), labels[0]).otherwise(labels[1])
    )


def seeded_split(df: DataFrame, fraction: float, seed: int, columns: list[str] | None = None,
                 name: str = "split") -> DataFrame:
    """``train`` with probability ``fraction``, else ``test``, from a hash of seed and row values.

    Identical rows share a split; the split does not change with partitioning.
    """
    cols = columns or df.columns
    u = seeded_unit(seed, *cols)
    return df.withColumn(name, F.when(u < F.lit(float(fraction)), "train").otherwise("test"))


def seeded_order(df: DataFrame, key: str, seed: int, name: str = "position") -> DataFrame:
    """Positions 1..n in a pseudo-random order that depends only on ``seed`` and ``key``."""
    u = seeded_unit(seed, key)
    return with_positions(df.withColumn("__u", u), ["__u", key]).drop("__u")


def exact_resample(df: DataFrame, key: str, n: int | None, seed: int) -> DataFrame:
    """Exactly ``n`` draws with replacement, each uniform over the rows of ``df``.

    Rows are numbered by ``key`` (unique); draw d picks position
    floor(u(seed, d) * N) + 1. Returns ``draw`` (1..n) plus the drawn row.
    """
    positioned, total = numbered(df, [key])
    if n is None:
        n = total
    if total == 0:
        return positioned.limit(0).withColumn("draw", F.lit(None).cast("bigint")).drop("position")
    spark = df.sparkSession
    draws = spark.range(1, n + 1).withColumnRenamed("id", "draw")
    draws = draws.withColumn(
        "position",
        (F.floor(seeded_unit(seed, "draw") * F.lit(total)) + 1).cast("bigint"),
    )
    return draws.join(positioned, "position").drop("position")


def class_ranks(df: DataFrame, label: str) -> list[tuple[str, int]]:
    """(class, rows) pairs ranked by rows descending, ties by class in code-point order."""
    rows = (
        df.where(F.col(label).isNotNull())
        .groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    return sorted(((r[label], r["rows"]) for r in rows), key=lambda t: (-t[1], t[0]))


def rebalance_to_middle(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """Resize every class to the middle-ranked class's size.

    The middle class (rank ceil(k/2) of k by frequency) is kept as is; every other
    class is replaced by exactly m uniform draws with replacement from its own rows.
    Class statistics are k-row state on the driver; the draws are generated,
    numbered and joined on (class, position) by Spark.
    """
    ranked = class_ranks(df, label)
    if not ranked:
        return df.select(F.lit(None).cast("bigint").alias("draw"), *df.columns).limit(0)
    k = len(ranked)
    middle, m = ranked[(k + 1) // 2 - 1]
    others = [(c, s) for c, s in ranked if c != middle]
    kept = df.where(F.col(label) == F.lit(middle)).select(F.lit(None).cast("bigint").alias("draw"), *df.columns)
    if not others:
        return kept
    positioned = with_positions(df.where(F.col(label).isin([c for c, _ in others])), [key], group=[label])
    spark = df.sparkSession
    names = F.array(*[F.lit(c) for c, _ in others])
    sizes = F.array(*[F.lit(int(s)) for _, s in others])
    idx = (F.col("id") / F.lit(m)).cast("int")
    draws = spark.range(0, m * len(others)).select(
        F.element_at(names, idx + 1).alias(label),
        ((F.col("id") % F.lit(m)) + 1).alias("draw"),
        F.element_at(sizes, idx + 1).alias("__size"),
    )
    draws = draws.withColumn(
        "position",
        (F.floor(seeded_unit(seed, label, "draw") * F.col("__size")) + 1).cast("bigint"),
    ).drop("__size")
    drawn = draws.join(positioned, [label, "position"]).select("draw", *df.columns)
    return kept.unionByName(drawn)
