"""k-medoids on Gower distance without an all-pairs distance table.

Assignment compares every row with the k medoids held as literals (k is small),
so it is a projection with no join. The medoid update needs, for every member,
the sum of its distances to all members of its cluster. Gower distance is a
weighted sum over features, so that sum splits into per-feature sums:

* a category contributes (cluster size - members with the same value);
* a number v contributes (v * (2c - n) + S - 2P) / range, where n and S are the
  cluster's size and sum, and c and P are the count and sum of member values <= v.

The running counts and sums come from a window over each cluster's distinct
values, split into literal value ranges so that a large cluster is spread over
many tasks. The cost is O(n log n) per round instead of O(n^2).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.operators.gower import GowerModel, distances_to

TIE_TOLERANCE = 1e-9
BROADCAST_COSTS = 200_000
COUNTS, VALUES = "decimal(12,0)", "decimal(24,9)"  # up to 10^12 members, values with nine decimals
MIN_BUCKETS = 8
ROWS_PER_BUCKET = 1_000_000


def seed_medoids(df: DataFrame, key: str, model: GowerModel, k: int, seed: int) -> list[dict]:
    """k distinct starting points, ordered by ascending id.

    Rows equal in every feature form one point, represented by their smallest
    id; points are ranked by a hash of the seed and their feature values.
    """
    feats = model.features
    points = df.groupBy(*feats).agg(F.min(key).alias(key))
    order = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in feats])
    chosen = points.orderBy(order, F.col(key)).limit(k).collect()
    if len(chosen) < k:
        raise ValueError(f"only {len(chosen)} distinct points, fewer than k = {k}")
    return sorted((r.asDict() for r in chosen), key=lambda r: r[key])


def assign(df: DataFrame, key: str, model: GowerModel, medoids: list[dict]) -> DataFrame:
    """Add ``cluster`` (list position of the nearest medoid; lowest wins a tie),
    ``medoid_id`` and ``distance``."""
    ds = distances_to(model, medoids)
    best = F.array_min(F.array(*[
        F.struct(d.alias("d"), F.lit(j).alias("c")) for j, d in enumerate(ds)
    ]))
    ids = F.array(*[F.lit(m[key]) for m in medoids])
    return (
        df.withColumn("__best", best)
        .withColumn("cluster", F.col("__best.c"))
        .withColumn("medoid_id", F.element_at(ids, F.col("__best.c") + 1))
        .withColumn("distance", F.col("__best.d"))
        .drop("__best")
    )


def value_bounds(df: DataFrame, model: GowerModel, buckets: int | None = None) -> dict[str, list[float]]:
    """Approximate quantiles of each numeric feature, used as literal bucket edges.

    By default there is one value range per million rows (at least 8), so each
    window task sees a bounded slice of a cluster's values.
    """
    if not model.numeric:
        return {}
    if buckets is None:
        buckets = max(MIN_BUCKETS, math.ceil(df.count() / ROWS_PER_BUCKET))
    probs = [i / buckets for i in range(1, buckets)]
    qs = df.approxQuantile([c for c in model.numeric], probs, 1.0 / (4 * buckets))
    return {c: sorted({q + 0.0 for q in qs[i] if math.isfinite(q)}) for i, c in enumerate(model.numeric)}


def _with_ranges(counted: DataFrame, bounds: dict[str, list[float]]) -> DataFrame:
    """Add ``b``, the number of the value range that ``v`` lies in, found by binary search among its feature's bounds."""
    result = counted.withColumn("b", F.lit(0))
    for feature, edges in bounds.items():
        if edges:
            search = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="v", outputCol="__range")
            found = F.when(F.col("feature") == feature, F.col("__range").cast("int")).otherwise(F.col("b"))
            result = search.transform(result).withColumn("b", found).drop("__range")
    return result


def _numeric_costs(assigned: DataFrame, model: GowerModel, bounds: dict[str, list[float]]) -> DataFrame:
    """(cluster, feature, v, cost) for every numeric feature in one pass.

    cost is the sum over the cluster's members of |v - y| divided by the
    feature's range. Values are counted per (cluster, feature, value); running
    counts and sums come from a window per (cluster, feature, value range),
    shifted by the totals of the ranges before it. Sums are decimals, so they do
    not depend on the order in which tasks add them up.
    """
    values = assigned.select(
        "cluster",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in model.numeric
        ])).alias("p"),
    ).select("cluster", "p.feature", "p.v")
    counted = values.groupBy("cluster", "feature", "v").agg(F.count(F.lit(1)).cast(COUNTS).alias("cnt"))
    counted = _with_ranges(counted, bounds).withColumn("exact", F.col("v").cast(VALUES))
    counted = counted.withColumn("times", F.col("cnt") * F.col("exact"))
    per_bucket = counted.groupBy("cluster", "feature", "b").agg(F.sum("cnt").alias("bc"), F.sum("times").alias("bs"))
    group = Window.partitionBy("cluster", "feature")
    before = group.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "cluster", "feature", "b",
        F.coalesce(F.sum("bc").over(before), F.lit(0)).alias("oc"),
        F.coalesce(F.sum("bs").over(before), F.lit(0)).alias("os"),
        F.sum("bc").over(group).alias("n"),
        F.sum("bs").over(group).alias("total"),
    )
    upto = Window.partitionBy("cluster", "feature", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    running = counted.select(
        "cluster", "feature", "b", "v", "exact",
        F.sum("cnt").over(upto).alias("rc"), F.sum("times").over(upto).alias("rs"),
    ).join(offsets, ["cluster", "feature", "b"])
    beyond = (2 * (F.col("oc") + F.col("rc")) - F.col("n")).cast(COUNTS)
    summed = F.col("exact") * beyond + F.col("total") - 2 * (F.col("os") + F.col("rs"))
    ranges = F.create_map(*[x for c in model.numeric for x in (F.lit(c), F.lit(float(model.ranges.get(c, 0.0))))])
    width = F.element_at(ranges, F.col("feature"))
    return running.select("cluster", "feature", "v",
                          F.when(width > 0, summed.cast("double") / width).otherwise(F.lit(0.0)).alias("cost"))


def _category_costs(assigned: DataFrame, model: GowerModel) -> DataFrame:
    """(cluster, feature, v, cost): the members of the cluster whose value of the feature is not v."""
    values = assigned.select("cluster", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("v")) for c in model.categorical
    ])).alias("p")).select("cluster", "p.*")
    same = values.groupBy("cluster", "feature", "v").agg(F.count(F.lit(1)).alias("same"))
    members = F.sum("same").over(Window.partitionBy("cluster", "feature"))
    return same.select("cluster", "feature", "v", (members - F.col("same")).cast("double").alias("cost"))


def few_valued(df: DataFrame, model: GowerModel, k: int) -> list[str]:
    """Features whose costs, one per value in each of ``k`` clusters, are few enough to be sent to every task."""
    counts = df.agg(*[F.approx_count_distinct(c).alias(c) for c in model.features]).first()
    return [c for c in model.features if counts[c] * k <= BROADCAST_COSTS]


def member_costs(assigned: DataFrame, key: str, model: GowerModel, bounds: dict[str, list[float]], few: list[str]) -> DataFrame:
    """(key, cluster, cost): each member's summed Gower distance to its cluster's members.

    Each feature looks its value up in a table of costs per cluster and value. Those of the features ``few`` are sent to
    every task, so that a common value such as a gender is never a shuffle key. Of other features most rows have values
    of their own, and Spark splits what is left of skew.
    """
    parts = []
    if model.numeric:
        parts.append(_numeric_costs(assigned, model, bounds).withColumn("v", F.col("v").cast("string")))
    if model.categorical:
        parts.append(_category_costs(assigned, model))
    costs = reduce(DataFrame.unionByName, parts)
    value = {c: F.col(c).cast("double").cast("string") if c in model.numeric else F.col(c) for c in model.features}
    weights = F.create_map(*[x for c in model.features for x in (F.lit(c), F.lit(model.weight(c)))])
    summed = []
    for features in (few, [c for c in model.features if c not in few]):
        if features:
            pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), value[c].alias("v")) for c in features]))
            own = costs.where(F.col("feature").isin(features))
            rows = assigned.select(key, "cluster", pairs.alias("f")).select(key, "cluster", "f.*")
            summed.append(rows.join(F.broadcast(own) if features is few else own, ["cluster", "feature", "v"]))
    share = F.col("cost") * F.element_at(weights, F.col("feature")) / F.lit(model.total_weight)
    return reduce(DataFrame.unionByName, summed).groupBy(key, "cluster").agg(F.sum(share).alias("cost"))


def update_medoids(df: DataFrame, key: str, model: GowerModel, medoids: list[dict],
                   bounds: dict[str, list[float]], few: list[str] | None = None) -> list[dict]:
    """One round: assign, then move each medoid to its most central member.

    Returns, per cluster in list order: cluster, old_medoid, new_medoid, members,
    cost and the new medoid's feature values. Costs within ``TIE_TOLERANCE`` of
    the cluster minimum are tied, and the smallest id among them wins. Of medoids
    that are equal in every feature the first takes all members; the others keep
    their place with no members.
    """
    assigned = assign(df, key, model, medoids).select(key, "cluster", *model.features).persist()
    few = few_valued(assigned, model, len(medoids)) if few is None else few
    costs = member_costs(assigned, key, model, bounds, few).persist()
    try:
        lowest = costs.groupBy("cluster").agg(F.min("cost").alias("low"), F.count(F.lit(1)).alias("members"))
        rows = (
            costs.join(F.broadcast(lowest), "cluster")
            .where(F.col("cost") <= F.col("low") + F.lit(TIE_TOLERANCE))
            .groupBy("cluster", "members")
            .agg(F.min(F.struct(key, "cost")).alias("best"))
            .select("cluster", "members", "best.*").join(assigned.drop("cluster"), key).collect()
        )
    finally:
        costs.unpersist()
        assigned.unpersist()
    by_cluster = {r["cluster"]: r for r in rows}
    out = []
    for j, m in enumerate(medoids):
        found = by_cluster.get(j)
        best = found.asDict() if found else {**m, "cost": 0.0}
        out.append({"cluster": j, "old_medoid": m[key], "new_medoid": best[key], "members": found["members"] if found else 0,
                    "cost": best["cost"], "point": {c: best[c] for c in [key, *model.features]}})
    return out


def kmedoids(df: DataFrame, key: str, model: GowerModel, k: int, seed: int,
             max_rounds: int = 100) -> tuple[DataFrame, list[dict], int]:
    """Alternate assignment and medoid update until stable or ``max_rounds``, then assign once more.

    Returns the assignment (``key, cluster, medoid_id, distance`` with clusters
    numbered by ascending medoid id), the medoid rows and the rounds run.
    The input is persisted for the loop; each round reads it with new literal
    medoids, so lineage does not grow.
    """
    data = df.select(key, *model.features).persist()
    try:
        medoids = seed_medoids(data, key, model, k, seed)
        bounds, few = value_bounds(data, model), few_valued(data, model, k)
        rounds = 0
        for rounds in range(1, max_rounds + 1):
            step = update_medoids(data, key, model, medoids, bounds, few)
            new = [s["point"] for s in step]
            if [m[key] for m in new] == [m[key] for m in medoids]:
                break
            medoids = new
        medoids = sorted(medoids, key=lambda m: m[key])
        assigned = assign(df.select(key, *model.features), key, model, medoids)
        return assigned.select(key, "cluster", "medoid_id", "distance"), medoids, rounds
    finally:
        data.unpersist()
