"""Looks into the fitted survey models: which inputs drive them, and whether recent responses still resemble the old ones."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.functions.columns import seeded_unit
from switchboard.operators.ordering import numbered, with_positions
from switchboard.plans.survey_models import KEY, model_rows, train_score_model
from switchboard.plans.surveys import NUMERIC_80, ONE_HOT_COLUMNS, SURVEY_INGEST_CLEAN_SQL, SURVEY_ORDERED_SPLIT_SQL, ordered_by_time, survey_ingest_clean
from switchboard.sources.tables import SURVEY_CATEGORIES, SURVEY_FLAGS

MONITORED_TEXTS = ["survey_name", *SURVEY_CATEGORIES, *SURVEY_FLAGS]
GROUPS = 10
LEAST_SHARE = 0.0001


def long_form(rows: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per row and column: ``keep``, the column's name as ``feature``, and its ``value``."""
    pair = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns])).alias("pair")
    return rows.select(*keep, pair).select(*keep, "pair.*")


# ---------------------------------------------------------------- drift


def training_edges(numbers: DataFrame) -> DataFrame:
    """Per feature: the smallest training values that at least 1/10, 2/10, ... 9/10 of its non-null ones do not exceed."""
    known = numbers.where("split = 'train' AND value IS NOT NULL").select("feature", "value", KEY)
    counts = known.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
    ranks = F.explode(F.transform(F.sequence(F.lit(1), F.lit(GROUPS - 1)), lambda i: F.ceil(i * F.col("n") / GROUPS)))
    wanted = counts.select("feature", ranks.alias("position")).distinct()
    placed = with_positions(known, ["value", KEY], ["feature"])
    return placed.join(F.broadcast(wanted), ["feature", "position"]).groupBy("feature").agg(F.collect_set("value").alias("edges"))


def group_drift(groups: DataFrame) -> DataFrame:
    """Drift per feature from ``feature, value, split``: the population stability index over groups of equal ``value``."""
    counts = groups.groupBy("feature", "value").agg(F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test"))
    totals = counts.groupBy("feature").agg(F.sum("train").alias("all_train"), F.sum("test").alias("all_test"))
    shares = counts.join(F.broadcast(totals), "feature").select(
        "feature", "value", *[F.coalesce(F.try_divide(part, f"all_{part}"), F.lit(0.0)).alias(part) for part in ("train", "test")])
    p, q = (F.greatest(F.col(part), F.lit(LEAST_SHARE)) for part in ("train", "test"))

    def nulls(part: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(part))), F.lit(0.0)).alias(f"null_share_{part}")

    drift = shares.groupBy("feature").agg(nulls("train"), nulls("test"), F.sum((q - p) * F.log(q / p)).alias("drift"))
    # One row per feature, so the ranking of all of them is small.
    order = Window.orderBy(F.round("drift", 9).desc(), "feature")
    return drift.withColumn("drift_rank", F.row_number().over(order).cast("int"))


def survey_model_drift(spark: SparkSession, root: str, fraction: float = 0.8) -> DataFrame:
    """How far each input of the survey models has moved between the training responses and the later ones.

    Numbers fall into ten groups of about equal size in training, texts into one per value; null is a group of its own.
    The same distribution gives 0; above 0.25 a refit is commonly advised.
    """
    clean = survey_ingest_clean(spark, root).select("survey_ts", KEY, *NUMERIC_80, *MONITORED_TEXTS)
    rows = ordered_by_time(clean, fraction)
    numbers = long_form(rows, NUMERIC_80, ["split", KEY])
    group = F.when(F.col("value").isNotNull(), F.size(F.filter("edges", lambda edge: edge < F.col("value"))).cast("string"))
    dealt = numbers.join(F.broadcast(training_edges(numbers)), "feature", "left").select("split", "feature", group.alias("value"))
    return group_drift(dealt.unionByName(long_form(rows, MONITORED_TEXTS, ["split"])))


# ---------------------------------------------------------------- drivers


def score_contributions(model: PipelineModel) -> dict[str, Column]:
    """What each input column adds to the score regression's prediction, over rows that its encoders and scaler have seen."""
    encoder, regression = model.stages[1], model.stages[-2]
    weights, at, parts = regression.coefficients.toArray().tolist(), 0, {}
    for column, size in zip(ONE_HOT_COLUMNS, encoder.categorySizes):
        # The last index stands for null and unseen values and has no dummy.
        table = F.array(*map(F.lit, [*weights[at:at + size - 1], 0.0]))
        parts[column] = F.get(table, F.col(f"{column}__idx").cast("int"))
        at += size - 1
    for column, weight in zip(NUMERIC_80, weights[at:]):
        number = F.col(f"{column}_scaled") * F.lit(weight)
        parts[column] = parts[column] + number if column in parts else number
    return parts


def survey_score_drivers(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """How much worse the survey score is predicted on held-out responses when one input's values change places.

    The rows stand in a seeded random order, and each takes the input's value from the row before it. The model is linear,
    so the new prediction differs by what the two values contribute; all inputs need one join and no further scoring.
    """
    model = PipelineModel.load(f"{train_score_model(spark, root)}/model")
    test = model_rows(spark, root, NUMERIC_80, "score").where("split = 'test'").drop("position")
    scored = model.transform(test.withColumn("score_d", F.col("score").cast("double")))
    parts = score_contributions(model)
    columns = [KEY, "score", "prediction", "predicted", F.array(*parts.values()).alias("parts"), seeded_unit(seed, KEY).alias("place")]
    rows, n = numbered(scored.select(*columns), ["place", KEY])
    donors = rows.select((F.col("position") % F.lit(max(n, 1)) + 1).alias("position"), F.col("parts").alias("donor"))
    moved = F.explode(F.arrays_zip(F.array(*map(F.lit, parts)).alias("feature"), F.zip_with("parts", "donor", lambda own, new: new - own).alias("change")))
    long = rows.join(donors, "position").select("score", "predicted", "prediction", moved.alias("moved")).select(
        "score", F.col("predicted").alias("before"), F.col("moved.feature").alias("feature"),
        (F.col("prediction") + F.col("moved.change")).alias("prediction"))
    error = F.pow(F.col("predicted") - F.col("score"), 2)
    base = rows.agg(F.avg(error)).first()[0]
    # The pipeline's last stage turns predictions into score units.
    worse = error - F.pow(F.col("before") - F.col("score"), 2)
    drivers = model.stages[-1].transform(long).groupBy("feature").agg(F.avg(worse).alias("importance"))
    order = Window.orderBy(F.col("importance").desc(), "feature")
    return drivers.select("feature", F.lit(base).cast("double").alias("base_mse"), (F.lit(base) + F.col("importance")).alias("shuffled_mse"),
                          "importance", F.row_number().over(order).cast("int").alias("driver_rank"))


# The drift as DuckDB SQL over views named like the tables.
SURVEY_MODEL_DRIFT_SQL = f"""
WITH c AS ({SURVEY_INGEST_CLEAN_SQL}), s AS ({SURVEY_ORDERED_SPLIT_SQL}),
r AS (SELECT c.*, s.split FROM c JOIN s USING (response_id)),
num AS (
  SELECT * FROM (SELECT split, {", ".join(f"{c}::DOUBLE AS {c}" for c in NUMERIC_80)} FROM r)
  UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(NUMERIC_80)}))
), txt AS (
  SELECT * FROM (SELECT split, {", ".join(MONITORED_TEXTS)} FROM r)
  UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(MONITORED_TEXTS)}))
), ranked AS (
  SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS place, count(*) OVER (PARTITION BY feature) AS n
  FROM num WHERE split = 'train' AND v IS NOT NULL
), edges AS (SELECT feature, i, v AS edge FROM ranked, range(1, 10) t(i) WHERE place = (i * n + 9) // 10),
g AS (
  SELECT feature, split, CASE WHEN v IS NOT NULL THEN
    (SELECT count(DISTINCT edge) FROM edges e WHERE e.feature = num.feature AND edge < v)::VARCHAR END AS grp FROM num
  UNION ALL SELECT feature, split, v FROM txt
), k AS (SELECT feature, grp, count_if(split = 'train') AS a, count_if(split = 'test') AS b FROM g GROUP BY ALL),
h AS (
  SELECT feature, grp, a / sum(a) OVER w AS p, b / sum(b) OVER w AS q FROM k WINDOW w AS (PARTITION BY feature)
), d AS (
  SELECT feature, coalesce(sum(p) FILTER (grp IS NULL), 0) AS null_share_train, coalesce(sum(q) FILTER (grp IS NULL), 0) AS null_share_test,
    sum((greatest(q, 0.0001) - greatest(p, 0.0001)) * ln(greatest(q, 0.0001) / greatest(p, 0.0001))) AS drift
  FROM h GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY round(drift, 9) DESC, feature)::INTEGER AS drift_rank FROM d
"""
