"""Call propensity: how likely each customer is to call.

Customers with all fourteen attributes are split by subscriber id: the first
80% of labelled customers train, the other labelled ones test, and unlabelled
customers are only scored. Category vocabularies, min-max statistics and the
model are fitted on training customers only and saved together as one pipeline,
which batch scoring reloads without refitting.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators.ordering import numbered, seeded_order
from switchboard.operators.scaling import min_max_expr, min_max_stage, min_max_stats
from switchboard.session import latest_version, mark_complete, new_version, sized_for_fit
from switchboard.sources.tables import read_table

KEY = "subscriber_id"
CATEGORIES = ["gender", "resident_city", "last_connected_channel", "last_touch_point", "connectivity"]
NUMBERS = ["age", "last_call_duration", "outstanding_bill", "current_bill", "average_bill",
           "payments_done", "bill_cycle_date", "network_stay", "loan_balance"]
FEATURES = [*CATEGORIES, *NUMBERS]
TRAIN_FRACTION = 0.8


def complete_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers whose fourteen propensity attributes are all present."""
    subs = read_table(spark, root, "subscribers")
    keep = F.lit(True)
    for c in FEATURES:
        keep = keep & F.col(c).isNotNull()
    return subs.where(keep)


def with_split(rows: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Labelled rows by subscriber_id: first floor(f * n) 'train', the rest 'test'; unlabelled 'score'."""
    labelled = rows.where(F.col("called").isNotNull())
    positioned, n = numbered(labelled, [KEY])
    cut = math.floor(fraction * n)
    split_lab = positioned.withColumn(
        "split", F.when(F.col("position") <= cut, "train").otherwise("test")
    ).drop("position")
    unlabelled = rows.where(F.col("called").isNull()).withColumn("split", F.lit("score"))
    return split_lab.unionByName(unlabelled)


def propensity_pipeline(stats: dict[str, tuple[float, float]]) -> Pipeline:
    """Encoders, fitted min-max scaling and a logistic regression on the call label."""
    indexed = [f"{c}_index" for c in CATEGORIES]
    onehot = [f"{c}_onehot" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=False, handleInvalid="keep"),
        min_max_stage(stats),
        VectorAssembler(inputCols=[*onehot, *[f"{c}_scaled" for c in NUMBERS]], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])


def train_propensity(spark: SparkSession, root: str, refit: bool = False) -> str:
    """Fit (or reuse the newest saved) propensity pipeline; returns its folder."""
    if not refit:
        found = latest_version(spark, "call_propensity", root)
        if found:
            return found
    rows = with_split(complete_subscribers(spark, root))
    train = sized_for_fit(
        rows.where(F.col("split") == "train").withColumn("label", F.col("called").cast("double"))
    ).persist()
    try:
        stats = min_max_stats(train, NUMBERS)
        model = propensity_pipeline(stats).fit(train)
    finally:
        train.unpersist()
    path = new_version(spark, "call_propensity", root)
    model.write().save(f"{path}/model")
    mark_complete(spark, path)
    return path


def _probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("probability", vector_to_array("probability")[1])


def call_propensity_scores(spark: SparkSession, root: str, refit: bool = False) -> DataFrame:
    """Probability of calling for every complete customer, with its split."""
    model = PipelineModel.load(f"{train_propensity(spark, root, refit)}/model")
    rows = with_split(complete_subscribers(spark, root))
    return _probability(model, rows).select(KEY, "called", "split", "probability")


def propensity_test_error(spark: SparkSession, root: str) -> DataFrame:
    """Test mean squared error of the probability, and of the constant training positive rate."""
    scores = call_propensity_scores(spark, root)
    rate = scores.where("split = 'train'").agg(F.avg("called")).first()[0]
    test = scores.where("split = 'test'")
    return test.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col("probability") - F.col("called"), 2)).alias("mse"),
        F.avg(F.pow(F.lit(rate) - F.col("called"), 2)).alias("baseline_mse"),
    )


def propensity_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every complete customer scored by the saved model (loaded, not refitted)."""
    model = PipelineModel.load(f"{train_propensity(spark, root)}/model")
    scored = _probability(model, complete_subscribers(spark, root))
    return scored.select(KEY, "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction"))


def propensity_scaled_features(spark: SparkSession, root: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """The nine numbers of labelled customers, min-max scaled with training statistics."""
    rows = with_split(complete_subscribers(spark, root), fraction).where(F.col("split") != "score")
    stats = min_max_stats(rows.where(F.col("split") == "train"), NUMBERS)
    return rows.select(KEY, "split", *[F.expr(min_max_expr(c, *stats[c])).alias(c) for c in NUMBERS])


def propensity_training_shuffle(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """Training customers in a repeatable seeded random order (positions 1..n)."""
    train = with_split(complete_subscribers(spark, root).select(KEY, "called")).where(F.col("split") == "train")
    return seeded_order(train.select(KEY), KEY, seed).select(KEY, "position")


# Expected results as DuckDB SQL over views named like the tables.
_COMPLETE_SQL = "SELECT * FROM subscribers WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)

PROPENSITY_SCALED_FEATURES_SQL = f"""
WITH c AS ({_COMPLETE_SQL}),
l AS (SELECT *, row_number() OVER (ORDER BY subscriber_id) AS position, count(*) OVER () AS n
      FROM c WHERE called IS NOT NULL),
s AS (SELECT *, CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM l),
r AS (SELECT {", ".join(f"min({c})::DOUBLE AS lo_{c}, max({c})::DOUBLE AS hi_{c}" for c in NUMBERS)}
      FROM s WHERE split = 'train')
SELECT subscriber_id, split,
  {", ".join(f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}" for c in NUMBERS)}
FROM s, r
"""
