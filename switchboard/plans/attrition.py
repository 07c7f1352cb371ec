"""Attrition models: which employees resemble those who left.

Every model is an MLlib ``Pipeline`` fitted on the training rows of the seeded
split only: the category vocabularies (gender, contract type) are fitted
together with the learner, so test rows never shape the encoding, and an unseen
value gets its own spare index. Fitted pipelines are saved to a new version
folder under the shared folder and reused unless a refit is requested.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.columns import seeded_unit
from switchboard.operators.encoding import frequency_index
from switchboard.operators.metrics import binary_auc, overall_metrics, per_class_precision_recall
from switchboard.operators.ordering import with_positions
from switchboard.plans.staff import (
    ATTRITION_CATEGORY_INDEX_SQL,
    ATTRITION_FEATURES_SQL,
    CATEGORY_FEATURES,
    DEFAULT_AS_OF,
    NUMERIC_FEATURES,
    SPLIT_COLUMNS,
    attrition_features,
    split_features,
)
from switchboard.session import latest_version, mark_complete, new_version, sized_for_fit, stored

INDEXED = ["gender_index", "contract_type_index"]
SLOTS = [*NUMERIC_FEATURES, *CATEGORY_FEATURES]
LABELS = [1.0, 0.0]


def model_rows(spark: SparkSession, root: str, fraction: float = 0.7, seed: int = 1,
               as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Attrition features with known gender and contract type, with the seeded split."""
    feats = attrition_features(spark, root, as_of)
    known = feats.where(F.col("gender").isNotNull() & F.col("contract_type").isNotNull())
    return split_features(known, fraction, seed)


def _bins(train: DataFrame) -> int:
    """Split candidates per feature for the tree learners: at least 64, and one per category and for unseen values."""
    row = train.agg(*[F.count_distinct(c) for c in CATEGORY_FEATURES]).first()
    return max(64, *(n + 1 for n in row))


def _encoders() -> list:
    return [
        StringIndexer(inputCols=CATEGORY_FEATURES, outputCols=INDEXED,
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, *INDEXED], outputCol="features"),
    ]


def forest_pipeline(bins: int, trees: int = 100, seed: int = 1) -> Pipeline:
    """Category vocabularies, feature vector and a random forest (categories as categories)."""
    return Pipeline(stages=[*_encoders(), RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=trees, seed=seed, maxBins=bins)])


def boosted_pipeline(bins: int, rounds: int = 200, depth: int = 5, seed: int = 1) -> Pipeline:
    return Pipeline(stages=[*_encoders(), GBTClassifier(
        labelCol="label", featuresCol="features", maxIter=rounds, maxDepth=depth, seed=seed, maxBins=bins)])


def svm_pipeline(iterations: int = 50, penalty: float = 0.5) -> Pipeline:
    return Pipeline(stages=[*_encoders(), LinearSVC(
        labelCol="label", featuresCol="features", maxIter=iterations, regParam=penalty)])


def _fit_or_load(spark: SparkSession, root: str, kind: str, pipeline: Callable[[DataFrame], Pipeline],
                 train: DataFrame, refit: bool) -> PipelineModel:
    """The newest saved model of this kind, or a new one fitted by ``pipeline(train)`` and saved."""
    if not refit:
        found = latest_version(spark, kind, root)
        if found:
            return PipelineModel.load(f"{found}/model")
    train = sized_for_fit(train, even=True).persist()
    try:
        model = pipeline(train).fit(train)
    finally:
        train.unpersist()
    path = new_version(spark, kind, root)
    model.write().save(f"{path}/model")
    mark_complete(spark, path)
    return model


def _scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.select(
        "emp_no", "label", "split",
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def attrition_random_forest(spark: SparkSession, root: str, refit: bool = False) -> DataFrame:
    """Random forest (100 trees) scores for every row, with its split."""
    rows = model_rows(spark, root)
    model = _fit_or_load(spark, root, "attrition_forest", lambda train: forest_pipeline(_bins(train)),
                         rows.where("split = 'train'"), refit)
    return _scored(model, rows)


def attrition_boosted_trees(spark: SparkSession, root: str, rounds: int = 200, refit: bool = False) -> DataFrame:
    """Boosted trees (depth 5, 200 rounds) on an 80/20 split."""
    rows = stored(model_rows(spark, root, fraction=0.8))
    model = _fit_or_load(spark, root, f"attrition_boosted_{rounds}",
                         lambda train: boosted_pipeline(_bins(train), rounds),
                         rows.where("split = 'train'"), refit)
    return _scored(model, rows)


def _svm(spark: SparkSession, root: str, refit: bool) -> tuple[PipelineModel, DataFrame]:
    rows = model_rows(spark, root)
    model = _fit_or_load(spark, root, "attrition_svm", lambda _: svm_pipeline(), rows.where("split = 'train'"), refit)
    return model, rows


def attrition_linear_svm(spark: SparkSession, root: str, refit: bool = False) -> DataFrame:
    """Linear SVM margins and predictions (1.0 when the margin is positive)."""
    model, rows = _svm(spark, root, refit)
    out = model.transform(rows)
    margin = vector_to_array("rawPrediction")[1]
    return out.select(
        "emp_no", "label", "split", margin.alias("margin"),
        F.when(margin > 0, 1.0).otherwise(0.0).alias("prediction"),
    )


def attrition_svm_coefficients(spark: SparkSession, root: str, refit: bool = False) -> DataFrame:
    """The fitted SVM's weight per feature (in the units it receives) and its intercept."""
    model, _ = _svm(spark, root, refit)
    svm = model.stages[-1]
    names = [*NUMERIC_FEATURES, *CATEGORY_FEATURES]
    rows = [(n, float(w)) for n, w in zip(names, svm.coefficients.toArray())]
    rows.append(("intercept", float(svm.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def attrition_metrics(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(overall accuracy and error rate, per-label precision and recall) on test rows."""
    test = scored.where(F.col("split") == "test")
    return (
        overall_metrics(test, "label", "prediction").select("rows", "accuracy", "error_rate"),
        per_class_precision_recall(test, "label", "prediction", LABELS),
    )


def attrition_model_reload(spark: SparkSession, root: str, refit: bool = False) -> DataFrame:
    """Score every test row with the forest in use and with the copy read back from its folder.

    A saved forest is reused unless ``refit`` asks for a new one, which is saved as the newest version.
    """
    rows = model_rows(spark, root)
    fitted = _fit_or_load(spark, root, "attrition_forest", lambda train: forest_pipeline(_bins(train)),
                          rows.where("split = 'train'"), refit)
    reloaded = PipelineModel.load(f"{latest_version(spark, 'attrition_forest', root)}/model")
    test = rows.where("split = 'test'")
    before = fitted.transform(test).select(
        *test.columns, vector_to_array("probability")[1].alias("probability_fitted")
    )
    return reloaded.transform(before).select(
        "emp_no", "label", "probability_fitted",
        vector_to_array("probability")[1].alias("probability_reloaded"),
    )


def attrition_scores(spark: SparkSession, root: str, learner: str = "forest", refit: bool = False) -> DataFrame:
    """Scores from the chosen attrition learner: forest, boosted, svm or kmeans."""
    if learner == "forest":
        return attrition_random_forest(spark, root, refit)
    if learner == "boosted":
        return attrition_boosted_trees(spark, root, refit=refit)
    if learner == "svm":
        return attrition_linear_svm(spark, root, refit)
    if learner == "kmeans":
        return attrition_kmeans(spark, root)
    raise ValueError(f"unknown learner {learner!r}")


# ---------------------------------------------------------------- comparison

COMPARED = ("boosted_trees", "linear_svm", "random_forest")


def compared_models(spark: SparkSession, root: str, refit: bool = False) -> tuple[dict[str, PipelineModel], DataFrame]:
    """The three learners, all fitted on the training rows of the 70/30 split, and the rows with their split."""
    rows = model_rows(spark, root)
    train = rows.where("split = 'train'")
    kinds = {"boosted_trees": ("attrition_boosted_same_split", lambda rows: boosted_pipeline(_bins(rows))),
             "linear_svm": ("attrition_svm", lambda _: svm_pipeline()),
             "random_forest": ("attrition_forest", lambda rows: forest_pipeline(_bins(rows)))}
    return {name: _fit_or_load(spark, root, *kinds[name], train, refit) for name in COMPARED}, rows


def comparison_scores(models: dict[str, PipelineModel], test: DataFrame) -> DataFrame:
    """Every model's leaver score and prediction for every test row: the higher the score, the likelier a leaver."""
    scored = None
    for name, model in models.items():
        out = model.transform(test).select(
            F.lit(name).alias("model"), "emp_no", "label", vector_to_array("rawPrediction")[0].alias("leaver_score"),
            F.col("prediction").cast("double").alias("prediction"))
        scored = out if scored is None else scored.unionByName(out)
    return scored


def compare_scores(scores: DataFrame) -> DataFrame:
    """Accuracy, precision and recall for leavers, and exact AUC per model, ranked by AUC (ties by name)."""
    spark, rows = scores.sparkSession, []
    for (name,) in sorted(scores.select("model").distinct().collect()):
        own = scores.where(F.col("model") == name)
        overall = overall_metrics(own, "label", "prediction").first()
        leavers = per_class_precision_recall(own, "label", "prediction", [0.0]).first()
        auc = binary_auc(own.withColumn("left", (F.col("label") == 0.0).cast("double")), "left", "leaver_score")
        rows.append((name, overall["rows"], overall["accuracy"], leavers["precision"], leavers["recall"], auc))
    rows.sort(key=lambda row: (-row[5], row[0]))
    return spark.createDataFrame(
        [(*row, rank) for rank, row in enumerate(rows, 1)],
        "model string, test_rows bigint, accuracy double, leaver_precision double, leaver_recall double, auc double, model_rank int")


def attrition_model_comparison(spark: SparkSession, root: str, refit: bool = False) -> DataFrame:
    """The three learners measured on the same held-out staff; the best one is saved for ``best_attrition_model``."""
    models, rows = compared_models(spark, root, refit)
    result = compare_scores(stored(comparison_scores(models, rows.where("split = 'test'"))))
    path = new_version(spark, "attrition_best", root)
    models[result.where("model_rank = 1").first()["model"]].write().save(f"{path}/model")
    mark_complete(spark, path)
    return result


def best_attrition_model(spark: SparkSession, root: str) -> PipelineModel:
    """The learner that the newest comparison ranked first."""
    found = latest_version(spark, "attrition_best", root)
    if found is None:
        raise ValueError("no comparison of attrition models has been made on these tables")
    return PipelineModel.load(f"{found}/model")


# ---------------------------------------------------------------- clustering


def attrition_kmeans_model(spark: SparkSession, root: str, seed: int = 1):
    """k-means (k = 2) on the unscaled numbers plus frequency indexes; only the centres come from training rows alone.

    The indexes are those of ``attrition_category_index``: every value's rank among all rows, ties by value.
    """
    rows = model_rows(spark, root)
    indexer, assembler = _encoders()
    indexes = indexer.fit(attrition_features(spark, root))
    pipe = Pipeline(stages=[indexes, assembler, KMeans(k=2, seed=seed, maxIter=20, featuresCol="features",
                                                 predictionCol="raw_cluster")])
    train = sized_for_fit(rows.where("split = 'train'")).persist()
    model = pipe.fit(train)
    train.unpersist()
    centres = [np.array(c) for c in model.stages[-1].clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: (centres[i][0], i))
    return model, rows, centres, order


def attrition_kmeans(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """Cluster (0 has the smaller tenure centre) and squared distance to its centre per row."""
    model, rows, centres, order = attrition_kmeans_model(spark, root, seed)
    out = model.transform(rows)
    relabel = F.element_at(F.array(*[F.lit(order.index(i)) for i in range(len(centres))]), F.col("raw_cluster") + 1)
    arr = vector_to_array("features")
    dist = None
    for i, c in enumerate(centres):
        d = sum(((arr[j] - F.lit(float(c[j]))) ** 2 for j in range(len(c))), F.lit(0.0))
        dist = F.when(F.col("raw_cluster") == i, d) if dist is None else dist.when(F.col("raw_cluster") == i, d)
    return out.select("emp_no", "label", "split", relabel.cast("int").alias("cluster"), dist.alias("distance"))


def attrition_kmeans_centres(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """The two centres, one row per cluster and feature slot."""
    _, _, centres, order = attrition_kmeans_model(spark, root, seed)
    names = [*NUMERIC_FEATURES, *CATEGORY_FEATURES]
    rows = [(new, n, float(centres[old][j])) for new, old in enumerate(order) for j, n in enumerate(names)]
    return spark.createDataFrame(rows, "cluster int, feature string, centre double")


def attrition_kmeans_test_silhouette(spark: SparkSession, root: str, seed: int = 1) -> float:
    """Squared-Euclidean silhouette of the test rows under the k-means clusters."""
    model, rows, _, _ = attrition_kmeans_model(spark, root, seed)
    test = model.transform(rows.where("split = 'test'"))
    return ClusteringEvaluator(featuresCol="features", predictionCol="raw_cluster",
                               distanceMeasure="squaredEuclidean").evaluate(test)


def cluster_label_agreement(assigned: DataFrame) -> DataFrame:
    """Per cluster: rows, majority label (a tie goes to 1.0) and rows matching it."""
    counts = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1.0).alias("ones"),
    )
    majority = F.when(F.col("ones") * 2 >= F.col("rows"), 1.0).otherwise(0.0)
    return counts.select(
        "cluster", "rows", majority.alias("majority_label"),
        F.when(F.col("ones") * 2 >= F.col("rows"), F.col("ones")).otherwise(F.col("rows") - F.col("ones"))
        .alias("matches"),
    )


def attrition_cluster_label_agreement(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """The two k-means clusters scored as predictions of the staff label, on test rows."""
    return cluster_label_agreement(attrition_kmeans(spark, root, seed).where("split = 'test'"))


# ---------------------------------------------------------------- silhouette by label


def silhouette(df: DataFrame, columns: list[str], group: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of points grouped by ``group``; exact, without pairs.

    For a point x the summed squared distance to a group h is
    n_h |x|^2 - 2 x . S_h + Q_h, with n_h, S_h and Q_h the group's size, vector
    sum and summed squared norms, so one aggregation per group is enough.
    """
    sq = sum((F.col(c) * F.col(c) for c in columns), F.lit(0.0))
    stats = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(f"s_{i}") for i, c in enumerate(columns)],
        F.sum(sq).alias("q"),
    ).collect()
    points = df.count()
    spark = df.sparkSession
    if len(stats) < 2:
        return spark.createDataFrame([(points, None)], "points bigint, silhouette double")

    def summed(st) -> F.Column:
        dot = sum((F.col(c) * F.lit(float(st[f"s_{i}"])) for i, c in enumerate(columns)), F.lit(0.0))
        return F.lit(float(st["n"])) * sq - 2 * dot + F.lit(float(st["q"]))

    a = b = None
    for st in stats:
        own = F.col(group) == F.lit(st[group])
        own_mean = F.when(F.lit(st["n"]) > 1, summed(st) / F.lit(float(st["n"] - 1)))
        a = F.when(own, own_mean) if a is None else a.when(own, own_mean)
        other = F.when(~own, summed(st) / F.lit(float(st["n"])))
        b = other if b is None else F.least(b, other)
    per_point = df.select(a.alias("a"), b.alias("b"), F.col(group))
    sizes = F.create_map(*[x for st in stats for x in (F.lit(st[group]), F.lit(st["n"]))])
    s = (
        F.when(F.element_at(sizes, F.col(group)) <= 1, 0.0)
        .when(F.greatest("a", "b") == 0, 0.0)
        .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
    )
    return per_point.agg(F.count(F.lit(1)).alias("points"), F.avg(s).alias("silhouette"))


def attrition_silhouette_by_label(spark: SparkSession, root: str) -> DataFrame:
    """How well the current/leaver label separates staff in the seven-number feature space."""
    return silhouette(attrition_features(spark, root), NUMERIC_FEATURES, "label")


# ---------------------------------------------------------------- slot indexing


def attrition_slot_indexing(spark: SparkSession, root: str, max_categories: int = 20) -> DataFrame:
    """Categorical slots (at most 20 distinct values) and the index of each of their values.

    The value 0.0 always gets index 0; the other values follow in ascending order.
    """
    feats = attrition_features(spark, root)
    vocab = frequency_index(feats, CATEGORY_FEATURES)
    rows = feats.where(F.col("gender").isNotNull() & F.col("contract_type").isNotNull())
    for c in CATEGORY_FEATURES:
        v = vocab.where(F.col("column_name") == c).select(
            F.col("value").alias(c), F.col("category_index").cast("double").alias(f"{c}__idx"))
        rows = rows.join(v, c).drop(c).withColumnRenamed(f"{c}__idx", c)
    long = rows.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("slot"), F.col(s).cast("double").alias("value")) for s in SLOTS
    ])).alias("p")).select("p.*").distinct()
    from pyspark.sql import Window

    # Count values per slot with an aggregate, so only slots with few values reach the window.
    small = long.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= max_categories)
    order = Window.partitionBy("slot").orderBy(F.col("value") != 0.0, F.col("value"))
    return long.join(F.broadcast(small), "slot").select(
        "slot", "value", (F.row_number().over(order) - 1).cast("int").alias("category_index")
    )


# ---------------------------------------------------------------- risk ranking


def attrition_risk_ranking(spark: SparkSession, root: str, folds: int = 5, seed: int = 1) -> DataFrame:
    """Leaver risk for every row from a forest that did not train on it, ranked among current staff.

    Rows are dealt into ``folds`` folds by a hash of their values; each fold is
    scored by a forest fitted on the other folds.
    """
    feats = model_rows(spark, root).drop("split")
    dealt = sized_for_fit(
        feats.withColumn("fold", F.floor(seeded_unit(seed + 1000, *SPLIT_COLUMNS) * folds).cast("int"))
    ).persist()
    bins = _bins(dealt)
    scored = None
    for k in range(folds):
        model = forest_pipeline(bins, seed=seed).fit(dealt.where(F.col("fold") != k))
        part = model.transform(dealt.where(F.col("fold") == k)).select(
            "emp_no", "label", "tenure_years", "aht", "attendance",
            vector_to_array("probability")[0].alias("risk"),
        )
        scored = part if scored is None else scored.unionByName(part)
    dealt.unpersist()
    current = scored.where(F.col("label") == 1.0)
    ranked = with_positions(current, [F.col("risk").desc(), F.col("emp_no"), "tenure_years", "aht", "attendance"],
                            name="risk_rank")
    leavers = scored.where(F.col("label") != 1.0).withColumn("risk_rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(leavers).select("emp_no", "label", "risk", "risk_rank")


# Expected results as DuckDB SQL over views named like the tables.
_DIST_SQL = " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in NUMERIC_FEATURES)

ATTRITION_SILHOUETTE_BY_LABEL_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS rid, * FROM ({ATTRITION_FEATURES_SQL})),
g AS (SELECT label, count(*) AS n FROM f GROUP BY label),
d AS (
  SELECT a.rid, a.label,
         sum(CASE WHEN b.label = a.label AND b.rid <> a.rid THEN {_DIST_SQL} END) AS own_sum,
         sum(CASE WHEN b.label <> a.label THEN {_DIST_SQL} END) AS other_sum
  FROM f a JOIN f b ON TRUE GROUP BY a.rid, a.label
),
s AS (
  SELECT d.*, g.n AS own_n, (SELECT sum(n) FROM g) - g.n AS other_n FROM d JOIN g USING (label)
),
p AS (
  SELECT CASE WHEN own_n = 1 THEN 0.0 ELSE coalesce(own_sum, 0) / (own_n - 1) END AS a,
         other_sum / other_n AS b, own_n FROM s
)
SELECT count(*) AS points,
  CASE WHEN (SELECT count(*) FROM g) < 2 THEN NULL ELSE
  avg(CASE WHEN own_n = 1 THEN 0.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
FROM p
"""

ATTRITION_SLOT_INDEXING_SQL = f"""
WITH f AS ({ATTRITION_FEATURES_SQL}), ci AS ({ATTRITION_CATEGORY_INDEX_SQL}),
r AS (
  SELECT f.*, g.category_index::DOUBLE AS gender_i, c.category_index::DOUBLE AS contract_i FROM f
  JOIN ci g ON g.column_name = 'gender' AND g.value = f.gender
  JOIN ci c ON c.column_name = 'contract_type' AND c.value = f.contract_type
),
v AS (
  SELECT DISTINCT slot, value FROM (
    {" UNION ALL ".join(f"SELECT '{s}' AS slot, {s}::DOUBLE AS value FROM r" for s in NUMERIC_FEATURES)}
    UNION ALL SELECT 'gender', gender_i FROM r UNION ALL SELECT 'contract_type', contract_i FROM r
  )
),
n AS (SELECT slot, count(*) AS n FROM v GROUP BY slot)
SELECT slot, value, (row_number() OVER (PARTITION BY slot ORDER BY value <> 0.0, value) - 1)::INTEGER AS category_index
FROM v JOIN n USING (slot) WHERE n <= 20
"""
