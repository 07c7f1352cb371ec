"""Survey outcome models: predicted score, stored sentiment and rebalanced sentiment.

Each model starts from the clean survey table, keeps rows whose numeric inputs
are all present, splits them in time order (first 80% train) and fits one MLlib
pipeline on the training rows: category vocabularies and one-hot encoding, a
fitted scaler (min-max, or z-score on rebalanced rows) and the learner. The
sentiment label is never an input. Pipelines are saved so that batch scoring
reloads them without refitting.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators.metrics import confusion_counts, overall_metrics, per_class_precision_recall
from switchboard.operators.ordering import class_ranks, rebalance_to_middle
from switchboard.operators.scaling import min_max_stage, min_max_stats, zscore_stage, zscore_stats
from switchboard.plans.surveys import (
    NUMERIC_79,
    NUMERIC_80,
    ONE_HOT_COLUMNS,
    SENTIMENTS,
    ordered_by_time,
    state_text,
    survey_ingest_clean,
)
from switchboard.session import latest_version, mark_complete, new_version, sized_for_fit
from switchboard.sources.tables import SURVEY_STATES

KEY = "response_id"
REBALANCE_SEED = 123
BALANCED_CATEGORIES = [c for c in ONE_HOT_COLUMNS if c not in ("survey_name", "device_brand")]
VALIDATION_SHARE = 0.1
VALIDATION_BLOCKS = 4
CANDIDATE_PENALTIES = [0.0, 0.01, 0.1]
STORED_PENALTIES = [0.01, 0.1, 10.0]
EPS = 1e-15


def _text_name(c: str) -> str:
    return f"{c}_text" if c in SURVEY_STATES else c


def with_category_text(df: DataFrame) -> DataFrame:
    """Add the state codes as one-decimal text so they can be one-hot encoded."""
    return df.select("*", *[state_text(c).alias(f"{c}_text") for c in SURVEY_STATES])


def model_rows(spark: SparkSession, root: str, numeric: list[str], label: str | None,
               columns: list[str] | None = None) -> DataFrame:
    """Clean responses with every numeric input present (and ``label``), with the time-ordered split.

    ``columns`` are those to keep beside the split (default: all); numbering the rows writes no others.
    """
    clean = survey_ingest_clean(spark, root)
    keep = F.lit(True)
    for c in numeric:
        keep = keep & F.col(c).isNotNull()
    if label:
        keep = keep & F.col(label).isNotNull()
    rows = clean.where(keep)
    if columns is not None:
        return ordered_by_time(rows.select("survey_ts", KEY, *columns))
    return with_category_text(ordered_by_time(rows))


def category_encoders(categories: list[str]) -> tuple[list, list[str]]:
    """Indexing and one-hot stages, and the names of the vectors they make.

    Null and unseen values share the indexers' spare last index; the encoder drops it, so they are 0 in every dummy.
    """
    text = [_text_name(c) for c in categories]
    idx = [f"{c}__idx" for c in categories]
    hot = [f"{c}__hot" for c in categories]
    return [
        StringIndexer(inputCols=text, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=hot, dropLast=True, handleInvalid="error"),
    ], hot


def _save(spark: SparkSession, root: str, kind: str, model: PipelineModel) -> str:
    path = new_version(spark, kind, root)
    model.write().save(f"{path}/model")
    mark_complete(spark, path)
    return path


# ---------------------------------------------------------------- score regression


def train_score_model(spark: SparkSession, root: str, refit: bool = False) -> str:
    """Fit (or reuse) the score regression: 80 numbers and 23 one-hot columns, min-max scaled."""
    if not refit:
        found = latest_version(spark, "survey_score_units", root)
        if found:
            return found
    rows = model_rows(spark, root, NUMERIC_80, "score")
    train = sized_for_fit(rows.where("split = 'train'").withColumn("score_d", F.col("score").cast("double"))).persist()
    try:
        stats = min_max_stats(train, [*NUMERIC_80, "score_d"])
        encoders, hot = category_encoders(ONE_HOT_COLUMNS)
        pipe = Pipeline(stages=[
            *encoders,
            min_max_stage(stats),
            VectorAssembler(inputCols=[*hot, *[f"{c}_scaled" for c in NUMERIC_80]], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="score_d_scaled", maxIter=100,
                             regParam=0.01, elasticNetParam=0.0),
        ])
        lo, hi = stats["score_d"]
        in_score_units = SQLTransformer(
            statement=f"SELECT *, LEAST(GREATEST(prediction * {hi - lo!r}D + {lo!r}D, {lo!r}D), {hi!r}D) AS predicted FROM __THIS__")
        model = PipelineModel([*pipe.fit(train).stages, in_score_units])
    finally:
        train.unpersist()
    return _save(spark, root, "survey_score_units", model)


def survey_score_prediction(spark: SparkSession, root: str, refit: bool = False) -> DataFrame:
    """Predicted against actual score per response, in score units, clipped to the training range."""
    model = PipelineModel.load(f"{train_score_model(spark, root, refit)}/model")
    rows = model_rows(spark, root, NUMERIC_80, "score").withColumn("score_d", F.col("score").cast("double"))
    return model.transform(rows).select(KEY, "split", "survey_name", F.col("score").alias("actual"), "predicted")


def survey_score_error(spark: SparkSession, root: str) -> DataFrame:
    """Test mean squared error in score units and in scaled units, and that of the training mean."""
    pred = survey_score_prediction(spark, root)
    mean, width = pred.where("split = 'train'").agg(F.avg("actual"), F.max("actual") - F.min("actual")).first()
    test = pred.where("split = 'test'")
    return test.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col("predicted") - F.col("actual"), 2)).alias("mse_score"),
        (F.avg(F.pow(F.col("predicted") - F.col("actual"), 2)) / F.nullif(F.lit(float(width) ** 2), F.lit(0.0))).alias("mse_scaled"),
        F.avg(F.pow(F.lit(mean) - F.col("actual"), 2)).alias("baseline_mse_score"),
    )


# ---------------------------------------------------------------- sentiment classifiers


def _class_probabilities(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with the predicted class and prob_negative / prob_natural / prob_positive from a fitted pipeline.

    The pipeline's label indexer is left out, so rows may have labels that training never saw, or none.
    """
    scored = PipelineModel([*model.stages[:-2], model.stages[-1]]).transform(rows)
    labels = list(model.stages[-2].labelsArray[0]) if hasattr(model.stages[-2], "labelsArray") else []
    probs = vector_to_array("probability")
    cols = {}
    for name in SENTIMENTS:
        cols[name] = probs[labels.index(name)] if name in labels else F.lit(0.0)
    names = F.array(*[F.lit(x) for x in labels])
    predicted = F.element_at(names, F.col("prediction").cast("int") + 1)
    return scored.select(
        "*", predicted.alias("predicted"),
        cols["NEGATIVE"].alias("prob_negative"), cols["NATURAL"].alias("prob_natural"),
        cols["POSITIVE"].alias("prob_positive"),
    )


def _classifier_pipeline(categories: list[str], numeric: list[str], scaler, label: str,
                         penalty: float) -> Pipeline:
    encoders, hot = category_encoders(categories)
    suffix = "_scaled" if scaler.getStatement().find("_scaled`") >= 0 else "_z"
    return Pipeline(stages=[
        *encoders,
        scaler,
        VectorAssembler(inputCols=[*hot, *[f"{c}{suffix}" for c in numeric]], outputCol="features"),
        StringIndexer(inputCol=label, outputCol="label_index", stringOrderType="frequencyDesc"),
        LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial",
                           maxIter=100, regParam=penalty),
    ])


def _fit_stored(train: DataFrame, penalties: list[float]) -> list[PipelineModel]:
    stats = min_max_stats(train, NUMERIC_79)
    return [
        _classifier_pipeline(ONE_HOT_COLUMNS, NUMERIC_79, min_max_stage(stats), "stored_sentiment", p).fit(train)
        for p in penalties
    ]


def train_stored_classifier(spark: SparkSession, root: str, refit: bool = False) -> str:
    """Fit (or reuse) the stored-sentiment classifier: 79 numbers min-max scaled, 23 one-hot columns.

    The penalty is chosen on training rows alone: each of the latest ``VALIDATION_BLOCKS`` tenths of them is predicted
    by candidates fitted on the rows before it. The largest candidate penalty shrinks the model towards the training
    class shares (it predicts the commonest class); a lighter one is kept only when its accuracy over all blocks beats
    that by more than two standard errors of the difference.
    """
    if not refit:
        found = latest_version(spark, "stored_sentiment", root)
        if found:
            return found
    rows = model_rows(spark, root, NUMERIC_79, "stored_sentiment")
    train = sized_for_fit(rows.where("split = 'train'")).persist()
    try:
        n = train.count()
        right = {p: 0 for p in STORED_PENALTIES}
        changed = {p: 0 for p in STORED_PENALTIES}
        for block in range(10 - VALIDATION_BLOCKS, 10):
            start, end = n * block // 10, n * (block + 1) // 10
            earlier = train.where(F.col("position") <= start)
            if start == end or earlier.select("stored_sentiment").distinct().count() < 2:
                continue
            scored = train.where(F.col("position").between(start + 1, end))
            for i, model in enumerate(_fit_stored(earlier, STORED_PENALTIES)):
                scored = _class_probabilities(model, scored).select(
                    *scored.columns, F.col("predicted").alias(f"predicted_{i}"))
            hit = {p: (F.col(f"predicted_{i}") == F.col("stored_sentiment")).cast("int")
                   for i, p in enumerate(STORED_PENALTIES)}
            sums = scored.agg(*[F.sum(hit[p]) for p in STORED_PENALTIES],
                              *[F.count_if(hit[p] != hit[STORED_PENALTIES[-1]]) for p in STORED_PENALTIES]).first()
            for i, p in enumerate(STORED_PENALTIES):
                right[p] += sums[i]
                changed[p] += sums[len(STORED_PENALTIES) + i]
        heaviest = STORED_PENALTIES[-1]
        best = max(STORED_PENALTIES, key=lambda p: (right[p], p))
        if right[best] - right[heaviest] <= 2 * math.sqrt(changed[best]):
            best = heaviest
        model = _fit_stored(train, [best])[0]
    finally:
        train.unpersist()
    return _save(spark, root, "stored_sentiment", model)


def stored_sentiment_classifier(spark: SparkSession, root: str, refit: bool = False) -> DataFrame:
    """Stored sentiment predicted from customer features, per response with its split."""
    model = PipelineModel.load(f"{train_stored_classifier(spark, root, refit)}/model")
    rows = model_rows(spark, root, NUMERIC_79, "stored_sentiment")
    out = _class_probabilities(model, rows)
    return out.select(KEY, "split", F.col("stored_sentiment").alias("actual"), "predicted",
                      "prob_negative", "prob_natural", "prob_positive")


def balanced_rows(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Rows of the rebalanced classifier before rebalancing, with the time-ordered split."""
    return model_rows(spark, root, NUMERIC_79, "sentiment", columns)


def rebalanced_training(train: DataFrame, seed: int = REBALANCE_SEED) -> DataFrame:
    """Training rows with every sentiment class resized to the middle class."""
    return rebalance_to_middle(train, "sentiment", KEY, seed)


def sentiment_rebalance(spark: SparkSession, root: str, seed: int = REBALANCE_SEED) -> DataFrame:
    """Rebalanced training rows: response and sentiment per drawn or kept row."""
    train = balanced_rows(spark, root, ["sentiment"]).where("split = 'train'")
    return rebalanced_training(train.select(KEY, "sentiment"), seed).select(KEY, "sentiment")


def _fit_candidates(train: DataFrame, penalties: list[float]) -> list[PipelineModel]:
    """Rebalance and scale ``train`` once, then fit one classifier per penalty."""
    balanced = sized_for_fit(rebalanced_training(train)).persist()
    try:
        stats = zscore_stats(balanced, NUMERIC_79)
        return [
            _classifier_pipeline(BALANCED_CATEGORIES, NUMERIC_79, zscore_stage(stats), "sentiment", p).fit(balanced)
            for p in penalties
        ]
    finally:
        balanced.unpersist()


def train_balanced_classifier(spark: SparkSession, root: str, refit: bool = False) -> str:
    """Fit (or reuse) the rebalanced sentiment classifier.

    The penalty is chosen by accuracy on validation rows -- the latest 10% of
    the training rows -- with candidates fitted on the rebalanced earlier rows;
    the chosen candidate is then refitted on all rebalanced training rows.
    """
    if not refit:
        found = latest_version(spark, "balanced_sentiment", root)
        if found:
            return found
    rows = balanced_rows(spark, root)
    train = rows.where("split = 'train'").persist()
    try:
        n = train.count()
        val_cut = math.floor((1 - VALIDATION_SHARE) * n)
        early = train.where(F.col("position") <= val_cut)
        val = train.where(F.col("position") > val_cut)
        best, best_acc = CANDIDATE_PENALTIES[0], -1.0
        if val.take(1):
            for penalty, cand in zip(CANDIDATE_PENALTIES, _fit_candidates(early, CANDIDATE_PENALTIES)):
                acc = _class_probabilities(cand, val).agg(
                    F.avg((F.col("predicted") == F.col("sentiment")).cast("double"))).first()[0]
                if acc is not None and acc > best_acc:
                    best, best_acc = penalty, acc
        model = _fit_candidates(train, [best])[0]
    finally:
        train.unpersist()
    return _save(spark, root, "balanced_sentiment", model)


def balanced_sentiment_classifier(spark: SparkSession, root: str, refit: bool = False) -> DataFrame:
    """Re-banded sentiment predicted for every test response by the rebalanced classifier."""
    model = PipelineModel.load(f"{train_balanced_classifier(spark, root, refit)}/model")
    test = balanced_rows(spark, root).where("split = 'test'")
    out = _class_probabilities(model, test)
    return out.select(KEY, F.col("sentiment").alias("actual"), "predicted",
                      "prob_negative", "prob_natural", "prob_positive")


def balanced_sentiment_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Test accuracy and micro F1, confusion matrix, per-class recall and cross-entropy."""
    scored = balanced_sentiment_classifier(spark, root)
    p_actual = (
        F.when(F.col("actual") == "NEGATIVE", F.col("prob_negative"))
        .when(F.col("actual") == "NATURAL", F.col("prob_natural"))
        .when(F.col("actual") == "POSITIVE", F.col("prob_positive"))
        .otherwise(F.lit(0.0))
    )
    return {
        "overall": overall_metrics(scored, "actual", "predicted"),
        "confusion": confusion_counts(scored, "actual", "predicted", SENTIMENTS),
        "per_class": per_class_precision_recall(scored, "actual", "predicted", SENTIMENTS),
        "cross_entropy": scored.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg(-F.log(F.greatest(p_actual, F.lit(EPS)))).alias("cross_entropy"),
        ),
    }


def sentiment_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every clean response with its numeric inputs present, scored by the saved classifier."""
    model = PipelineModel.load(f"{train_balanced_classifier(spark, root)}/model")
    clean = survey_ingest_clean(spark, root)
    keep = F.lit(True)
    for c in NUMERIC_79:
        keep = keep & F.col(c).isNotNull()
    out = _class_probabilities(model, with_category_text(clean.where(keep)))
    return out.select(KEY, "predicted", "prob_negative", "prob_natural", "prob_positive")


def sentiment_prior_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Cross-entropy on test rows of predicting the training class shares for every row."""
    rows = balanced_rows(spark, root, ["sentiment"])
    shares = class_ranks(rows.where("split = 'train'"), "sentiment")
    total = sum(n for _, n in shares)
    prior = F.create_map(*[x for c, n in shares for x in (F.lit(c), F.lit(n / total))])
    p = F.coalesce(F.element_at(prior, F.col("sentiment")), F.lit(0.0))
    return rows.where("split = 'test'").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(-F.log(F.greatest(p, F.lit(EPS)))).alias("cross_entropy"),
    )
