"""Classification and regression metrics as small result tables.

Every metric is an aggregation over a (label, prediction) table, so a fixed
rule can stand in for a model when checking it, and nothing but the final
counts leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, actual: str, predicted: str, labels: list[str]) -> DataFrame:
    """Rows per (actual, predicted) pair; every pair of ``labels`` appears, 0 if absent.

    Pairs involving values outside ``labels`` appear when they occur.
    """
    spark = df.sparkSession
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels], "actual string, predicted string")
    return grid.join(counts, ["actual", "predicted"], "full").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows")
    )


def per_class_precision_recall(df: DataFrame, actual: str, predicted: str, labels: list) -> DataFrame:
    """support, precision and recall per label; a rate with an empty denominator is 0."""
    aggs = []
    for i, lab in enumerate(labels):
        is_a = F.col(actual) == F.lit(lab)
        is_p = F.col(predicted) == F.lit(lab)
        aggs += [
            F.count_if(is_a).alias(f"s{i}"),
            F.count_if(is_p).alias(f"p{i}"),
            F.count_if(is_a & is_p).alias(f"t{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(lab).alias("label"),
            F.col(f"s{i}").alias("support"),
            F.coalesce(F.try_divide(F.col(f"t{i}"), F.nullif(F.col(f"p{i}"), F.lit(0))), F.lit(0.0))
            .cast("double").alias("precision"),
            F.coalesce(F.try_divide(F.col(f"t{i}"), F.nullif(F.col(f"s{i}"), F.lit(0))), F.lit(0.0))
            .cast("double").alias("recall"),
        )
        for i, lab in enumerate(labels)
    ]))
    return one.select(rows.alias("r")).select("r.*")


def overall_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """rows, accuracy, error rate and micro precision, recall and F1 (each equal to accuracy).

    Micro averages pool true positives, false positives and false negatives over
    all classes; with one label and one prediction per row each false positive is
    also a false negative, so all three equal accuracy.
    """
    hit = (F.col(actual) == F.col(predicted)) & F.col(actual).isNotNull() & F.col(predicted).isNotNull()
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(hit).alias("tp"))
    acc = F.when(F.col("rows") > 0, F.col("tp") / F.col("rows"))
    return agg.select(
        "rows",
        acc.alias("accuracy"),
        (F.lit(1.0) - acc).alias("error_rate"),
        acc.alias("micro_precision"),
        acc.alias("micro_recall"),
        acc.alias("micro_f1"),
    )


def mean_squared_error(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: rows and mean squared error."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col(actual) - F.col(predicted), 2)).alias("mse"),
    )


def binary_auc(df: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve of ``score`` for a 0/1 ``label`` (MLlib's distributed evaluator)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", metricName="areaUnderROC",
                                       numBins=0)
    return ev.evaluate(data)
