"""Writers for each job's result and report tables.

Each function runs one job and writes its tables as Parquet folders under
``out_dir``; models are saved by the jobs themselves under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from switchboard.plans import attrition, lookalikes, propensity, segments, service, staff, staffing, survey_models, volume, workload
from switchboard.sources.tables import write_table


def write_attrition_reports(spark: SparkSession, root: str, out_dir: str) -> None:
    """Feature table, forest scores and metrics, SVM coefficients, k-means centres, risk ranking."""
    staff.write_attrition_features(spark, root, f"{out_dir}/attrition_features")
    forest = attrition.attrition_random_forest(spark, root)
    write_table(forest, f"{out_dir}/forest_scores")
    overall, per_label = attrition.attrition_metrics(spark.read.parquet(f"{out_dir}/forest_scores"))
    write_table(overall, f"{out_dir}/forest_metrics")
    write_table(per_label, f"{out_dir}/forest_metrics_per_label")
    boosted = attrition.attrition_boosted_trees(spark, root)
    write_table(boosted, f"{out_dir}/boosted_scores")
    overall, per_label = attrition.attrition_metrics(spark.read.parquet(f"{out_dir}/boosted_scores"))
    write_table(overall, f"{out_dir}/boosted_metrics")
    write_table(per_label, f"{out_dir}/boosted_metrics_per_label")
    svm = attrition.attrition_linear_svm(spark, root)
    write_table(svm, f"{out_dir}/svm_scores")
    overall, per_label = attrition.attrition_metrics(spark.read.parquet(f"{out_dir}/svm_scores"))
    write_table(overall, f"{out_dir}/svm_metrics")
    write_table(per_label, f"{out_dir}/svm_metrics_per_label")
    write_table(attrition.attrition_svm_coefficients(spark, root), f"{out_dir}/svm_coefficients")
    write_table(attrition.attrition_kmeans(spark, root), f"{out_dir}/kmeans_clusters")
    write_table(attrition.attrition_kmeans_centres(spark, root), f"{out_dir}/kmeans_centres")
    silhouette = attrition.attrition_kmeans_test_silhouette(spark, root)
    write_table(spark.createDataFrame([(silhouette,)], "test_silhouette double"), f"{out_dir}/kmeans_silhouette")
    write_table(attrition.attrition_risk_ranking(spark, root), f"{out_dir}/risk_ranking")


def write_attrition_comparison(spark: SparkSession, root: str, out_dir: str) -> None:
    """The three learners' scores on the same held-out staff, and how they compare."""
    models, rows = attrition.compared_models(spark, root)
    write_table(attrition.comparison_scores(models, rows.where("split = 'test'")), f"{out_dir}/comparison_scores")
    write_table(attrition.compare_scores(spark.read.parquet(f"{out_dir}/comparison_scores")), f"{out_dir}/comparison")


def write_service_reports(spark: SparkSession, root: str, out_dir: str) -> None:
    """Service levels, staffing and forecasts per skill, and how far the HR export agrees with the call log."""
    write_table(service.queue_service_level(spark, root), f"{out_dir}/queue_service_level")
    write_table(staffing.weekly_staffing_plan(spark, root), f"{out_dir}/staffing_plan")
    write_table(staffing.skill_week_forecast(spark, root), f"{out_dir}/skill_forecast")
    write_table(workload.reporting_line_peak_months(spark, root), f"{out_dir}/peak_months")
    write_table(workload.agent_activity_reconciliation(spark, root), f"{out_dir}/activity_reconciliation")
    reconciled = spark.read.parquet(f"{out_dir}/activity_reconciliation")
    write_table(workload.monthly_agreement(reconciled), f"{out_dir}/activity_agreement")


def write_lookalike_report(spark: SparkSession, root: str, out_dir: str, subscriber_id: int | None = None, n: int = 20,
                           weights: dict[str, float] | None = None) -> None:
    """The customers most like a given one, and each attribute's role, weight and range in the distance."""
    write_table(lookalikes.lookalike_customers(spark, root, subscriber_id, n, weights), f"{out_dir}/lookalikes")
    model = lookalikes.customer_distance(propensity.complete_subscribers(spark, root), weights)
    write_table(lookalikes.distance_roles(spark, model), f"{out_dir}/lookalike_roles")


def write_volume_reports(spark: SparkSession, root: str, out_dir: str) -> None:
    """Current call table, hourly series, forecasts with actuals, test errors, learning curve."""
    volume.write_call_log_latest(spark, root, f"{out_dir}/calls_current")
    write_table(volume.hourly_call_volume(spark, root), f"{out_dir}/hourly_call_volume")
    write_table(volume.call_volume_forecast(spark, root), f"{out_dir}/forecast")
    write_table(volume.forecast_test_error(spark, root), f"{out_dir}/forecast_test_error")
    write_table(volume.forecast_learning_curve(spark, root), f"{out_dir}/forecast_learning_curve")
    write_table(volume.next_hour_volume_forecast(spark, root), f"{out_dir}/next_hour_forecast")


def write_propensity_reports(spark: SparkSession, root: str, out_dir: str) -> None:
    """Scores for every complete customer and the test mean squared error."""
    write_table(propensity.call_propensity_scores(spark, root), f"{out_dir}/propensity_scores")
    write_table(propensity.propensity_test_error(spark, root), f"{out_dir}/propensity_test_error")
    write_table(propensity.propensity_batch_scoring(spark, root), f"{out_dir}/propensity_batch_scores")


def write_survey_reports(spark: SparkSession, root: str, out_dir: str) -> None:
    """Score predictions and errors, stored-sentiment predictions, rebalanced classifier reports."""
    write_table(survey_models.survey_score_prediction(spark, root), f"{out_dir}/score_predictions")
    write_table(survey_models.survey_score_error(spark, root), f"{out_dir}/score_test_error")
    write_table(survey_models.stored_sentiment_classifier(spark, root), f"{out_dir}/stored_sentiment_predictions")
    write_table(survey_models.balanced_sentiment_classifier(spark, root), f"{out_dir}/balanced_predictions")
    for name, table in survey_models.balanced_sentiment_report(spark, root).items():
        write_table(table, f"{out_dir}/balanced_{name}")
    write_table(survey_models.sentiment_batch_scoring(spark, root), f"{out_dir}/sentiment_batch_scores")


def write_segment_reports(spark: SparkSession, root: str, out_dir: str) -> None:
    """Segment assignments and medoids, outcome profiles, embedding and numeric segments."""
    assigned, medoids = segments.caller_segments_with_medoids(spark, root)
    write_table(assigned, f"{out_dir}/segments")
    write_table(medoids, f"{out_dir}/segment_medoids")
    write_table(segments.segment_profile(spark.read.parquet(f"{out_dir}/segments"),
                                         segments.feedback_complete_cases(spark, root)),
                f"{out_dir}/segment_profile")
    write_table(segments.caller_segments_by_outcome(spark, root), f"{out_dir}/segments_by_outcome")
    write_table(segments.caller_segment_embedding(spark, root), f"{out_dir}/segment_embedding")
    rows, centres = segments.numeric_segments(spark, root)
    write_table(rows, f"{out_dir}/numeric_segments")
    write_table(centres, f"{out_dir}/numeric_segment_centres")
