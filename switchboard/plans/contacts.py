"""Contact history of surveyed customers, computed from the call log.

The survey models use what a customer went through before answering. These features come from the current call table,
so a survey can be scored as soon as it is sent and never learns from calls made after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.operators.intervals import MICROS_PER_DAY, window_sums
from switchboard.operators.ordering import one_per_key
from switchboard.plans.service import utc_date
from switchboard.plans.volume import CALL_LOG_LATEST_SQL, latest_values
from switchboard.sources.tables import read_calls, read_table

HISTORY_MONTHS = 6


def months_before(ts: str, months: int) -> Column:
    """Microseconds of the same UTC time so many months earlier; in a month without that day, on its last day."""
    day = utc_date(ts)
    return F.unix_micros(ts) - F.datediff(day, F.add_months(day, -months)).cast("bigint") * F.lit(MICROS_PER_DAY)


def contact_features(responses: DataFrame, calls: DataFrame, months: int = HISTORY_MONTHS) -> DataFrame:
    """Calls and call seconds of each response's subscriber in the months before the survey.

    ``responses``: response_id (unique), subscriber_id and survey_ts. ``calls``: one row per call with subscriber_id,
    call_start, duration_queue and duration_tot.
    """
    points = responses.select("response_id", "subscriber_id", "survey_ts", months_before("survey_ts", months).alias("start"),
                              F.unix_micros("survey_ts").alias("end"))
    events = calls.select("subscriber_id", F.unix_micros("call_start").alias("at"), "duration_queue", "duration_tot")
    sums = window_sums(points, events, "subscriber_id", "response_id", {
        f"duration_queue_sum_{months}": "duration_queue", f"duration_tot_sum_{months}": "duration_tot"})
    return responses.select("response_id", "subscriber_id", "survey_ts").join(
        sums.withColumnRenamed("events", f"call_count_{months}"), "response_id")


def six_month_contact_features(spark: SparkSession, root: str) -> DataFrame:
    """Every survey response with its subscriber's calls, queue and total seconds in the six months before it."""
    columns = ["response_id", "subscriber_id", "survey_ts"]
    responses = one_per_key(read_table(spark, root, "survey_responses").select(*columns), ["response_id"])
    calls = latest_values(read_calls(spark, root), ["subscriber_id", "call_start", "duration_queue", "duration_tot"])
    return contact_features(responses, calls)


# The same result as DuckDB SQL over views named like the tables.
SIX_MONTH_CONTACT_FEATURES_SQL = f"""
WITH l AS ({CALL_LOG_LATEST_SQL}),
r AS (SELECT DISTINCT response_id, subscriber_id, survey_ts FROM survey_responses)
SELECT response_id, r.subscriber_id, survey_ts, count(call_id) AS call_count_6,
  coalesce(sum(duration_queue), 0)::DOUBLE AS duration_queue_sum_6, coalesce(sum(duration_tot), 0)::DOUBLE AS duration_tot_sum_6
FROM r LEFT JOIN l ON l.subscriber_id = r.subscriber_id AND call_start < survey_ts
  AND call_start >= survey_ts - INTERVAL 6 MONTH
GROUP BY ALL
"""
