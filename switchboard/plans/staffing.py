"""Staffing per skill: how many calls to expect in the coming week, and how many agents answer them in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.functions.columns import MICROS_PER_HOUR
from switchboard.functions.queueing import staffing
from switchboard.operators.timeseries import hour_bounds
from switchboard.plans.volume import CALL_LOG_LATEST_SQL, HOURLY_CALL_VOLUME_BY_SKILL_SQL, hourly_call_volume_by_skill, latest_values
from switchboard.session import stored
from switchboard.sources.tables import read_calls

WEEK = 168
# How much a week counts against the one after it when weeks are averaged; 1.0 is the plain mean of all weeks.
WEEKLY_WEIGHTS = (0.5, 0.7, 0.85, 0.95, 1.0)
THURSDAY = 3  # weekday of 1970-01-01, counted from Monday as 0


def handling_times(spark: SparkSession, root: str) -> DataFrame:
    """Mean seconds an agent spends on a call, per skill: total time less time in the queue, over answered calls."""
    calls = latest_values(read_calls(spark, root), ["skill_id", "acd", "duration_tot", "duration_queue"])
    return calls.where("acd = 1").groupBy("skill_id").agg(
        F.avg(F.col("duration_tot") - F.col("duration_queue")).alias("handle_seconds"))


def weekly_staffing_plan(spark: SparkSession, root: str, share: float = 0.8, seconds: float = 20.0) -> DataFrame:
    """Agents per skill, weekday (1 is Monday) and UTC hour, so that ``share`` of calls are answered within ``seconds``.

    From the mean number of calls in that hour of the week and the skill's mean handling time, by Erlang's C formula.
    """
    hour = F.floor(F.unix_micros("hour_start") / F.lit(MICROS_PER_HOUR))
    weekly = hourly_call_volume_by_skill(spark, root).groupBy(
        "skill_id", (F.pmod(F.floor(hour / 24) + THURSDAY, F.lit(7)) + 1).cast("int").alias("weekday"),
        F.pmod(hour, F.lit(24)).cast("int").alias("hour")).agg(F.avg("calls").alias("avg_calls"))
    rows = weekly.join(handling_times(spark, root), "skill_id", "left")
    return rows.withColumn("plan", staffing(share, seconds)("avg_calls", "handle_seconds")).select(
        "skill_id", "weekday", "hour", "avg_calls", "handle_seconds", "plan.agents", "plan.service_level")


def weekly_means(series: DataFrame, origins: list[int], weights: tuple[float, ...] = WEEKLY_WEIGHTS) -> DataFrame:
    """Forecasts of the week after each origin, for every skill at once: one row per skill, origin, hour and weight.

    ``series``: skill_id, position (hours from the first one) and calls. An hour's forecast is the weighted mean of the
    same hour of all weeks before the origin; ``weight`` is what a week counts against the one after it.
    """
    past = series.withColumn("origin", F.explode(F.array(*map(F.lit, origins)))).where("position < origin")
    back = F.floor((F.col("origin") - 1 - F.col("position")) / WEEK) + 1
    past = past.select("skill_id", "origin", (F.col("position") + back * WEEK).alias("target"), "calls", (back - 1).alias("age"),
                       F.explode(F.array(*map(F.lit, weights))).alias("weight"))
    counts = F.pow("weight", "age")
    return past.groupBy("skill_id", "origin", F.col("target").alias("position"), "weight").agg(
        (F.sum(F.col("calls") * counts) / F.sum(counts)).alias("predicted"))


def skill_week_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected calls per skill and hour for the coming week, and for the latest known week as a test.

    Both weeks are forecast from the hours before them. How fast older weeks fade is chosen per skill, as what would have
    forecast the week before best. The series must span two weeks at least.
    """
    table = hourly_call_volume_by_skill(spark, root).select("skill_id", "hour_start", "calls")
    bounds = hour_bounds(table, "hour_start")
    hours = 0 if bounds is None else (bounds[1] - bounds[0]) // MICROS_PER_HOUR + 1
    if hours < 2 * WEEK:
        raise ValueError(f"a forecast needs {2 * WEEK} hours of calls, not {hours}")
    first = bounds[0]
    position = ((F.unix_micros("hour_start") - F.lit(first)) / F.lit(MICROS_PER_HOUR)).cast("bigint")
    series = stored(table.select("skill_id", position.alias("position"), "calls"))
    origins = [origin for origin in (hours - 2 * WEEK, hours - WEEK, hours) if origin >= WEEK]
    tried = stored(weekly_means(series, origins)).join(series, ["skill_id", "position"], "left")
    error = F.coalesce(F.sum(F.pow(F.col("predicted") - F.col("calls"), 2)), F.lit(0.0))
    errors = tried.where(F.col("origin") < hours).groupBy("skill_id", (F.col("origin") + WEEK).alias("origin"), "weight").agg(error.alias("error"))
    best = Window.partitionBy("skill_id", "origin").orderBy(F.col("error").asc_nulls_last(), F.col("weight").desc())
    ranked = tried.where(F.col("origin") >= hours - WEEK).select("skill_id", "origin", "weight").distinct().join(
        errors, ["skill_id", "origin", "weight"], "left").withColumn("rank", F.row_number().over(best))
    kept = tried.join(ranked.where("rank = 1").select("skill_id", "origin", "weight"), ["skill_id", "origin", "weight"])
    return kept.select(
        "skill_id", F.timestamp_micros(F.lit(first) + F.col("position") * F.lit(MICROS_PER_HOUR)).alias("hour_start"),
        F.when(F.col("origin") == hours, "future").otherwise("test").alias("part"),
        F.col("calls").cast("bigint").alias("actual"), "predicted")


def call_surge_incidents(spark: SparkSession, root: str, z: float = 5.0) -> DataFrame:
    """Runs of hours in which a skill got far more calls than usual, with their calls and peak.

    Usual is the median of the same hour of the week in all other weeks. An hour is a surge if its calls exceed that by
    ``z`` times its square root (of 1 at least), as the spread of calls grows with the root of their number.
    """
    hour = (F.unix_micros("hour_start") / F.lit(MICROS_PER_HOUR)).cast("bigint")
    series = hourly_call_volume_by_skill(spark, root).select("skill_id", "calls", hour.alias("at"))
    slots = series.groupBy("skill_id", F.pmod("at", F.lit(WEEK)).alias("slot")).agg(
        F.sort_array(F.collect_list("calls")).alias("weeks"), F.collect_list(F.struct("at", "calls")).alias("hours"))
    hours = slots.where(F.size("weeks") > 1).select("skill_id", "weeks", F.explode("hours").alias("h")).select("skill_id", "weeks", "h.*")
    # The median without an hour's own week: what stands behind its place in the sorted weeks moves up by one.
    own, others = F.array_position("weeks", F.col("calls")), F.size("weeks") - 1

    def other(place: Column) -> Column:
        return F.get("weeks", (place + F.when(place >= own - 1, 1).otherwise(0)).cast("int"))

    usual = (other(F.floor((others - 1) / 2)) + other(F.floor(others / 2))) / 2
    above = F.col("calls") - F.col("usual")
    surges = hours.withColumn("usual", usual).where(
        (above > 0) & (above * above >= F.lit(z * z) * F.greatest("usual", F.lit(1.0))))
    run = F.col("at") - F.row_number().over(Window.partitionBy("skill_id").orderBy("at"))

    def start(at: Column) -> Column:
        return F.timestamp_micros(at * F.lit(MICROS_PER_HOUR))

    peak = F.max(F.struct(above.alias("above"), (-F.col("at")).alias("early"))).getField("early")
    return surges.withColumn("run", run).groupBy("skill_id", "run").agg(
        start(F.min("at")).alias("first_hour"), start(F.max("at")).alias("last_hour"), F.count(F.lit(1)).alias("hours"),
        F.sum("calls").alias("calls"), F.sum("usual").alias("usual_calls"),
        start(-peak).alias("peak_hour")).drop("run")


# Expected results, and inputs of the staffing plan, as DuckDB SQL over views named like the tables.
WEEKLY_LOADS_SQL = f"""
WITH v AS ({HOURLY_CALL_VOLUME_BY_SKILL_SQL}),
h AS (
  SELECT skill_id, avg(duration_tot - duration_queue) AS handle_seconds FROM ({CALL_LOG_LATEST_SQL})
  WHERE acd = 1 GROUP BY skill_id
)
SELECT skill_id, isodow(hour_start)::INTEGER AS weekday, hour(hour_start)::INTEGER AS hour, avg(calls) AS avg_calls,
  any_value(handle_seconds) AS handle_seconds
FROM v LEFT JOIN h USING (skill_id) GROUP BY ALL
"""

CALL_SURGE_INCIDENTS_SQL = f"""
WITH v AS (SELECT * FROM ({HOURLY_CALL_VOLUME_BY_SKILL_SQL})),
u AS (
  SELECT a.skill_id, a.hour_start, any_value(a.calls) AS calls, median(b.calls) AS usual
  FROM v a JOIN v b ON a.skill_id = b.skill_id AND a.hour_start <> b.hour_start
    AND isodow(a.hour_start) = isodow(b.hour_start) AND hour(a.hour_start) = hour(b.hour_start)
  GROUP BY a.skill_id, a.hour_start
), s AS (
  SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY skill_id ORDER BY hour_start)) AS run FROM u
  WHERE calls > usual AND (calls - usual) ** 2 >= 25 * greatest(usual, 1)
)
SELECT skill_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hours, sum(calls)::BIGINT AS calls,
  sum(usual)::DOUBLE AS usual_calls, first(hour_start ORDER BY calls - usual DESC, hour_start) AS peak_hour
FROM s GROUP BY skill_id, run
"""
