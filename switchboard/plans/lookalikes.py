"""Customers most like a given one, over all attributes of the call-propensity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.operators.gower import GowerModel, distances_to, fit_gower, inferred_roles
from switchboard.operators.ordering import first_rows
from switchboard.plans.propensity import FEATURES, KEY, complete_subscribers

DIGITS = 9


def nearest_rows(rows: DataFrame, key: str, like, model: GowerModel, n: int) -> DataFrame:
    """The ``n`` rows nearest to the row whose ``key`` is ``like``, with their rank and distance.

    Every row is compared with that one row only, and each task keeps its n nearest. Ties are broken by key.
    """
    point = rows.where(F.col(key) == F.lit(like)).first()
    if point is None:
        raise ValueError(f"there is no row with {key} {like}")
    distance = F.round(distances_to(model, [point.asDict()])[0], DIGITS)
    others = rows.where(F.col(key) != F.lit(like)).select(key, distance.alias("distance"))
    top = first_rows(others, ["distance", key], n)
    rank = F.row_number().over(Window.orderBy("distance", key))  # over n rows
    return top.select(key, rank.alias("similarity_rank"), "distance")


def customer_distance(customers: DataFrame, weights: dict[str, float] | None = None) -> GowerModel:
    """Gower's distance over the customer attributes: roles by column type, ranges from ``customers``."""
    return fit_gower(customers, *inferred_roles(customers, FEATURES), weights)


def lookalike_customers(spark: SparkSession, root: str, subscriber_id: int | None = None, n: int = 20,
                        weights: dict[str, float] | None = None) -> DataFrame:
    """The ``n`` customers with complete attributes who are most like one of them, by default the one with the largest id."""
    customers = complete_subscribers(spark, root).select(KEY, *FEATURES)
    if subscriber_id is None:
        subscriber_id = customers.agg(F.max(KEY)).first()[0]
    if subscriber_id is None:
        return spark.createDataFrame([], f"{KEY} bigint, similarity_rank int, distance double")
    return nearest_rows(customers, KEY, subscriber_id, customer_distance(customers, weights), n)


def distance_roles(spark: SparkSession, model: GowerModel) -> DataFrame:
    """How each feature enters a distance: its role (number or category), weight and range."""
    rows = [(c, "number" if c in model.numeric else "category", model.weight(c), model.ranges.get(c)) for c in model.features]
    return spark.createDataFrame(rows, "feature string, role string, weight double, value_range double")


# The same result as DuckDB SQL over views named like the tables.
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
_NUMBERS = [c for c in FEATURES if c not in ("gender", "resident_city", "last_connected_channel", "last_touch_point", "connectivity")]
_TERMS = " + ".join(
    f"CASE WHEN r.{c} = 0 THEN 0 ELSE abs(s.{c} - m.{c}) / r.{c} END" if c in _NUMBERS else f"(s.{c} <> m.{c})::INT" for c in FEATURES)

LOOKALIKE_CUSTOMERS_SQL = f"""
WITH s AS (SELECT * FROM subscribers WHERE {_COMPLETE}),
r AS (SELECT {", ".join(f"(max({c}) - min({c}))::DOUBLE AS {c}" for c in _NUMBERS)} FROM s),
m AS (SELECT * FROM s ORDER BY subscriber_id DESC LIMIT 1),
d AS (
  SELECT s.subscriber_id, round(({_TERMS}) / {len(FEATURES)}.0, {DIGITS}) AS distance FROM s, m, r
  WHERE s.subscriber_id <> m.subscriber_id
)
SELECT subscriber_id, row_number() OVER (ORDER BY distance, subscriber_id)::INTEGER AS similarity_rank, distance
FROM d ORDER BY distance, subscriber_id LIMIT 20
"""
