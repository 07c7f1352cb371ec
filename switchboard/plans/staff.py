"""Staff exports: ingest with quarantine, roster merge, activity and the attrition feature table.

The two HR exports (current staff and leavers) arrive as text. This module
types them, merges them so that a current row wins over a past row of the same
employee, derives tenure, KPIs and average monthly output, and summarises how
leavers differ from current staff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.columns import month_count, nonzero_count, percent_number, row_sum, us_date
from switchboard.operators.encoding import frequency_index
from switchboard.operators.ordering import seeded_split
from switchboard.operators.profiling import standardise, summary_statistics
from switchboard.sources.tables import KPIS, MONTHS, STAFF_TEXT_COLUMNS, read_staff_export, write_table

DEFAULT_AS_OF = dt.date(2027, 1, 1)
NUMERIC_FEATURES = ["tenure_years", "aht", "attendance", "quality", "csat", "dsat", "monthly_avg"]
CATEGORY_FEATURES = ["gender", "contract_type"]


def staff_exports(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Both exports stacked, with ``source`` = 'current' or 'past'; repeated rows stay."""
    cur = read_staff_export(spark, root, "current", fmt).withColumn("source", F.lit("current"))
    past = read_staff_export(spark, root, "past", fmt).withColumn("source", F.lit("past"))
    return cur.unionByName(past)


def monthly_columns(months: dict[str, F.Column], count_months: list[str] | None = None) -> list[F.Column]:
    """monthly_sum, active_months and monthly_avg over parsed month columns.

    ``count_months`` chooses the months whose non-zero values count as active
    (all twelve by default; leaving January out reproduces an older report).
    """
    values = [months[m] for m in MONTHS]
    counted = [months[m] for m in (count_months or MONTHS)]
    total = row_sum([v.cast("bigint") for v in values])
    active = nonzero_count(counted)
    return [
        total.alias("monthly_sum"),
        active.cast("int").alias("active_months"),
        F.when(active > 0, total / active).cast("double").alias("monthly_avg"),
    ]


def parsed_months(replace_every_dash: bool = False) -> dict[str, F.Column]:
    """Month text parsed to integers; optionally every '-' is read as '0' (so '-5' reads 5)."""
    if replace_every_dash:
        return {m: month_count(F.regexp_replace(F.col(m), "-", "0")) for m in MONTHS}
    return {m: month_count(m) for m in MONTHS}


def typed_staff(df: DataFrame) -> DataFrame:
    """Type every field of the text export; unreadable values become NULL."""
    months = parsed_months()
    return df.select(
        "source", "emp_no", "gender", "contract_type", "reporting_line",
        us_date("doj").alias("doj"),
        *[percent_number(k).alias(k) for k in KPIS],
        *[months[m].alias(m) for m in MONTHS],
    )


def staff_ingest_quarantine(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Every export row typed, with ``problem`` naming the first failed check (NULL if valid).

    Checks in order: missing_emp_no, bad_doj, bad_kpi (any KPI unreadable),
    bad_month (any month unreadable).
    """
    typed = typed_staff(staff_exports(spark, root, fmt))
    any_kpi_null = F.greatest(*[F.col(k).isNull() for k in KPIS])
    any_month_null = F.greatest(*[F.col(m).isNull() for m in MONTHS])
    problem = (
        F.when(F.col("emp_no").isNull(), "missing_emp_no")
        .when(F.col("doj").isNull(), "bad_doj")
        .when(any_kpi_null, "bad_kpi")
        .when(any_month_null, "bad_month")
    )
    return typed.withColumn("problem", problem)


def write_staff_ingest(spark: SparkSession, root: str, out_dir: str, fmt: str = "parquet") -> None:
    """Write valid rows to ``out_dir/staff_typed`` and quarantined rows to ``out_dir/staff_quarantine``."""
    rows = staff_ingest_quarantine(spark, root, fmt).persist()
    try:
        write_table(rows.where(F.col("problem").isNull()).drop("problem"), f"{out_dir}/staff_typed")
        write_table(rows.where(F.col("problem").isNotNull()), f"{out_dir}/staff_quarantine")
    finally:
        rows.unpersist()


def staff_monthly_activity(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """monthly_sum, active_months and monthly_avg for every row of both exports."""
    df = staff_exports(spark, root, fmt)
    return df.select("source", "emp_no", *monthly_columns(parsed_months()))


def roster_merge(current: DataFrame, past: DataFrame) -> DataFrame:
    """Current rows (label 1.0) plus past rows whose emp_no is not current (label 0.0).

    A left anti join on emp_no: a NULL emp_no matches nothing, so such past rows
    are kept, and repeated past rows stay repeated.
    """
    cols = ["emp_no", *STAFF_TEXT_COLUMNS]
    keys = current.select("emp_no").where(F.col("emp_no").isNotNull())
    left = past.join(keys, on="emp_no", how="left_anti")
    return current.select(*cols, F.lit(1.0).alias("label")).unionByName(
        left.select(*cols, F.lit(0.0).alias("label"))
    )


def staff_roster_merge(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The labelled roster: current staff win over leaver rows of the same employee."""
    return roster_merge(
        read_staff_export(spark, root, "current", fmt), read_staff_export(spark, root, "past", fmt)
    )


def attrition_feature_table(roster: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                            count_months: list[str] | None = None,
                            replace_every_dash: bool = False) -> DataFrame:
    """Tenure, five KPIs, average monthly output, gender and contract type per roster row.

    Rows whose joining date, any KPI or the monthly average cannot be read are
    dropped. ``as_of`` is the date tenure runs to: a date, ISO text or a Column.
    """
    as_of_col = as_of if isinstance(as_of, F.Column) else F.lit(str(as_of)).cast("date")
    doj = us_date("doj")
    out = roster.select(
        "emp_no", "label", "gender", "contract_type",
        doj.alias("doj"),
        (F.datediff(as_of_col, doj) / 365.0).alias("tenure_years"),
        *[percent_number(k).alias(k) for k in KPIS],
        *monthly_columns(parsed_months(replace_every_dash), count_months),
    )
    keep = F.col("doj").isNotNull() & F.col("monthly_avg").isNotNull()
    for k in KPIS:
        keep = keep & F.col(k).isNotNull()
    return out.where(keep).select(
        "emp_no", "label", "gender", "contract_type", "doj", "tenure_years", *KPIS, "monthly_avg"
    )


def attrition_features(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF,
                       fmt: str = "parquet") -> DataFrame:
    """The attrition feature table built from both staff exports."""
    return attrition_feature_table(staff_roster_merge(spark, root, fmt), as_of)


def write_attrition_features(spark: SparkSession, root: str, out_dir: str,
                             as_of: dt.date | str = DEFAULT_AS_OF) -> None:
    """Write the attrition feature table to ``out_dir``."""
    write_table(attrition_features(spark, root, as_of), out_dir)


def leaver_profile(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Head count and mean tenure, KPIs and monthly output per label."""
    feats = attrition_features(spark, root, as_of)
    return feats.groupBy("label").agg(
        F.count(F.lit(1)).alias("staff"),
        *[F.avg(c).alias(f"avg_{c}") for c in NUMERIC_FEATURES],
    )


def staff_summary_statistics(spark: SparkSession, root: str,
                             as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """count, mean, sample deviation, min and max of each numeric attrition feature."""
    return summary_statistics(attrition_features(spark, root, as_of), NUMERIC_FEATURES)


def staff_tenure_zscores(spark: SparkSession, root: str,
                         as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Tenure, AHT and attendance standardised with the sample deviation, next to the label."""
    feats = attrition_features(spark, root, as_of)
    cols = ["tenure_years", "aht", "attendance"]
    z, _ = standardise(feats, cols, ddof=1)
    return z.select("emp_no", "label", *[f"z_{c}" for c in cols])


def attrition_category_index(spark: SparkSession, root: str,
                             as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Frequency index of gender and contract type over the attrition features."""
    return frequency_index(attrition_features(spark, root, as_of), CATEGORY_FEATURES)


SPLIT_COLUMNS = ["emp_no", "label", "gender", "contract_type", "doj", *NUMERIC_FEATURES]


def split_features(feats: DataFrame, fraction: float = 0.7, seed: int = 1) -> DataFrame:
    """Seeded train/test split of attrition feature rows from a hash of each row's values."""
    return seeded_split(feats, fraction, seed, SPLIT_COLUMNS)


def attrition_random_split(spark: SparkSession, root: str, fraction: float = 0.7, seed: int = 1,
                           as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """70/30 (by default) repeatable split of the attrition features."""
    return split_features(attrition_features(spark, root, as_of), fraction, seed).select(
        "emp_no", "label", "split"
    )


def attrition_split_class_counts(spark: SparkSession, root: str, fraction: float = 0.7,
                                 seed: int = 1) -> DataFrame:
    """Current and leaver rows in each part of the attrition split."""
    split = attrition_random_split(spark, root, fraction, seed)
    return split.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))


# Expected results of the exact staff queries, as DuckDB SQL over views named like the tables.
_KPI_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace({c}, '[%\\s]', '', 'g'), '-?[0-9]+(\\.[0-9]+)?') "
    "THEN CAST(regexp_replace({c}, '[%\\s]', '', 'g') AS DOUBLE) END"
)
MONTH_COUNT_SQL = (
    "CASE WHEN trim({c}) = '-' THEN 0 WHEN regexp_full_match(trim({c}), '-?[0-9]+') "
    "THEN TRY_CAST(trim({c}) AS INTEGER) END"
)
_DOJ_SQL = (
    "CASE WHEN regexp_full_match(trim(doj), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN CAST(try_strptime(trim(doj), '%m/%d/%Y') AS DATE) END"
)


def _parsed_select() -> str:
    kpis = ", ".join(f"{_KPI_SQL.format(c=k)} AS {k}" for k in KPIS)
    months = ", ".join(f"{MONTH_COUNT_SQL.format(c=m)} AS {m}" for m in MONTHS)
    return f"{_DOJ_SQL} AS doj, {kpis}, {months}"


_MONTH_TOTAL = " + ".join(f"CAST({m} AS BIGINT)" for m in MONTHS)
_MONTH_ACTIVE = " + ".join(f"(CASE WHEN {m} <> 0 THEN 1 ELSE 0 END)" for m in MONTHS)

STAFF_ROSTER_MERGE_SQL = """
SELECT *, 1.0::DOUBLE AS label FROM staff_current
UNION ALL
SELECT p.*, 0.0::DOUBLE AS label FROM staff_past p
WHERE NOT EXISTS (SELECT 1 FROM staff_current c WHERE c.emp_no = p.emp_no)
"""

STAFF_MONTHLY_ACTIVITY_SQL = f"""
WITH s AS (
  SELECT 'current' AS source, * FROM staff_current UNION ALL SELECT 'past' AS source, * FROM staff_past
), p AS (
  SELECT source, emp_no, {", ".join(f"{MONTH_COUNT_SQL.format(c=m)} AS {m}" for m in MONTHS)} FROM s
)
SELECT source, emp_no, {_MONTH_TOTAL} AS monthly_sum, ({_MONTH_ACTIVE})::INTEGER AS active_months,
       CASE WHEN ({_MONTH_ACTIVE}) > 0 THEN ({_MONTH_TOTAL}) / ({_MONTH_ACTIVE}) END AS monthly_avg
FROM p
"""

STAFF_INGEST_QUARANTINE_SQL = f"""
WITH s AS (
  SELECT 'current' AS source, * FROM staff_current UNION ALL SELECT 'past' AS source, * FROM staff_past
), p AS (
  SELECT source, emp_no, gender, contract_type, reporting_line, {_parsed_select()} FROM s
)
SELECT *, CASE
  WHEN emp_no IS NULL THEN 'missing_emp_no'
  WHEN doj IS NULL THEN 'bad_doj'
  WHEN {" OR ".join(f"{k} IS NULL" for k in KPIS)} THEN 'bad_kpi'
  WHEN {" OR ".join(f"{m} IS NULL" for m in MONTHS)} THEN 'bad_month'
END AS problem
FROM p
"""

ATTRITION_FEATURES_SQL = f"""
WITH roster AS ({STAFF_ROSTER_MERGE_SQL}),
p AS (SELECT emp_no, label, gender, contract_type, {_parsed_select()} FROM roster),
f AS (
  SELECT emp_no, label, gender, contract_type, doj,
         datediff('day', doj, DATE '2027-01-01') / 365.0 AS tenure_years,
         {", ".join(KPIS)},
         CASE WHEN ({_MONTH_ACTIVE}) > 0 THEN ({_MONTH_TOTAL}) / ({_MONTH_ACTIVE}) END AS monthly_avg
  FROM p
)
SELECT * FROM f
WHERE doj IS NOT NULL AND monthly_avg IS NOT NULL AND {" AND ".join(f"{k} IS NOT NULL" for k in KPIS)}
"""

LEAVER_PROFILE_SQL = f"""
WITH f AS ({ATTRITION_FEATURES_SQL})
SELECT label, count(*) AS staff, {", ".join(f"avg({c}) AS avg_{c}" for c in NUMERIC_FEATURES)}
FROM f GROUP BY label
"""

STAFF_SUMMARY_STATISTICS_SQL = f"""
WITH f AS ({ATTRITION_FEATURES_SQL})
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM f" for c in NUMERIC_FEATURES)}
"""

STAFF_TENURE_ZSCORES_SQL = f"""
WITH f AS ({ATTRITION_FEATURES_SQL}),
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in ["tenure_years", "aht", "attendance"])} FROM f)
SELECT emp_no, label,
  {", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} END AS z_{c}" for c in ["tenure_years", "aht", "attendance"])}
FROM f, s
"""

ATTRITION_CATEGORY_INDEX_SQL = f"""
WITH f AS ({ATTRITION_FEATURES_SQL}),
v AS (
  SELECT 'gender' AS column_name, gender AS value FROM f WHERE gender IS NOT NULL
  UNION ALL SELECT 'contract_type', contract_type FROM f WHERE contract_type IS NOT NULL
), c AS (SELECT column_name, value, count(*) AS rows FROM v GROUP BY ALL)
SELECT column_name, value, rows,
  (row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1)::INTEGER AS category_index
FROM c
"""
