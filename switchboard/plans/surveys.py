"""Survey export: valid answers, sentiment bands, parsed features, profiles and encodings.

The survey tool exports one row per response with the score as typed, a stored
sentiment, about a hundred customer features and categorical flags. The clean
survey table keeps one row per response with a valid 0-10 answer, re-bands its
sentiment from the score for the hotline and IVR surveys, reads the features
exported as text as numbers, fills missing line-state codes with 2 and reads the
interest flag ``N`` as ``No``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.functions.columns import lenient_number
from switchboard.operators.encoding import frequency_index, one_hot_long, vocabulary
from switchboard.operators.metrics import confusion_counts, overall_metrics, per_class_precision_recall
from switchboard.operators.ordering import exact_resample, numbered, one_per_key
from switchboard.operators.profiling import table_profile
from switchboard.sources.tables import (
    SURVEY_CATEGORIES,
    SURVEY_CONTACT,
    SURVEY_FLAGS,
    SURVEY_REVENUE,
    SURVEY_SCHEMA,
    SURVEY_STATES,
    SURVEY_TEXT_NUMBERS,
    SURVEY_USAGE,
    read_table,
)

# Typed answers that count as a score: exactly the strings '0' to '10'.
VALID_ANSWERS = [str(i) for i in range(11)]
SENTIMENTS = ["NEGATIVE", "NATURAL", "POSITIVE"]
BANDED_SURVEYS = ["HOTLINE CSAT", "HOTLINE NPS", "IVR NPS"]
# Score bands per survey: (NEGATIVE up to, NATURAL up to); higher scores are POSITIVE.
SENTIMENT_BANDS = {"HOTLINE CSAT": (1, 3), "HOTLINE NPS": (6, 8), "IVR NPS": (6, 8)}
STATE_FILL = 2.0
ONE_HOT_COLUMNS = ["survey_name", *SURVEY_CATEGORIES, *SURVEY_FLAGS, *SURVEY_STATES]
NUMERIC_79 = [*SURVEY_CONTACT, "network_stay", "age", "star_point_bal", *SURVEY_REVENUE,
              *SURVEY_USAGE, *SURVEY_STATES]
NUMERIC_80 = ["arpu", *NUMERIC_79]


def read_surveys(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The raw survey export with its declared schema."""
    return read_table(spark, root, "survey_responses", fmt)


def is_valid_answer(c: str = "short_answer") -> F.Column:
    """The typed answer is exactly one of '0' to '10' (no trimming, no other forms)."""
    return F.col(c).isin(VALID_ANSWERS)


def banded_sentiment(name: str = "survey_name", score: str = "score", stored: str = "sentiment") -> F.Column:
    """Sentiment from the score for the banded surveys; other surveys keep ``stored``."""
    out = None
    for survey, (neg, nat) in SENTIMENT_BANDS.items():
        is_s = F.col(name) == F.lit(survey)
        band = (
            F.when(F.col(score) <= neg, "NEGATIVE")
            .when(F.col(score) <= nat, "NATURAL")
            .otherwise("POSITIVE")
        )
        out = F.when(is_s, band) if out is None else out.when(is_s, band)
    return out.otherwise(F.col(stored))


def state_text(c: str) -> F.Column:
    """Line-state code as decimal text with one decimal, such as '2.0'."""
    return F.format_string("%.1f", F.col(c))


def one_hot_text() -> dict[str, F.Column]:
    """Text form of the encoded columns that are not text already (the state codes)."""
    return {c: state_text(c) for c in SURVEY_STATES}


def clean_surveys(raw: DataFrame) -> DataFrame:
    """The clean survey table from the raw export (see the module docstring).

    Copies of a response are identical, so invalid answers are dropped before
    the copies are collapsed, which keeps them out of the shuffle.
    """
    return clean_columns(one_per_key(raw.where(is_valid_answer()), ["response_id"]))


def clean_columns(valid: DataFrame) -> DataFrame:
    """Typed and recoded columns of valid responses (copies not collapsed)."""
    valid = valid.withColumn("score", F.col("short_answer").cast("int"))
    return valid.select(
        "response_id", "subscriber_id", "call_id", "survey_ts", "survey_name", "score",
        F.col("sentiment").alias("stored_sentiment"),
        banded_sentiment().alias("sentiment"),
        *SURVEY_CONTACT,
        *[lenient_number(c).alias(c) for c in SURVEY_TEXT_NUMBERS],
        *SURVEY_REVENUE,
        *SURVEY_CATEGORIES,
        *[F.when(F.col(c) == "N", "No").otherwise(F.col(c)).alias(c) for c in SURVEY_FLAGS],
        *SURVEY_USAGE,
        *[F.coalesce(F.col(c), F.lit(STATE_FILL)).alias(c) for c in SURVEY_STATES],
    )


def survey_ingest_clean(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per response with a valid answer."""
    return clean_surveys(read_surveys(spark, root))


def survey_valid_answers(spark: SparkSession, root: str) -> DataFrame:
    """Responses (repeats kept) whose typed answer is a valid 0-10 score."""
    raw = read_surveys(spark, root)
    return raw.where(is_valid_answer()).select(
        "response_id", "survey_name", F.col("short_answer").cast("int").alias("score")
    )


def survey_sentiment_bands(spark: SparkSession, root: str) -> DataFrame:
    """Valid responses with their stored and re-banded sentiment."""
    raw = read_surveys(spark, root)
    valid = raw.where(is_valid_answer()).withColumn("score", F.col("short_answer").cast("int"))
    return valid.select(
        "response_id", "survey_name", "score",
        F.col("sentiment").alias("stored_sentiment"), banded_sentiment().alias("sentiment"),
    )


def survey_text_feature_parse(spark: SparkSession, root: str) -> DataFrame:
    """The four features exported as text, read as numbers (unreadable text is NULL)."""
    raw = read_surveys(spark, root)
    return raw.select("response_id", *[lenient_number(c).alias(c) for c in SURVEY_TEXT_NUMBERS])


def survey_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, row count, NULL count and blank-text count of every export column."""
    return table_profile(read_surveys(spark, root))


def sentiment_counts_ranked(df: DataFrame) -> DataFrame:
    """Rows per non-NULL sentiment with rank 1 for the commonest (ties by value)."""
    from pyspark.sql import Window

    counts = df.where(F.col("sentiment").isNotNull()).groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("rows")
    )
    w = Window.orderBy(F.col("rows").desc(), F.col("sentiment"))
    return counts.select("sentiment", "rows", F.row_number().over(w).cast("int").alias("rank"))


def sentiment_frequency_rank(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment classes of the clean survey table ranked by frequency."""
    return sentiment_counts_ranked(survey_ingest_clean(spark, root))


def survey_category_index(spark: SparkSession, root: str) -> DataFrame:
    """Frequency index of the survey name and the eleven categorical columns."""
    return frequency_index(survey_ingest_clean(spark, root), ["survey_name", *SURVEY_CATEGORIES])


def survey_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Long-form one-hot indicators of the 23 categorical inputs, per response and dummy."""
    clean = survey_ingest_clean(spark, root)
    # Copies of a response carry the same values, so the vocabulary needs no de-duplication.
    valid = clean_columns(read_surveys(spark, root).where(is_valid_answer()))
    vocab = vocabulary(valid, ONE_HOT_COLUMNS, text=one_hot_text())
    return one_hot_long(clean, "response_id", ONE_HOT_COLUMNS, vocab, text=one_hot_text())


def banded_responses(spark: SparkSession, root: str) -> DataFrame:
    """Clean responses of the banded surveys that carry a stored sentiment."""
    clean = survey_ingest_clean(spark, root)
    return clean.where(F.col("survey_name").isin(BANDED_SURVEYS) & F.col("stored_sentiment").isNotNull())


def stored_sentiment_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix of the stored sentiment (predicted) against the re-banded one (actual)."""
    return confusion_counts(banded_responses(spark, root), "sentiment", "stored_sentiment", SENTIMENTS)


def stored_sentiment_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision and recall of the stored sentiment against the re-banded one."""
    return per_class_precision_recall(banded_responses(spark, root), "sentiment", "stored_sentiment", SENTIMENTS)


def stored_sentiment_overall_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, error rate and micro-averaged rates of the stored sentiment."""
    return overall_metrics(banded_responses(spark, root), "sentiment", "stored_sentiment")


def ordered_by_time(df: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Add ``position`` by (survey_ts, response_id) and ``split``: first floor(f*n) train."""
    import math

    positioned, n = numbered(df, ["survey_ts", "response_id"])
    cut = math.floor(fraction * n)
    return positioned.withColumn("split", F.when(F.col("position") <= cut, "train").otherwise("test"))


def survey_ordered_split(spark: SparkSession, root: str, fraction: float = 0.8) -> DataFrame:
    """Clean responses split in time order: the first 80% train, the rest test."""
    rows = survey_ingest_clean(spark, root).select("response_id", "survey_ts")
    return ordered_by_time(rows, fraction).select("response_id", "survey_ts", "split")


def survey_exact_resample(spark: SparkSession, root: str, n: int | None = None, seed: int = 123) -> DataFrame:
    """Exactly n draws with replacement from the clean responses (n defaults to their count)."""
    clean = survey_ingest_clean(spark, root).select("response_id")
    return exact_resample(clean, "response_id", n, seed).select("draw", "response_id")


# Expected results as DuckDB SQL over views named like the tables.
_VALID_SQL = "short_answer IN (" + ", ".join(f"'{a}'" for a in VALID_ANSWERS) + ")"


def _band_sql(score: str = "score", name: str = "survey_name", stored: str = "sentiment") -> str:
    whens = " ".join(
        f"WHEN {name} = '{s}' THEN CASE WHEN {score} <= {neg} THEN 'NEGATIVE' "
        f"WHEN {score} <= {nat} THEN 'NATURAL' ELSE 'POSITIVE' END"
        for s, (neg, nat) in SENTIMENT_BANDS.items()
    )
    return f"CASE {whens} ELSE {stored} END"


def _num_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST(trim({c}) AS DOUBLE) END")


SURVEY_VALID_ANSWERS_SQL = f"""
SELECT response_id, survey_name, CAST(short_answer AS INTEGER) AS score
FROM survey_responses WHERE {_VALID_SQL}
"""

SURVEY_SENTIMENT_BANDS_SQL = f"""
WITH v AS (SELECT *, CAST(short_answer AS INTEGER) AS score FROM survey_responses WHERE {_VALID_SQL})
SELECT response_id, survey_name, score, sentiment AS stored_sentiment, {_band_sql()} AS sentiment FROM v
"""

SURVEY_TEXT_FEATURE_PARSE_SQL = (
    "SELECT response_id, "
    + ", ".join(f"{_num_sql(c)} AS {c}" for c in SURVEY_TEXT_NUMBERS)
    + " FROM survey_responses"
)

SURVEY_INGEST_CLEAN_SQL = f"""
WITH once AS (SELECT DISTINCT * FROM survey_responses),
v AS (SELECT *, CAST(short_answer AS INTEGER) AS score FROM once WHERE {_VALID_SQL})
SELECT response_id, subscriber_id, call_id, survey_ts, survey_name, score,
  sentiment AS stored_sentiment, {_band_sql()} AS sentiment,
  {", ".join(SURVEY_CONTACT)},
  {", ".join(f"{_num_sql(c)} AS {c}" for c in SURVEY_TEXT_NUMBERS)},
  {", ".join(SURVEY_REVENUE)},
  {", ".join(SURVEY_CATEGORIES)},
  {", ".join(f"CASE WHEN {c} = 'N' THEN 'No' ELSE {c} END AS {c}" for c in SURVEY_FLAGS)},
  {", ".join(SURVEY_USAGE)},
  {", ".join(f"coalesce({c}, 2.0) AS {c}" for c in SURVEY_STATES)}
FROM v
"""

_SQL_TYPES = {"bigint": "bigint", "double": "double", "string": "string", "timestamp": "timestamp"}

SURVEY_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count(*) AS rows, count(*) - count({f.name}) AS nulls, "
    + (
        f"count_if(regexp_full_match({f.name}, '[ \\t\\r\\n]*')) AS blanks"
        if f.dataType.simpleString() == "string" else "CAST(NULL AS BIGINT) AS blanks"
    )
    + " FROM survey_responses"
    for f in SURVEY_SCHEMA.fields
)

SENTIMENT_FREQUENCY_RANK_SQL = f"""
WITH c AS ({SURVEY_INGEST_CLEAN_SQL}),
n AS (SELECT sentiment, count(*) AS rows FROM c WHERE sentiment IS NOT NULL GROUP BY 1)
SELECT sentiment, rows, (row_number() OVER (ORDER BY rows DESC, sentiment))::INTEGER AS rank FROM n
"""

SURVEY_CATEGORY_INDEX_SQL = f"""
WITH c AS ({SURVEY_INGEST_CLEAN_SQL}),
v AS ({" UNION ALL ".join(f"SELECT '{k}' AS column_name, {k} AS value FROM c" for k in ["survey_name", *SURVEY_CATEGORIES])}),
n AS (SELECT column_name, value, count(*) AS rows FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, rows,
  (row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1)::INTEGER AS category_index
FROM n
"""


def _one_hot_value_sql(c: str) -> str:
    return f"printf('%.1f', {c})" if c in SURVEY_STATES else c


SURVEY_ONE_HOT_SQL = f"""
WITH c AS ({SURVEY_INGEST_CLEAN_SQL}),
v AS ({" UNION ALL ".join(f"SELECT response_id, '{k}' AS column_name, {_one_hot_value_sql(k)} AS value FROM c" for k in ONE_HOT_COLUMNS)}),
vocab AS (SELECT DISTINCT column_name, value AS vocab_value FROM v WHERE value IS NOT NULL)
SELECT v.response_id, vocab.column_name || '_' || vocab.vocab_value AS dummy,
  coalesce(CAST(v.value = vocab.vocab_value AS INTEGER), 0) AS indicator
FROM v JOIN vocab USING (column_name)
"""

_BANDED_SQL = f"""
WITH c AS ({SURVEY_INGEST_CLEAN_SQL}),
b AS (SELECT sentiment AS actual, stored_sentiment AS predicted FROM c
      WHERE survey_name IN ('HOTLINE CSAT', 'HOTLINE NPS', 'IVR NPS') AND stored_sentiment IS NOT NULL)
"""

_LABELS_SQL = "(VALUES ('NEGATIVE'), ('NATURAL'), ('POSITIVE'))"

STORED_SENTIMENT_CONFUSION_SQL = f"""
{_BANDED_SQL},
g AS (SELECT a.l AS actual, p.l AS predicted FROM {_LABELS_SQL} a(l), {_LABELS_SQL} p(l)),
n AS (SELECT actual, predicted, count(*) AS rows FROM b GROUP BY ALL)
SELECT coalesce(g.actual, n.actual) AS actual, coalesce(g.predicted, n.predicted) AS predicted,
  coalesce(n.rows, 0)::BIGINT AS rows
FROM g FULL JOIN n ON g.actual = n.actual AND g.predicted = n.predicted
"""

STORED_SENTIMENT_CLASS_METRICS_SQL = f"""
{_BANDED_SQL}
SELECT l.l AS label, count_if(b.actual = l.l) AS support,
  coalesce(count_if(b.actual = l.l AND b.predicted = l.l) / nullif(count_if(b.predicted = l.l), 0), 0.0) AS precision,
  coalesce(count_if(b.actual = l.l AND b.predicted = l.l) / nullif(count_if(b.actual = l.l), 0), 0.0) AS recall
FROM {_LABELS_SQL} l(l) LEFT JOIN b ON TRUE GROUP BY l.l
"""

STORED_SENTIMENT_OVERALL_METRICS_SQL = f"""
{_BANDED_SQL}
SELECT count(*) AS rows, count_if(actual = predicted) / nullif(count(*), 0) AS accuracy,
  1 - count_if(actual = predicted) / nullif(count(*), 0) AS error_rate,
  count_if(actual = predicted) / nullif(count(*), 0) AS micro_precision,
  count_if(actual = predicted) / nullif(count(*), 0) AS micro_recall,
  count_if(actual = predicted) / nullif(count(*), 0) AS micro_f1
FROM b
"""

SURVEY_ORDERED_SPLIT_SQL = f"""
WITH c AS ({SURVEY_INGEST_CLEAN_SQL}),
p AS (SELECT response_id, survey_ts, row_number() OVER (ORDER BY survey_ts, response_id) AS position,
             count(*) OVER () AS n FROM c)
SELECT response_id, survey_ts, CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM p
"""
