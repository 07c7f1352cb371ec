"""Category vocabularies in long form: frequency index, alphabetical codes, one-hot.

Vocabularies are fitted with one pass: the encoded columns are unpivoted into
``(column_name, value)`` pairs with an ``explode`` (no shuffle), counted with a
partially aggregated ``groupBy``, and numbered with a window per column over the
distinct values only, so the window sees vocabulary-sized input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vocabularies up to this many entries are broadcast to every task when applied.
BROADCAST_VOCABULARY_LIMIT = 200_000


def long_values(df: DataFrame, columns: list[str], keep: list[str] | None = None,
                text: dict[str, F.Column] | None = None) -> DataFrame:
    """Unpivot ``columns`` into ``(*keep, column_name, value)`` with value as text."""
    keep = keep or []
    text = text or {}
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    text.get(c, F.col(c).cast("string")).alias("value"),
                )
                for c in columns
            ]
        )
    )
    return df.select(*keep, pairs.alias("p")).select(*keep, "p.column_name", "p.value")


def frequency_index(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and distinct non-NULL value: ``rows`` and ``category_index``.

    The commonest value gets 0; ties go to the smaller value in code-point order.
    Values are compared exactly (case and white space matter).
    """
    counts = (
        long_values(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value"))
    return counts.select(
        "column_name", "value", "rows",
        (F.row_number().over(w) - 1).cast("int").alias("category_index"),
    )


def alphabetical_codes(df: DataFrame, columns: list[str], missing: str = "nan") -> DataFrame:
    """Per column and distinct value: ``code`` from 0 in code-point order; NULL becomes ``missing``."""
    vals = (
        long_values(df, columns, text={c: F.coalesce(F.col(c).cast("string"), F.lit(missing)) for c in columns})
        .distinct()
    )
    w = Window.partitionBy("column_name").orderBy("value")
    return vals.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def vocabulary(df: DataFrame, columns: list[str], text: dict[str, F.Column] | None = None) -> DataFrame:
    """Distinct non-NULL ``(column_name, value)`` pairs of ``columns``."""
    return (
        long_values(df, columns, text=text)
        .where(F.col("value").isNotNull())
        .distinct()
    )


def one_hot_long(df: DataFrame, key: str, columns: list[str], vocab: DataFrame,
                 text: dict[str, F.Column] | None = None, salt_buckets: int = 64) -> DataFrame:
    """One row per ``key`` and dummy ``column_value`` with a 0/1 ``indicator``.

    Each row's value of a column is compared with every vocabulary value of that
    column; a NULL value gives 0 for all of them. A vocabulary within
    ``BROADCAST_VOCABULARY_LIMIT`` entries is broadcast; a larger one is joined
    on (column, salt) with the vocabulary copied once per salt, so that a column
    name never becomes one hot shuffle key.
    """
    values = long_values(df, columns, keep=[key], text=text).withColumnRenamed("value", "row_value")
    size = vocab.count()
    v = vocab.select("column_name", F.col("value").alias("vocab_value"))
    if size <= BROADCAST_VOCABULARY_LIMIT:
        joined = values.join(F.broadcast(v), "column_name")
    else:
        salts = F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
        v_salted = v.select("*", salts.alias("salt"))
        values = values.withColumn("salt", F.pmod(F.xxhash64(F.col(key)), F.lit(salt_buckets)))
        joined = values.join(v_salted, ["column_name", "salt"]).drop("salt")
    return joined.select(
        F.col(key),
        F.concat_ws("_", "column_name", "vocab_value").alias("dummy"),
        F.coalesce((F.col("row_value") == F.col("vocab_value")).cast("int"), F.lit(0)).alias("indicator"),
    )
