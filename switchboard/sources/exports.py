"""Loads the CSV files that the source systems deliver into typed Parquet tables, which every job reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampType

from switchboard.sources.tables import DEFAULT_NULL_TOKENS, read_table, table_path, write_table

EXPORTS = ["staff_current", "staff_past", "calls", "subscribers", "survey_responses", "call_feedback"]


def column_report(df: DataFrame, table: str) -> DataFrame:
    """Per column: table_name, column_name, rows, missing values and a total to compare with the source system.

    The total is a number column's sum or a text column's number of characters (0 without any value); null for times.
    """

    def total(field: StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, TimestampType):
            return F.lit(None).cast("double")
        size = F.char_length(value) if isinstance(field.dataType, StringType) else value
        if isinstance(field.dataType, IntegralType):
            size = value.cast("decimal(20,0)")  # identifiers can add up to more than a bigint holds
        return F.coalesce(F.sum(size).cast("double"), F.lit(0.0))

    measured = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.count_if(F.col(f.name).isNull()).alias("missing"), total(f).alias("total"))
        for f in df.schema
    ]).alias("columns"))
    return measured.select("rows", F.inline("columns")).select(
        F.lit(table).alias("table_name"), "column_name", "rows", "missing", "total")


def load_exports(spark: SparkSession, csv_root: str, out_root: str) -> DataFrame:
    """Write every CSV export under ``csv_root`` as a typed table under ``out_root``; report what arrived per column."""
    for name in EXPORTS:
        write_table(read_table(spark, csv_root, name, "csv", DEFAULT_NULL_TOKENS), table_path(out_root, name))
    return reduce(DataFrame.union, [column_report(read_table(spark, out_root, name), name) for name in EXPORTS])
