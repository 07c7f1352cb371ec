"""Readers: CSV exports read as text with declared types, Latin-1 and missing-value tokens."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from switchboard.operators.ordering import first_rows
from switchboard.sources.exports import column_report
from switchboard.sources.tables import DEFAULT_NULL_TOKENS, read_table
from tests.conftest import table_root


def test_csv_round_trip_matches_parquet(spark):
    root = table_root("sf0.01")
    folder = tempfile.mkdtemp(prefix="csv-")
    staff = read_table(spark, root, "staff_past")
    (staff.write.option("header", True).option("encoding", "ISO-8859-1")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(os.path.join(folder, "staff_past.csv")))
    back = read_table(spark, folder, "staff_past", fmt="csv")
    assert back.schema == staff.schema
    # CSV writes empty text as an empty quoted string and reads NULL back as NULL.
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in staff.dtypes]
    assert back.select(*norm).exceptAll(staff.select(*norm)).count() == 0


def test_csv_null_tokens_and_latin1(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "skills.csv")
    # Made-up skill rows written in Latin-1, with missing-value tokens.
    with open(path, "w", encoding="latin-1") as f:
        f.write("skill_id,skill_name,site,language\n1,Café,NA,en\n2,#N/A,north,si\nx,Billing,,ta\n")
    df = read_table(spark, folder, "skills", fmt="csv", null_tokens=DEFAULT_NULL_TOKENS).orderBy("skill_name")
    rows = [tuple(r) for r in df.collect()]
    assert (1, "Café", None, "en") in rows
    assert (2, None, "north", "si") in rows
    assert (None, "Billing", None, "ta") in rows


def test_csv_columns_are_found_by_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up skills in another column order, with a quoted line break and text that only looks like a number.
    with open(os.path.join(folder, "skills.csv"), "w", encoding="latin-1") as f:
        f.write('Skill Name,LANGUAGE,skill_id,Site\n"Bill ""A""\nand B",en,7,n/a\nSales,si,1d,south\n')
    rows = read_table(spark, folder, "skills", fmt="csv", null_tokens=DEFAULT_NULL_TOKENS).collect()
    assert sorted(map(tuple, rows), key=str) == [(7, 'Bill "A"\nand B', None, "en"), (None, "Sales", "south", "si")]


def test_csv_without_a_needed_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "skills.csv"), "w") as f:
        f.write("skill_id,site,language\n1,north,en\n")
    with pytest.raises(ValueError, match="skill_name"):
        read_table(spark, folder, "skills", fmt="csv")


def test_column_report_adds_up_large_identifiers(spark):
    df = spark.createDataFrame([(2**62, 1.5), (2**62, None), (2**62, 2.0), (None, None)], "id long, x double")
    assert sorted(map(tuple, column_report(df, "t").collect())) == [("t", "id", 4, 1, 3.0 * 2**62), ("t", "x", 4, 2, 3.5)]


def test_first_rows(spark):
    df = spark.range(100).select((F.col("id") * 7 % 100).alias("k"))
    assert [r.k for r in first_rows(df, ["k"], 3).collect()] == [0, 1, 2]
