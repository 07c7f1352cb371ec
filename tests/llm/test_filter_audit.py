"""Filter orders against DuckDB SQL and against applying the filters one by one."""

import itertools
from collections import Counter

import pytest

from switchboard.llm import filter_audit
from tests.conftest import assert_same_rows, duck_query, table_root


def test_matches_duckdb_sql(spark):
    root = table_root("sf0.01")
    found = filter_audit.document_filter_interactions(spark, root).toPandas()
    assert_same_rows(found, duck_query(filter_audit.FILTER_INTERACTIONS_SQL, root))


PLAIN = " ".join(f"w{i}" for i in range(60))
ROWS = [  # made-up texts: doc_id, text, source and what each fails
    (1, PLAIN, "a", ""), (2, PLAIN, "a", "E"), (3, PLAIN, None, "E"), (None, PLAIN, "b", ""), (1, PLAIN, "a", ""),
    (4, "word " * 50, "a", "B"), (5, "", "b", "A"), (6, None, "b", "AE"), (7, " \n", "b", "A"),
    (8, PLAIN + " X" * 40, "a", "BC"), (9, PLAIN + " |", "b", "D"), (10, "A# " * 10, "b", "ABCD"),
]


def test_small_tables_match_applying_the_filters(spark):
    docs = spark.createDataFrame([row[:3] for row in ROWS], "doc_id long, text string, source string")
    docs = docs.selectExpr("*", "1 AS mask", "2 AS part", "3 AS good").repartition(3)
    labels = spark.createDataFrame([(2, 1, 0), (8, 1, 1), (8, 0, 1), (9, None, 1)], "doc_id long, quality int, toxic int")
    counts = filter_audit.failure_counts(docs, labels)
    found = {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in filter_audit.filter_interactions(counts, "ABCDE").collect()}
    expected, shapley = {}, Counter()
    for part in ("", "a", "b"):
        for order in itertools.permutations("ABCDE"):
            left = [row for row in ROWS if (row[2] or "") == part]
            for step, letter in enumerate(order, 1):
                fails = [row for row in ROWS if (row[2] or "") == part and letter in row[3]]
                removed = [row for row in left if letter in row[3]]
                left = [row for row in left if letter not in row[3]]
                shapley[part, letter] += len(removed)
                expected[part, "".join(order), step] = (
                    len(left), len(removed), len(fails) - len(removed), sum(row[3] == letter for row in fails),
                    sum(row[0] in (2, 8) for row in removed), sum(row[0] in (8, 9) for row in removed))
    assert found == {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in expected.items()}


@pytest.mark.parametrize("letters", ["A", "ABC"])
def test_other_numbers_of_filters_and_empty_tables(spark, letters):
    counts = spark.createDataFrame([("p", 1, 5, 2, 0)], "part string, mask int, documents long, good long, toxic long")
    found = filter_audit.filter_interactions(counts, letters).where(f"filter_order = '{letters}' AND step = 1").collect()
    assert [tuple(row) for row in found] == [("p", letters, 1, 0, 5, 0, 5, 2, 0, 5 * {1: 1, 3: 6}[len(letters)])]
    assert filter_audit.filter_interactions(counts.limit(0), letters).count() == 0
