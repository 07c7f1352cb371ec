"""Nearest customers by a distance whose column roles come from the table."""

from __future__ import annotations

import pytest
from switchboard.plans import lookalikes
from tests.conftest import assert_same_rows, duck_query, table_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, scale):
    root = table_root(scale)
    assert_same_rows(lookalikes.lookalike_customers(spark, root).toPandas(), duck_query(lookalikes.LOOKALIKE_CUSTOMERS_SQL, root))
