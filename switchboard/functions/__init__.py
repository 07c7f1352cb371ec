"""Column functions: lenient parsing of exported text, seeded draws, hours."""

from switchboard.functions.columns import (
    argmax_index,
    argmin_index,
    hour_start,
    lenient_number,
    month_count,
    nonzero_count,
    percent_number,
    row_sum,
    seeded_unit,
    us_date,
)

__all__ = [
    "argmax_index",
    "argmin_index",
    "hour_start",
    "lenient_number",
    "month_count",
    "nonzero_count",
    "percent_number",
    "row_sum",
    "seeded_unit",
    "us_date",
]
