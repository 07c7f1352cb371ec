"""Column-to-Column helpers for the exports' dirty text and for seeded draws.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and are pushed through projections by Catalyst.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text forms accepted by the parsers.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"  # optional minus, digits, optional decimal part
SIGNED_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"  # optional sign, digits, optional decimal part
INTEGER_PATTERN = r"^-?[0-9]+$"  # optional minus and digits
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"  # month/day/four-digit year

MICROS_PER_HOUR = 3_600_000_000
UNIT_BITS = 53


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_number(c: Column | str) -> Column:
    """KPI text such as ``95%``, `` 87 %`` or ``87.25`` as a double (95.0, 87.0, 87.25).

    Every ``%`` and all white space are removed; the rest must be an optional
    minus, digits and an optional decimal part, otherwise the result is NULL.
    """
    stripped = F.regexp_replace(_col(c), r"[%\s]", "")
    return F.when(stripped.rlike(DECIMAL_PATTERN), stripped.cast("double"))


def month_count(c: Column | str) -> Column:
    """Contacts-handled text: a lone ``-`` is 0, a signed integer is itself, else NULL."""
    t = F.trim(_col(c))
    return (
        F.when(t == "-", F.lit(0))
        .when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))
    )


def us_date(c: Column | str) -> Column:
    """``M/d/yyyy`` text (one- or two-digit month and day) as a date; NULL unless a real date."""
    t = F.trim(_col(c))
    return F.when(t.rlike(US_DATE_PATTERN), F.call_function("try_to_date", t, F.lit("M/d/yyyy")))


def lenient_number(c: Column | str) -> Column:
    """Trimmed text that is an optional sign, digits and an optional decimal part, as a double.

    Tokens such as ``NaN``, ``inf``, ``1d``, ``#N/A``, ``NA``, ``-`` and empty
    text are NULL; Spark's own cast would accept the first three.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(SIGNED_DECIMAL_PATTERN), t.cast("double"))


def hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def seeded_unit(seed: int, *cols: Column | str) -> Column:
    """Uniform value in [0, 1) that depends only on ``seed`` and the given values.

    It is a 64-bit xxHash of the seed and the values, so the draw does not
    change with row order, partitioning or cluster size.
    """
    h = F.xxhash64(F.lit(int(seed)), *[_col(c) for c in cols])
    mask = (1 << UNIT_BITS) - 1
    return h.bitwiseAND(F.lit(mask)).cast("double") / float(1 << UNIT_BITS)


def row_sum(cols: list[Column]) -> Column:
    """Sum of columns; NULL as soon as one of them is NULL."""
    return reduce(add, cols)


def nonzero_count(cols: list[Column]) -> Column:
    """Number of columns that are non-zero; NULL counts as zero."""
    return reduce(add, [F.when(c != 0, 1).otherwise(0) for c in cols])


def argmax_index(arr: Column | str) -> Column:
    """Zero-based position of the largest array element; the first wins a tie."""
    a = _col(arr)
    return F.array_position(a, F.array_max(a)) - 1


def argmin_index(arr: Column | str) -> Column:
    """Zero-based position of the smallest array element; the first wins a tie."""
    a = _col(arr)
    return F.array_position(a, F.array_min(a)) - 1
