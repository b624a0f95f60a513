"""Exact decimal arithmetic for money, distances and means.

Amounts arrive as doubles holding values written with a few decimal places
(153.13 rupees, 4.29 km). Summing the doubles makes results depend on the
summation order and on binary representation error, so two engines, or two
runs with different partitioning, can disagree in the last cent. Here every
amount is summed as the decimal it was written as, and a mean or ratio is
rounded half-up with integer arithmetic, so the result is the exact rational
value rounded once. Amounts that no such decimal holds (infinity, 1e18 and
more, more than six places) are added up as doubles beside the others, so
none is left out.

Values are given as SQL text, such as a column name: one call into the JVM
builds each expression, and the optimizer gets a small tree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.functions.columns import as_column

# Exact representation for amounts: 18 integer digits and 6 decimal places.
# Summed, it becomes decimal(34,6) in Spark.
AMOUNT_TYPE = "DECIMAL(24,6)"
_UNIT = 10**6

# Values written with at most two decimals and below this magnitude take a
# fast path in whole cents held in 64-bit integers and doubles; every
# intermediate stays below 2**53, so the fast path is as exact as the
# decimal one, which handles all other values.
FAST_LIMIT = 1e10


def half_up_sql(num: str, den: str, places: int) -> str:
    """SQL text of `half_up_div` for two SQL operands (column references
    or aggregate expressions)."""
    n = f"CAST(CAST(abs({num}) AS DECIMAL(38,6)) * {_UNIT} AS DECIMAL(38,0))"
    d = f"CAST(CAST({den} AS DECIMAL(38,6)) * {_UNIT} AS DECIMAL(38,0))"
    x = f"({n} * {2 * 10**places} + {d})"
    y = f"({d} * 2)"
    return (
        f"CASE WHEN {d} > 0 THEN signum({num}) * "
        f"(CAST(({x} - pmod({x}, {y})) / {y} AS DOUBLE) / {float(10**places)!r}D) END"
    )


def half_up_div(numerator, denominator, places: int = 2) -> Column:
    """numerator / denominator rounded half-up (away from zero) to `places`
    decimals, as a double; NULL when the denominator is NULL or not positive.

    Both sides must be exact numbers (decimals with at most 6 places, or
    integers). The quotient is computed as an integer division of scaled
    integers, so it is never rounded twice, whatever the group size.
    """
    if isinstance(numerator, str) and isinstance(denominator, str):
        return F.expr(half_up_sql(numerator, denominator, places))
    num = as_column(numerator)
    den = as_column(denominator)
    n = (F.abs(num).cast("decimal(38,6)") * F.lit(_UNIT)).cast("decimal(38,0)")
    d = (den.cast("decimal(38,6)") * F.lit(_UNIT)).cast("decimal(38,0)")
    x = n * F.lit(2 * 10**places) + d
    y = d * F.lit(2)
    q = (x - F.pmod(x, y)) / y
    return F.when(d > 0, F.signum(num) * (q.cast("double") / F.lit(float(10**places))))


def _in_cents(c: str) -> str:
    return f"(abs({c}) < {FAST_LIMIT!r}D AND rint({c} * 100D) / 100D = {c})"


def _as_written(c: str) -> str:
    """True if a decimal holds the value; NaN, infinity and NULL give false."""
    return f"coalesce(CAST(try_cast({c} AS {AMOUNT_TYPE}) AS DOUBLE) = {c}, false)"


def _sum_sql(c: str) -> str:
    cents = f"sum(CASE WHEN {_in_cents(c)} THEN CAST(rint({c} * 100D) AS BIGINT) END)"
    others = f"sum(CASE WHEN NOT {_in_cents(c)} AND {_as_written(c)} THEN try_cast({c} AS {AMOUNT_TYPE}) END)"
    total = f"CAST(coalesce({cents}, 0) AS DECIMAL(38,0)) / 100 + coalesce({others}, CAST(0 AS {AMOUNT_TYPE}))"
    return f"CASE WHEN {_count_sql(c)} > 0 THEN {total} END"


def _rest_sql(c: str) -> str:
    return f"sum(CASE WHEN NOT {_in_cents(c)} AND NOT isnan({c}) AND NOT {_as_written(c)} THEN {c} END)"


def _count_sql(c: str) -> str:
    return f"count(CASE WHEN NOT isnan({c}) THEN {c} END)"


def sum_parts(value: str, name: str) -> list[Column]:
    """Aggregates: what sums and means of a double column are made of, NULL and
    NaN left out. `name`_sum is the exact sum as a decimal, `name`_rest the sum
    of the values that no decimal holds (NULL if there are none) and `name`_n
    the number of values. Each adds up over groups."""
    parts = {"sum": _sum_sql(value), "rest": _rest_sql(value), "n": _count_sql(value)}
    return [F.expr(sql).alias(f"{name}_{part}") for part, sql in parts.items()]


def _rounded_sum_sql(total: str, rest: str, places: int) -> str:
    return (
        f"CASE WHEN {rest} IS NULL THEN CAST(round({total}, {places}) AS DOUBLE) "
        f"ELSE round(CAST({total} AS DOUBLE) + {rest}, {places}) END"
    )


def _rounded_mean_sql(total: str, rest: str, n: str, places: int) -> str:
    return (
        f"CASE WHEN {rest} IS NULL THEN {half_up_sql(total, n, places)} "
        f"ELSE round((CAST({total} AS DOUBLE) + {rest}) / {n}, {places}) END"
    )


def sum_of_parts(name: str, places: int = 2) -> Column:
    """The sum held by the columns of `sum_parts`, rounded half-up."""
    return F.expr(_rounded_sum_sql(f"{name}_sum", f"{name}_rest", places))


def mean_of_parts(name: str, places: int = 2) -> Column:
    """The mean held by the columns of `sum_parts`, rounded half-up."""
    return F.expr(_rounded_mean_sql(f"{name}_sum", f"{name}_rest", f"{name}_n", places))


def money_sum(value: str, places: int = 2) -> Column:
    """Aggregate: exact sum of a double column, rounded half-up."""
    return F.expr(_rounded_sum_sql(_sum_sql(value), _rest_sql(value), places))


def money_mean(value: str, places: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL, non-NaN values, rounded half-up."""
    return F.expr(_rounded_mean_sql(_sum_sql(value), _rest_sql(value), _count_sql(value), places))


def plain_sum(value: str) -> Column:
    """Aggregate: the sum of a double column, converted to double once and not
    rounded."""
    return F.expr(f"CAST({_sum_sql(value)} AS DOUBLE) + coalesce({_rest_sql(value)}, 0D)")


def plain_mean(value: str) -> Column:
    """Aggregate: `plain_sum` over the number of values."""
    return F.try_divide(plain_sum(value), F.expr(_count_sql(value)).cast("double"))


def ratio_half_up(numerator: str, denominator: str, places: int = 2) -> Column:
    """Row-wise numerator / denominator of two doubles, computed from their
    written values and rounded half-up; NULL unless the denominator is
    positive and both are numbers."""
    a, b, scale = numerator, denominator, float(10**places)
    fast = (
        f"signum({a}) * FLOOR(({2 * scale!r}D * abs(rint({a} * 100D)) + rint({b} * 100D))"
        f" / (2D * rint({b} * 100D))) / {scale!r}D"
    )
    decimals = half_up_sql(f"try_cast({a} AS {AMOUNT_TYPE})", f"try_cast({b} AS {AMOUNT_TYPE})", places)
    return F.expr(
        f"CASE WHEN NOT {b} > 0 OR isnan({a}) OR isnan({b}) THEN NULL "
        f"WHEN {_in_cents(a)} AND {_in_cents(b)} THEN {fast} "
        f"WHEN {_as_written(a)} AND {_as_written(b)} THEN {decimals} "
        f"WHEN {b} > 0 THEN round({a} / {b}, {places}) END"
    )


def whole_seconds(minutes: str) -> str:
    """SQL text: the whole number of seconds behind a duration in minutes that
    was computed as seconds / 60."""
    return f"CAST(round({minutes} * 60D) AS BIGINT)"


def minutes_mean(minutes: str, places: int = 2) -> Column:
    """Aggregate: exact mean of durations in minutes (seconds / 60), rounded
    half-up: the sum of whole seconds over 60 times the count."""
    secs = whole_seconds(minutes)
    return F.expr(half_up_sql(f"sum({secs})", f"(count({secs}) * 60)", places))


def percent_half_up(part, whole, places: int = 2) -> Column:
    """100 * part / whole, rounded half-up; NULL when whole is 0."""
    return half_up_div(as_column(part) * F.lit(100), whole, places)
