"""Exact decimal rounding of integer ratios.

Percentages and per-unit ratios are rounded half away from zero from their
integer parts, so no intermediate floating point value can tip a tie:
``n / d`` to ``k`` places is ``(2 * |n| * 10^k + |d|) div (2 * |d|) / 10^k``
with the sign applied afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs, exact below 2^53."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def _rounded_units(num: Column, den: Column, places: int) -> Column:
    scale = 10**places
    n = F.abs(num.cast("bigint"))
    d = F.abs(den.cast("bigint"))
    units = _int_div(n * F.lit(2 * scale) + d, d * F.lit(2))
    negative = (num < 0) != (den < 0)
    return (
        F.when(den == 0, F.lit(None).cast("bigint"))
        .when(negative, -units)
        .otherwise(units)
    )


def ratio_half_up(num: Column, den: Column, places: int = 1, times: int = 1) -> Column:
    """``num * times / den`` rounded half away from zero to ``places``, as double.

    NULL when either side is NULL or the denominator is 0.
    """
    units = _rounded_units(num.cast("bigint") * F.lit(times), den, places)
    return (units / F.lit(10**places)).cast("double")


def pass_rate(checked: Column, failed: Column) -> Column:
    """``(1 - failed / checked) * 100`` to 2 places as decimal(5,2); 100 on empty input."""
    units = _rounded_units((checked - failed) * F.lit(100), checked, 2)
    rate = (units.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")
    return F.when(checked == 0, F.lit(100).cast("decimal(5,2)")).otherwise(rate)


def ratio_half_up_sql(num: str, den: str, places: int = 1, times: int = 1) -> str:
    """SQL text of :func:`ratio_half_up` for expressions given as SQL text."""
    scale = 10**places
    n, d = f"CAST(({num}) * {times} AS BIGINT)", f"CAST(({den}) AS BIGINT)"
    units = f"((2 * abs({n}) * {scale} + abs({d})) div (2 * abs({d})))"
    signed = f"CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{units} ELSE {units} END"
    return f"CASE WHEN {d} = 0 THEN CAST(NULL AS DOUBLE) ELSE CAST({signed} AS DOUBLE) / {scale} END"


def pass_rate_sql(checked: str, failed: str) -> str:
    """SQL text of :func:`pass_rate` for expressions given as SQL text."""
    t = f"CAST(({checked}) AS BIGINT)"
    units = f"((2 * ({t} - CAST(({failed}) AS BIGINT)) * 100 * 100 + {t}) div (2 * {t}))"
    rate = f"CAST(CAST({units} AS DECIMAL(20,0)) / 100 AS DECIMAL(5,2))"
    return f"CASE WHEN {t} = 0 THEN CAST(100 AS DECIMAL(5,2)) ELSE {rate} END"
