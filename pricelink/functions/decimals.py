"""Exact money arithmetic for prices: half-up rounding at six places.

Amounts are carried as integer counts of millionths (``bigint``) wherever they fit, which
keeps the per-line work in 64-bit integer arithmetic inside generated code; decimal
arithmetic is only the fallback for amounts too large for that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,6)"
MICROS = 1_000_000
# |numerator| below this many millionths keeps 2 * 1e6 * numerator inside a signed long.
_LONG_SAFE = 4_000_000_000_000


def to_money(c: Column) -> Column:
    """Cast to decimal(18,6), rounding half up."""
    return c.cast(MONEY)


def to_micros(money: Column) -> Column:
    """A decimal amount with at most six places as an exact count of millionths."""
    return (money.cast(MONEY) * F.lit(MICROS)).cast("bigint")


def micros_to_money(micros: Column) -> Column:
    """Millionths back to decimal(18,6) (exact for amounts below about 9e9)."""
    return (micros.cast("double") / MICROS).cast(MONEY)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def ratio_micros(num: Column, den: Column, den_factor: Column | None = None) -> Column:
    """num / (den x den_factor) in millionths, rounded half up; NULL on a zero divisor.

    ``num`` and ``den`` are decimal amounts (at most six places), ``den_factor`` a positive
    whole number such as gallons per unit.  Computed exactly: in longs when the amounts
    allow, otherwise in decimals.
    """
    n, d = to_micros(num), to_micros(den)
    if den_factor is not None:
        d = d * den_factor.cast("bigint")
    big = F.abs(n) * MICROS
    fast = F.signum(n).cast("bigint") * _div(big * 2 + F.abs(d), F.abs(d) * 2) * F.signum(d).cast("bigint")
    exact_den = den.cast(MONEY) if den_factor is None else den.cast(MONEY) * den_factor.cast("decimal(5,0)")
    slow = to_micros(num.cast(MONEY) / exact_den)
    return F.when(d != 0, F.when(F.abs(n) < _LONG_SAFE, fast).otherwise(slow))


def mean_half_up(micros_sum: Column, n: Column) -> Column:
    """Mean of values given as a sum of millionths, rounded half up to six places and
    returned as a double; exact integer division floor((2|s| + n) / 2n) with the sign of s."""
    q = _div(F.abs(micros_sum) * 2 + n, n * 2)
    return (F.signum(micros_sum).cast("bigint") * q).cast("double") / MICROS
