"""Exact rounding of ratios of integers.

Averages and percentages are ratios of integer sums and counts.  Rounding
the double quotient can go the wrong way at a tie (1.005 is stored just
below the tie), so both rules work on the integers and return a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(a: Column, b: Column) -> Column:
    """Integer floor division for a >= 0, b > 0, exact while the quotient fits a double."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_half_away(num, den, digits: int = 2, scale: int = 1) -> Column:
    """round(scale * num / den, digits), halves away from zero; NULL when den is 0 or NULL.

    num and den are integer columns."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    p = 10 ** digits
    a = F.abs(num.cast("long")) * F.lit(2 * p * scale)
    d = den.cast("long")
    q = _floor_div(a + d, d * 2)
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(d > 0, signed / F.lit(float(p)))


def ratio_half_even(num, den, digits: int = 1, scale: int = 1) -> Column:
    """round(scale * num / den, digits), halves to even; NULL when den is 0 or NULL."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    p = 10 ** digits
    a = F.abs(num.cast("long")) * F.lit(p * scale)
    d = den.cast("long")
    q = _floor_div(a, d)
    r2 = F.pmod(a, d) * 2
    up = (r2 > d) | ((r2 == d) & (F.pmod(q, F.lit(2)) == 1))
    q = q + F.when(up, 1).otherwise(0)
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(d > 0, signed / F.lit(float(p)))


def mean_half_away(total, count, digits: int = 2) -> Column:
    """A mean of integers rounded half away from zero (NULL when count is 0)."""
    return ratio_half_away(total, count, digits)


# The same rules as SQL text (for reference queries in other engines).
def sql_half_away(num: str, den: str, digits: int = 2, scale: int = 1) -> str:
    p = 10 ** digits
    return (f"(CASE WHEN ({den}) > 0 THEN sign({num}) * ((({2 * p * scale}) * abs({num}) + ({den})) "
            f"// (2 * ({den}))) / {float(p)} END)")


def sql_half_even(num: str, den: str, digits: int = 1, scale: int = 1) -> str:
    p = 10 ** digits
    a = f"({p * scale} * abs({num}))"
    q = f"({a} // ({den}))"
    r2 = f"(2 * ({a} % ({den})))"
    return (f"(CASE WHEN ({den}) > 0 THEN sign({num}) * ({q} + CASE WHEN {r2} > ({den}) OR "
            f"({r2} = ({den}) AND {q} % 2 = 1) THEN 1 ELSE 0 END) / {float(p)} END)")
