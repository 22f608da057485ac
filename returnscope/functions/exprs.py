"""Column expressions used throughout the library.

All of them are built from Spark SQL functions, so they stay inside
whole-stage code generation; none calls back into Python.

Rounding: business figures are rounded half away from zero to 2 decimals
from their exact value. Rates and money means are computed from exact
integer/decimal numerators and denominators (never through a double or a
6-digit decimal average first), so the rounding sees the true value.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the text timestamps in the order feed.
TS_LAYOUT = "yyyy-MM-dd HH:mm:ss"
MICROS_PER_DAY = 86_400_000_000
# Decimal type for exact comparisons of counts against fractional thresholds.
# Narrower than 38 digits so the comparison's common type keeps the fraction.
COUNT_DECIMAL = "decimal(20,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(c: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC time.

    Other layouts, padded text, zero dates and impossible dates give null.
    The explicit ``+0000`` offset makes the result independent of the session
    time zone.
    """
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" +0000")),
                              F.lit(TS_LAYOUT + " Z"))


def floor_days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``, floored (-12 h gives -1)."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def norm_key(c: Column | str) -> Column:
    """Trim and lower-case text used as a matching key (status, category)."""
    return F.lower(F.trim(_col(c)))


def title_words(c: Column | str) -> Column:
    """``snake_case`` to words with the first letter of each word upper-case
    and the rest lower-case: ``kitchen_appliances_2`` -> ``Kitchen Appliances 2``."""
    return F.initcap(F.regexp_replace(_col(c), "_", " "))


def clean_reason(c: Column | str) -> Column:
    """Trim, collapse inner runs of spaces, then sentence case."""
    squeezed = F.regexp_replace(F.trim(_col(c)), " +", " ")
    return F.concat(F.upper(F.substring(squeezed, 1, 1)),
                    F.lower(F.substring(squeezed, 2, 1 << 30)))


def _as_int(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def _half_up_quotient(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to an integer, exactly.

    ``num`` and ``den`` are integer-valued decimals and ``den`` > 0. The
    quotient is taken of an exact multiple, so no intermediate rounding
    happens.
    """
    a = F.abs(num) * 2 + den
    m = den * 2
    q = (a - a % m) / m
    return F.when(num < 0, -q).otherwise(q)


def pct(num: Column | str, den: Column | str) -> Column:
    """100 * num / den rounded half away from zero to 2 decimals, as double.

    Works on counts and on 2-decimal money sums; null when ``den`` is 0 or null.
    """
    n, d = _col(num), _col(den)
    n100, d100 = _as_int(n * 100), _as_int(d * 100)
    value = _half_up_quotient(n100 * 10000, d100).cast("double") / 100
    return F.when(d != 0, value)


def mean_half_up(total: Column | str, count: Column | str) -> Column:
    """Mean of a 2-decimal money column from its exact sum and count, rounded
    half away from zero to 2 decimals; null when the count is 0."""
    t, n = _col(total), _col(count)
    value = _half_up_quotient(_as_int(t * 100), _as_int(n)).cast("double") / 100
    return F.when(n != 0, value)


def half_up(c: Column | str, digits: int = 2) -> Column:
    """Round half away from zero to ``digits`` decimals and return a double.

    Decimals round exactly. A double is first read as its shortest decimal
    text (the value a user sees), so 4.005 rounds to 4.01.
    """
    return F.round(_col(c).cast("decimal(38,12)"), digits).cast("double")


def price_band(price: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """First-match band label: ``labels[i]`` for ``price < edges[i]``, the last
    label above the last edge. Null price gives null."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    p = _col(price)
    expr = None
    for edge, label in zip(edges, labels[:-1]):
        cond = p < F.lit(Decimal(str(edge)))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(p.isNotNull(), labels[-1])


def risk_tier(returns: Column | str, rows: Column | str,
              high: float = 0.7, medium: float = 0.4) -> Column:
    """Risk tier from exact counts: rate >= high is 'High Risk', >= medium is
    'Medium Risk', otherwise 'Low Risk'. Comparing ``returns >= rows * t`` in
    decimals keeps the bounds exact (a rate of exactly 0.4 is Medium)."""
    r, n = _col(returns).cast(COUNT_DECIMAL), _col(rows).cast(COUNT_DECIMAL)
    hi, med = F.lit(Decimal(str(high))), F.lit(Decimal(str(medium)))
    return (F.when(n.isNull() | (n == 0), F.lit(None).cast("string"))
            .when(r >= n * hi, "High Risk")
            .when(r >= n * med, "Medium Risk")
            .otherwise("Low Risk"))
