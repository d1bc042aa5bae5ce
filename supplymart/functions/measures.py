"""Exact KPI arithmetic as Spark Column expressions.

Every KPI is a ratio of integer aggregates.  Rounding a double quotient misses
exact ties (23/80 to one place is 28.8, but the double 28.749999... rounds to
28.7), so the helpers here aggregate integer numerators and denominators and
round the exact rational value half away from zero with integer arithmetic on
``decimal(38,0)``.  The rounded result is then converted to the nearest double.
All expressions stay inside the JVM (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplymart import settings

_WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator: Column | str, denominator: Column | str, places: int, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half away from zero to ``places``, as a double.

    Null when either operand is null or the denominator is 0.  Both operands
    must be whole numbers (counts, sums of integer quantities).
    """
    n = _col(numerator).cast(_WHOLE) * F.lit(scale).cast(_WHOLE)
    d = _col(denominator).cast(_WHOLE)
    sign = F.signum(n) * F.signum(d)
    size = F.nullif(F.abs(d), F.lit(0).cast(_WHOLE))
    doubled = F.abs(n) * F.lit(2 * 10**places).cast(_WHOLE) + size
    step = size * F.lit(2).cast(_WHOLE)
    # floor(doubled / step), computed exactly: the remainder is subtracted first so
    # the decimal division below has an integer result.
    quotient = ((doubled - doubled % step) / step).cast(_WHOLE)
    return (quotient * sign.cast(_WHOLE)).cast("double") / F.lit(float(10**places))


def exact_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded ``numerator / denominator`` as the nearest double; null on a zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def count_true(flag: Column | str) -> Column:
    """Rows whose flag is true; a null flag counts as false."""
    return F.count_if(F.coalesce(_col(flag), F.lit(False)))


def _fine_ratio(numerator: Column, denominator: Column) -> Column:
    """A ratio kept to 18 decimal places, for sums that are rounded once at the end."""
    return F.try_divide(numerator.cast("decimal(38,18)"), denominator.cast(_WHOLE)).cast("decimal(28,18)")


def composite_score(
    on_time: Column,
    shipments: Column,
    received: Column,
    ordered: Column,
    defects: Column,
    inspected: Column,
    lead_time_sum: Column,
    lead_time_count: Column,
    promised_lead_time_days: Column,
    weights: dict[str, int] | None = None,
    ppm_limit: int = settings.SCORE_PPM_LIMIT,
) -> Column:
    """The 0-100 supplier score, rounded to one place, from the unrounded KPI parts.

    score = w_otd * otd + w_fill * fill + w_quality * (1 - least(1, ppm / limit))
            + w_lead * (1 - least(1, lead / promised lead)),
    with missing KPIs counted as 0 and the lead-time term 0 when the promise is 0
    or unknown.  Weights are percentage points (35, 25, 20, 20 by default).
    """
    w = {**settings.SCORE_WEIGHTS, **(weights or {})}
    one = F.lit(1).cast("decimal(28,18)")
    otd = F.coalesce(_fine_ratio(on_time, shipments), F.lit(0))
    fill = F.coalesce(_fine_ratio(received, ordered), F.lit(0))
    # ppm / limit = (10^6 / limit) * defects / inspected
    ppm_share = F.coalesce(_fine_ratio(defects * F.lit(10**6 // ppm_limit), inspected), F.lit(0))
    if 10**6 % ppm_limit:
        ppm_share = F.coalesce(_fine_ratio(defects * F.lit(10**6), inspected * F.lit(ppm_limit)), F.lit(0))
    promised = promised_lead_time_days.cast("bigint")
    mean_share = F.when(lead_time_count > 0, _fine_ratio(lead_time_sum, lead_time_count * promised)).otherwise(
        F.lit(0)
    )
    lead_share = F.when(promised.isNull() | (promised == 0), F.lit(None)).otherwise(mean_share)

    def weight(name: str) -> Column:
        return F.lit(w[name]).cast("decimal(3,0)")

    total = (
        weight("otd") * otd
        + weight("fill") * fill
        + weight("quality") * (one - F.least(one, ppm_share))
        + weight("lead_time") * (one - F.least(one, lead_share.cast("decimal(28,18)")))
    )
    return F.round(F.round(total, 12), 1).cast("double")
