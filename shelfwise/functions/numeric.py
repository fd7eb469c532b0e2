"""Exact decimal arithmetic for report averages.

Report averages are exact quotients rounded to two decimals with halves away
from zero. Averaging a decimal column, or dividing and then rounding, can round
twice; working in integer hundredths cannot.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: Column, count: Column, precision: int = 20) -> Column:
    """``total / count`` rounded to 2 decimals, halves away from zero.

    Both inputs are integral. The result is ``decimal(precision, 2)``, NULL when
    ``count`` is 0 or NULL. The quotient is taken in exact integer hundredths:
    ``(200 * |total| + count) div (2 * count)``.
    """
    s = total.cast("long")
    n = count.cast("long")
    hundredths = F.call_function("div", F.abs(s) * 200 + n, n * 2)
    signed = F.when(s < 0, -hundredths).otherwise(hundredths)
    return F.when(n > 0, (signed.cast("decimal(19,0)") * F.lit(Decimal("0.01"))).cast(f"decimal({precision},2)"))
