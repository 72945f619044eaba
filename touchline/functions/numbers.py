"""Goal counts and exactly rounded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_goals(text) -> Column:
    """A goal count written as text ('2', '2.0') to an int, rounding half to even.

    Null, 'NA' and any text that is not a finite number give null.
    """
    value = (F.col(text) if isinstance(text, str) else text).try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(2.0e9))
    return F.when(finite, F.bround(value, 0).cast("int"))


def rounded_ratio(num, den, scale: int, factor: int = 1) -> Column:
    """num * factor / den rounded half away from zero to `scale` places, as a double.

    The arithmetic is exact decimal (23/80 as a percentage is 28.8, 41/40 is 1.03);
    a zero or null denominator gives null.
    """
    n = (F.col(num) if isinstance(num, str) else num).cast("decimal(20,0)") * F.lit(factor)
    d = (F.col(den) if isinstance(den, str) else den).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), scale).cast("double")
