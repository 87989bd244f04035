"""Scalar column functions of the reports, all built-in Spark expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The platform keeps 10% of every sale.
COMMISSION_RATE = Decimal("0.1")

# Lower bound of every load watermark: the value of an empty load log.
WATERMARK_FLOOR = dt.datetime(1900, 1, 1)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(d: Column | str) -> Column:
    """Calendar month of a date as 'YYYY-MM' (``MM`` is the month; ``mm`` would be minutes)."""
    return F.date_format(col(d), "yyyy-MM")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end``; null when either is null."""
    return F.datediff(col(end), col(start))


def age_years(birthday: Column | str, as_of: dt.date) -> Column:
    """Whole years from ``birthday`` to ``as_of``.

    The birthday counts once its month and day are reached, so a 29 February
    birthday counts on 1 March in common years.  ``as_of`` is a literal, so the
    comparison folds to one integer test per row.
    """
    b = col(birthday)
    as_of_md = as_of.month * 100 + as_of.day
    not_yet = (F.month(b) * 100 + F.dayofmonth(b)) > F.lit(as_of_md)
    return (F.lit(as_of.year) - F.year(b) - F.when(not_yet, 1).otherwise(0)).cast("int")


def round_ratio(num: Column, den: Column, scale: int, precision: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` and ``den`` are whole numbers (sums and counts), ``den > 0``.  Spark's
    decimal division keeps a bounded number of places and rounds, and a second
    cast would round again; integer division of ``2 * 10^scale * |num| + den`` by
    ``2 * den`` rounds once, exactly, however large the group is.  Long overflow
    raises under ANSI mode rather than returning a wrong value.  A ratio too large
    for the result's type is null, which a mart's constraints refuse.
    """
    n = num.cast("long")
    d = den.cast("long")
    factor = 10**scale
    q = F.call_function("div", F.lit(2 * factor) * F.abs(n) + d, F.lit(2) * d) * F.signum(n).cast("long")
    unit = F.lit(Decimal(1).scaleb(-scale))
    return (q.cast("decimal(38,0)") * unit).try_cast(f"decimal({precision},{scale})")


def platform_fee(total: Column) -> Column:
    """The platform's 10% of a whole-unit total, rounded half away from zero to a whole unit."""
    return F.round(total.cast("decimal(38,0)") * F.lit(COMMISSION_RATE), 0).cast("long")


def net_of_fee(total: Column, precision: int = 15, scale: int = 2) -> Column:
    """What the seller keeps: ``total - total * 0.1``, exact; null if too large for its type."""
    t = total.cast("decimal(36,0)")
    return (t - t * F.lit(COMMISSION_RATE)).try_cast(f"decimal({precision},{scale})")


def median_to(values: Column, precision: int, scale: int) -> Column:
    """Exact interpolated median rounded half away from zero to a decimal.

    ``percentile`` keeps a count per distinct value, which stays small for day
    counts, and merges partial buffers across tasks.  The median of whole
    numbers is a whole or half number, so the double is exact before rounding.
    """
    return F.round(F.percentile(values, F.lit(0.5)), scale).cast(f"decimal({precision},{scale})")


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal built from text, so no time zone can shift it.

    A literal made from a Python datetime goes through the driver's and the
    session's time zones; load stamps and watermarks are zone-free wall times.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
