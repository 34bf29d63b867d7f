"""Time and ranking expressions over ``TIMESTAMP_NTZ`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero), as BIGINT."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def hours_between(start, end) -> Column:
    return seconds_between(start, end) / F.lit(3600.0)


def month_start(ts) -> Column:
    """First day of the month of ``ts`` as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def quarter_hour_floor(ts) -> Column:
    """``ts`` rounded down to the quarter hour, staying ``TIMESTAMP_NTZ``."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.floor(F.minute(t) / 15) * 15, F.lit(0))


def medal(rank) -> Column:
    """Medal name of a podium rank: gold, silver, bronze; null beyond three."""
    r = _col(rank)
    return (F.when(r == 1, F.lit("gold"))
             .when(r == 2, F.lit("silver"))
             .when(r == 3, F.lit("bronze")))


def exact_sum(c) -> Column:
    """Sum of a DOUBLE money column computed in DECIMAL(38, 9), returned as DOUBLE.

    Decimal addition does not depend on the order rows arrive in, so totals are
    identical across partitionings and task retries, unlike a floating sum.
    """
    return F.sum(_col(c).cast("decimal(38,9)")).cast("double")
