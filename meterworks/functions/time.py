"""Instants and UTC calendar bounds."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc


def instant(value: str | datetime) -> datetime:
    """A timezone-aware UTC datetime from ISO text such as ``2026-06-30T18:30:00Z``."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    return datetime.fromisoformat(value.replace("Z", "+00:00")).astimezone(UTC)


def ts_lit(value: str | datetime) -> Column:
    return F.lit(instant(value))


def month_start(value: str | datetime) -> datetime:
    t = instant(value)
    return t.replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def add_months(t: datetime, n: int) -> datetime:
    m = t.month - 1 + n
    return t.replace(year=t.year + m // 12, month=m % 12 + 1)


def previous_month(as_of: str | datetime) -> tuple[datetime, datetime]:
    """``[start, end)`` of the UTC calendar month before the month of ``as_of``."""
    end = month_start(as_of)
    return add_months(end, -1), end


def last_complete_hour(as_of: str | datetime) -> datetime:
    """``date_trunc('hour', as_of - 1 hour)``."""
    t = instant(as_of) - timedelta(hours=1)
    return t.replace(minute=0, second=0, microsecond=0)


def month_of(col: Column) -> Column:
    """First instant of the UTC month of a timestamp column."""
    return F.date_trunc("MONTH", col)


def months_covering(start: Column, end: Column) -> Column:
    """Array of month starts that the half-open range ``[start, end)`` touches."""
    last = F.date_trunc("MONTH", end - F.expr("INTERVAL 1 MICROSECOND"))
    return F.when(end > start, F.sequence(F.date_trunc("MONTH", start), last,
                                          F.expr("INTERVAL 1 MONTH"))
                  ).otherwise(F.array().cast("array<timestamp>"))


def billing_months(first: str | datetime, last: str | datetime) -> list[datetime]:
    """Month starts from the month of ``first`` to the month of ``last``, inclusive."""
    out, t, stop = [], month_start(first), month_start(last)
    while t <= stop:
        out.append(t)
        t = add_months(t, 1)
    return out
