"""Column-level helpers shared by the reports: clocks, lookbacks, ratios and ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numbering import number_rows

UTC = dt.timezone.utc


def utc_instant(value) -> dt.datetime:
    """Turn an ISO string or a datetime (naive means UTC) into an aware UTC datetime; None means now."""
    if value is None:
        return now_utc()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)


def now_utc() -> dt.datetime:
    return dt.datetime.now(UTC)


def ts_lit(value) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.lit(utc_instant(value))


def in_window(
    col: str | Column,
    as_of,
    *,
    days: float = 0,
    hours: float = 0,
    minutes: float = 0,
    strict_lower: bool = False,
) -> Column:
    """``as_of - span <= col <= as_of`` (``<`` on the lower side when strict).

    Bounds are literals, so the predicate reaches the Parquet scan as a pushed filter.
    """
    c = F.col(col) if isinstance(col, str) else col
    end = utc_instant(as_of)
    start = end - dt.timedelta(days=days, hours=hours, minutes=minutes)
    lower = c > F.lit(start) if strict_lower else c >= F.lit(start)
    return lower & (c <= F.lit(end))


def percent(num: Column, den: Column) -> Column:
    """``num / den * 100`` as a double, 0 when the denominator is 0 or null."""
    return F.when(den > 0, num.cast("double") / den * F.lit(100.0)).otherwise(F.lit(0.0))


def fraction(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or null."""
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def relative_change(cur: Column, prev: Column) -> Column:
    """Percent change; 100 when growing from zero, 0 when both are zero."""
    return (
        F.when(prev != 0, (cur - prev).cast("double") / prev * F.lit(100.0))
        .when(cur > 0, F.lit(100.0))
        .otherwise(F.lit(0.0))
    )


def top_k(df: DataFrame, order: list[Column], limit: int | None, rank_col: str = "rank") -> DataFrame:
    """Global top-k with a 1-based rank; all rows, numbered in many tasks, without a limit.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps
    its own k best rows and only those reach the final merge, so the ranking
    window afterwards sees at most k rows.
    """
    if limit is None:
        return number_rows(df, order, rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))
    limited = df.orderBy(*order).limit(limit)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, keys: list[str], order: list[Column], limit: int | None, rank_col: str = "rank"
) -> DataFrame:
    """1-based rank within each group, keeping the first ``limit`` rows (all when None)."""
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int"))
    return ranked if limit is None else ranked.where(F.col(rank_col) <= limit)
