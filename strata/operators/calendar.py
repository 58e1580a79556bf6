"""Calendar dimension: one row per day of an inclusive range, built inside Spark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_attributes(d: Column) -> dict[str, Column]:
    """Calendar attributes of a DATE column (ISO week, English names, period flags)."""
    q_start = F.trunc(d, "quarter")
    return {
        "date_surr_id": F.date_format(d, "yyyyMMdd").cast("long"),
        "full_date": d,
        "day_of_month": F.dayofmonth(d),
        "month_of_year": F.month(d),
        "year_of_date": F.year(d),
        "quarter_of_year": F.quarter(d),
        "week_of_year": F.weekofyear(d),
        "day_name": F.date_format(d, "EEEE"),
        "month_name": F.date_format(d, "MMMM"),
        "is_weekend": F.weekday(d) >= 5,
        "is_month_start": F.dayofmonth(d) == 1,
        "is_month_end": d == F.last_day(d),
        "is_quarter_start": d == q_start,
        "is_quarter_end": d == F.date_sub(F.add_months(q_start, 3), 1),
        "is_year_start": (F.month(d) == 1) & (F.dayofmonth(d) == 1),
        "is_year_end": (F.month(d) == 12) & (F.dayofmonth(d) == 31),
    }


def calendar_days(bounds: DataFrame, lo: str, hi: str) -> DataFrame:
    """Days from ``lo`` to ``hi`` (inclusive) of a one-row frame, with their attributes.

    The range expands from a single row; its size is the number of days in the range, not
    the size of the data, so nothing large is built in one task.
    """
    days = bounds.filter(F.col(lo).isNotNull() & F.col(hi).isNotNull()).select(
        F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("interval 1 day"))).alias("d"))
    attrs = day_attributes(F.col("d"))
    return days.select(*[v.alias(k) for k, v in attrs.items()])


def unknown_day(run_ts: dt.datetime) -> dict:
    """The -1 calendar member: 1900-01-01, year 1900, other parts 1, names 'Unknown'."""
    return {"date_surr_id": -1, "full_date": dt.date(1900, 1, 1), "day_of_month": 1,
            "month_of_year": 1, "year_of_date": 1900, "quarter_of_year": 1, "week_of_year": 1,
            "day_name": "Unknown", "month_name": "Unknown", "is_weekend": False,
            "is_month_start": False, "is_month_end": False, "is_quarter_start": False,
            "is_quarter_end": False, "is_year_start": False, "is_year_end": False,
            "insert_dt": run_ts}
