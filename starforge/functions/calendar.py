"""Calendar attributes of a date, as built-in Spark expressions.

Names are English, as the reports print them.  ``date_format`` formats with
Spark's fixed US locale, so the names do not depend on the machine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: English day names, Monday first: the order of the weekday report.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

#: Labels of the day-type report: weekend days, then all other days.
WEEKEND_LABEL = "Fin de Semana"
WEEKDAY_LABEL = "Día de Semana"


def date_key(d: Column) -> Column:
    """The date as the integer yyyymmdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(key: Column) -> Column:
    """Inverse of :func:`date_key`."""
    return F.make_date((key / 10000).cast("int"), ((key / 100) % 100).cast("int"), (key % 100).cast("int"))


def quarter_label(d: Column) -> Column:
    """'Q1' to 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def month_name(d: Column) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English day name, e.g. 'Monday'."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday (``dayofweek`` gives Sunday 1, Saturday 7)."""
    return F.dayofweek(d).isin(1, 7)


def calendar_columns(d: Column) -> list[Column]:
    """The calendar dimension's columns for the date ``d``, in stored order."""
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        quarter_label(d).alias("quarter"),
        month_name(d).alias("month"),
        F.month(d).cast("int").alias("month_number"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        day_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    ]


def weekday_position(day: Column) -> Column:
    """1 for Monday ... 7 for Sunday; 0 for anything else."""
    return F.coalesce(F.array_position(F.array(*[F.lit(n) for n in WEEKDAYS]), day), F.lit(0))


def day_type(weekend: Column) -> Column:
    """Weekend label when the flag is true, the weekday label otherwise."""
    return F.when(weekend, F.lit(WEEKEND_LABEL)).otherwise(F.lit(WEEKDAY_LABEL))
