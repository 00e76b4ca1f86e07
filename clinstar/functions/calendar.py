"""Date and time expressions used by the warehouse and the derived measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(value: Column | str) -> Column:
    """Integer ``yyyymmdd`` of a date or timestamp; null when the value is null."""
    v = _col(value)
    return (F.year(v) * 10000 + F.month(v) * 100 + F.dayofmonth(v)).cast("int")


def day_number(value: Column | str) -> Column:
    """``yyyymmdd`` as a plain integer, for calendar comparisons."""
    return date_key(value)


def completed_years(birth: Column | str, as_of: dt.date) -> Column:
    """Completed years from ``birth`` to ``as_of``, comparing (month, day).

    The difference of ``yyyymmdd`` integers, floor-divided by 10,000, turns
    over exactly on the anniversary; a 29 February birthday turns over on
    1 March in other years.  Negative when born after ``as_of``.
    """
    as_of_key = as_of.year * 10000 + as_of.month * 100 + as_of.day
    diff = F.lit(as_of_key) - date_key(birth)
    return F.floor(diff / F.lit(10000)).cast("int")


def month_start(value: Column | str) -> Column:
    """First day of the value's month, as a DATE."""
    return F.trunc(F.to_date(_col(value)), "month")


def at_time_of_day(day: Column | str, hhmm: Column | str) -> Column:
    """Timestamp of ``day`` at an ``HH:MM`` text time; null when malformed."""
    text = _col(hhmm)
    well_formed = text.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z")
    d = _col(day)
    return F.when(
        well_formed,
        F.make_timestamp_ntz(
            F.year(d), F.month(d), F.dayofmonth(d),
            F.substring(text, 1, 2).cast("int"), F.substring(text, 4, 2).cast("int"),
            F.lit(0)))


def whole_units_between(unit: str, start: Column | str, end: Column | str) -> Column:
    """Whole ``unit`` periods from start to end, truncated toward zero."""
    return F.timestamp_diff(unit, _col(start), _col(end))
