"""Parsers for the free-text quantities written on prescriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dose written as a number and milligrams, such as "20mg" or "2.5 MG".
_DOSE_MG = r"(?i)^([0-9]+(\.[0-9]+)?) *mg\z"
# A duration written as a whole number of days, such as "14 days" or "1 day".
_DURATION_DAYS = r"^([0-9]+) +days?\z"


def business_id(prefix: str, number: Column | str, width: int,
                suffix: Column | str | None = None) -> Column:
    """``prefix`` + number zero-padded to ``width`` (+ ``_`` + suffix, spaces as ``_``).

    Numbers longer than ``width`` are written in full, never truncated; a
    null number gives a null id.
    """
    n = (F.col(number) if isinstance(number, str) else number).cast("long")
    text = F.when(n.isNotNull(), F.concat(F.lit(prefix), F.format_string(f"%0{width}d", n)))
    if suffix is None:
        return text
    tail = F.col(suffix) if isinstance(suffix, str) else suffix
    return F.concat(text, F.lit("_"), F.replace(tail, F.lit(" "), F.lit("_")))


def dose_mg(dose: Column | str) -> Column:
    """Milligrams of a dose written as a number and ``mg``; null otherwise."""
    text = F.col(dose) if isinstance(dose, str) else dose
    return F.when(text.rlike(_DOSE_MG),
                  F.regexp_extract(text, _DOSE_MG, 1).try_cast("double"))


def duration_days(duration: Column | str) -> Column:
    """Days of a duration written as an integer and ``day``/``days``; null otherwise."""
    text = F.col(duration) if isinstance(duration, str) else duration
    return F.when(text.rlike(_DURATION_DAYS),
                  F.regexp_extract(text, _DURATION_DAYS, 1).try_cast("int"))
