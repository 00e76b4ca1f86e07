"""Patient number expressions: the modulus-11 check and number repair.

A patient number is ten digits; the tenth is a check digit over the first
nine, weighted 10 down to 2.  With ``s`` the weighted sum, the check value is
``11 - (s mod 11)``; 11 is written as 0 and 10 is never issued.  Equivalently
the tenth digit must equal ``(-s) mod 11``, which can only be 0-9 for a valid
number.

Everything here is a native Column expression, so it runs inside
whole-stage code generation and never raises on dirty text: digits are read
with ``ascii`` arithmetic instead of casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of digits 1..9 of a patient number.
CHECK_WEIGHTS = (10, 9, 8, 7, 6, 5, 4, 3, 2)

_TEN_DIGITS = r"^[0-9]{10}\z"
_NINE_DIGIT_STEM = r"^[0-9]{9}"
_SHORT_DIGITS = r"^[0-9]{1,9}\z"


def _digit(text: Column, position: int) -> Column:
    return F.ascii(F.substring(text, position, 1)) - F.lit(48)


def weighted_sum(text: Column) -> Column:
    """Weighted sum of characters 1-9, assuming they are digits."""
    total = None
    for position, weight in enumerate(CHECK_WEIGHTS, start=1):
        term = _digit(text, position) * F.lit(weight)
        total = term if total is None else total + term
    return total


def number_is_valid(number: Column | str) -> Column:
    """True exactly when ``number`` is ten ASCII digits with a correct check digit.

    Null, empty, spaced, decimal or non-digit values give false, never null.
    """
    text = F.col(number) if isinstance(number, str) else number
    shape_ok = (F.length(text) == 10) & text.rlike(_TEN_DIGITS)
    check_ok = F.pmod(-weighted_sum(text), F.lit(11)) == _digit(text, 10)
    return F.coalesce(shape_ok & check_ok, F.lit(False))


def check_digit(stem: Column | str) -> Column:
    """Check digit (0-9) for a nine-digit stem; null when the check value is 10."""
    text = F.col(stem) if isinstance(stem, str) else stem
    value = F.pmod(-weighted_sum(text), F.lit(11))
    return F.when(text.rlike(_NINE_DIGIT_STEM) & (value < 10), value)


def complete_number(stem: Column | str) -> Column:
    """Stem followed by its check digit, or null when no valid number exists."""
    text = F.col(stem) if isinstance(stem, str) else stem
    return F.concat(text, check_digit(text).cast("string"))


def repair_number(number: Column | str) -> Column:
    """Restore leading zeros lost when a system stored the number as an integer.

    Text of one to nine ASCII digits is left-padded with zeros to ten
    characters; anything else (ten digits, longer values, spaces, letters)
    is kept as written, and null stays null.  Integers are first written in
    decimal.  ``lpad`` alone would truncate longer values, hence the guard.
    """
    text = F.col(number) if isinstance(number, str) else number
    text = text.cast("string")
    return F.when(text.rlike(_SHORT_DIGITS), F.lpad(text, 10, "0")).otherwise(text)
