"""SQL fragments shared by the reference queries of the plans.

The reference queries restate each job in plain SQL over the raw feed
tables, independently of the DataFrame code, and are run on a second engine
by the tests.
"""

# An activity feed's patient number as linking text: integers written in
# decimal, 1-9 digit values left-padded with zeros to ten, others kept.
def repaired_number(column: str = "nhs_number") -> str:
    """SQL for an activity number as linking text (1-9 digits left-padded to ten)."""
    text = f"CAST({column} AS VARCHAR)"
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,9}}') "
            f"THEN lpad({text}, 10, '0') ELSE {text} END")


def yyyymmdd(column: str) -> str:
    """SQL for the integer yyyymmdd key of a date or timestamp column."""
    return f"CAST(year({column}) * 10000 + month({column}) * 100 + day({column}) AS INTEGER)"


PATIENT_KEYS = """
    SELECT *, CAST(row_number() OVER (ORDER BY patient_id) AS BIGINT) AS patient_key
    FROM patients
"""


def valid_number(column: str = "nhs_number") -> str:
    """True when ``column`` is ten digits whose last is the modulus-11 check."""
    digit = lambda i: f"TRY_CAST(substr({column}, {i}, 1) AS INTEGER)"
    total = " + ".join(f"{w} * {digit(i)}" for i, w in enumerate(range(10, 1, -1), start=1))
    check = f"(11 - (({total}) % 11))"
    return (f"COALESCE(length({column}) = 10 AND regexp_full_match({column}, '[0-9]{{10}}') "
            f"AND (CASE WHEN {check} = 11 THEN 0 ELSE {check} END) = {digit(10)}, false)")


def percent(numerator: str, denominator: str) -> str:
    """SQL for 100 * numerator / denominator, null when the denominator is 0."""
    return f"CAST({numerator} AS DOUBLE) * 100.0 / NULLIF(CAST({denominator} AS DOUBLE), 0)"


PATIENT_COLUMNS = (
    "patient_id", "nhs_number", "title", "first_name", "last_name", "date_of_birth", "age",
    "gender", "ethnicity", "address_line1", "city", "postcode", "phone", "email",
    "gp_practice_code", "gp_practice_name", "registration_date", "is_active", "nok_name",
    "nok_relationship", "nok_phone", "created_date", "last_updated")
