"""Declared schemas of the source feeds and code lists.

Feeds are never read with schema inference: inference turns ten-digit
patient numbers into integers and drops their leading zeros, and it costs a
full pass over the files.  Each feed has one declared schema per physical
format because the systems write them differently: the encounter system
emits the patient number as a JSON number (read as text from JSON, as a
64-bit integer from Parquet), and the appointment system writes whole-minute
waits as ``12.0``, so they are read as doubles and typed afterwards.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

PATIENTS_DDL = """
patient_id STRING, nhs_number STRING, title STRING, first_name STRING, last_name STRING,
date_of_birth DATE, age INT, gender STRING, ethnicity STRING, address_line1 STRING,
city STRING, postcode STRING, phone STRING, email STRING, gp_practice_code STRING,
gp_practice_name STRING, registration_date DATE, is_active BOOLEAN, nok_name STRING,
nok_relationship STRING, nok_phone STRING, created_date DATE, last_updated DATE
"""

_ENCOUNTERS_DDL = """
encounter_id STRING, nhs_number {number}, encounter_date TIMESTAMP_NTZ, encounter_type STRING,
department STRING,
primary_diagnosis STRUCT<icd10_code: STRING, description: STRING>,
secondary_diagnoses ARRAY<STRUCT<code: STRING, description: STRING>>,
medications ARRAY<STRUCT<medication: STRING, dose: STRING, frequency: STRING, duration: STRING>>,
clinical_note STRING,
vitals STRUCT<blood_pressure_systolic: INT, blood_pressure_diastolic: INT, heart_rate: INT,
              temperature: DOUBLE, oxygen_saturation: INT>,
lab_tests_ordered ARRAY<STRING>, disposition STRING, length_of_stay_days INT,
discharge_date TIMESTAMP_NTZ, clinician_id STRING, created_timestamp TIMESTAMP_NTZ
"""

# Typed (landed) form: the number is repaired to ten-digit text.
ENCOUNTERS_DDL = _ENCOUNTERS_DDL.format(number="STRING")
# Parquet extracts keep the source system's integer.
ENCOUNTERS_PARQUET_DDL = _ENCOUNTERS_DDL.format(number="BIGINT")

LAB_RESULTS_DDL = """
test_id STRING, nhs_number STRING, test_type STRING, test_component STRING,
order_date TIMESTAMP_NTZ, result_date TIMESTAMP_NTZ, result_value DOUBLE, unit STRING,
reference_range_min DOUBLE, reference_range_max DOUBLE, is_abnormal BOOLEAN, urgency STRING,
specimen_type STRING, status STRING, ordering_clinician STRING, laboratory STRING,
created_timestamp TIMESTAMP_NTZ
"""

_APPOINTMENTS_DDL = """
appointment_id STRING, nhs_number STRING, booking_date TIMESTAMP_NTZ, appointment_date DATE,
appointment_time STRING, appointment_datetime TIMESTAMP_NTZ, appointment_type STRING,
department STRING, specialty STRING, clinician_id STRING, clinician_name STRING,
duration_minutes INT, priority STRING, attendance_status STRING,
actual_arrival_time TIMESTAMP_NTZ, actual_start_time TIMESTAMP_NTZ, actual_end_time TIMESTAMP_NTZ,
wait_time_minutes {wait}, cancellation_reason STRING, reminder_sent BOOLEAN,
reminder_method STRING, location STRING, room_number STRING,
created_timestamp TIMESTAMP_NTZ, last_updated TIMESTAMP_NTZ
"""

# As received: waits are written with a decimal point.
APPOINTMENTS_DDL = _APPOINTMENTS_DDL.format(wait="DOUBLE")
# Typed (landed) form.
APPOINTMENTS_TYPED_DDL = _APPOINTMENTS_DDL.format(wait="INT")

DIAGNOSIS_CODES_DDL = "icd10_code STRING, description STRING"
FORMULARY_DDL = "icd10_code STRING, medication STRING"
LAB_PANELS_DDL = ("test_type STRING, test_component STRING, unit STRING, "
                  "reference_range_min DOUBLE, reference_range_max DOUBLE")

DRUG_INTERACTIONS_DDL = "medication_a STRING, medication_b STRING, severity INT"

FEEDS = ("patients", "encounters", "lab_results", "appointments")
CODE_LISTS = ("diagnosis_codes", "formulary", "lab_panels", "drug_interactions")

# Read schema per feed and physical format.
_READ_DDL = {
    ("patients", "parquet"): PATIENTS_DDL,
    ("patients", "csv"): PATIENTS_DDL,
    ("encounters", "parquet"): ENCOUNTERS_PARQUET_DDL,
    ("encounters", "json"): ENCOUNTERS_DDL,
    ("lab_results", "parquet"): LAB_RESULTS_DDL,
    ("lab_results", "csv"): LAB_RESULTS_DDL,
    ("appointments", "parquet"): APPOINTMENTS_DDL,
    ("appointments", "csv"): APPOINTMENTS_DDL,
    ("diagnosis_codes", "parquet"): DIAGNOSIS_CODES_DDL,
    ("diagnosis_codes", "csv"): DIAGNOSIS_CODES_DDL,
    ("formulary", "parquet"): FORMULARY_DDL,
    ("formulary", "csv"): FORMULARY_DDL,
    ("lab_panels", "parquet"): LAB_PANELS_DDL,
    ("lab_panels", "csv"): LAB_PANELS_DDL,
    ("drug_interactions", "parquet"): DRUG_INTERACTIONS_DDL,
    ("drug_interactions", "csv"): DRUG_INTERACTIONS_DDL,
}


def read_schema(feed: str, fmt: str) -> StructType:
    """The declared read schema of ``feed`` stored as ``fmt``."""
    fmt = "json" if fmt == "jsonl" else fmt
    try:
        ddl = _READ_DDL[(feed, fmt)]
    except KeyError:
        raise ValueError(f"no declared schema for {feed} as {fmt}") from None
    return StructType.fromDDL(" ".join(ddl.split()))


def ddl_schema(ddl: str) -> StructType:
    return StructType.fromDDL(" ".join(ddl.split()))
