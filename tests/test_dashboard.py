"""The dashboard's panels on made-up warehouse tables."""

from __future__ import annotations

from clinstar.operators import dashboard


def test_tables_are_counted_once_for_all_panels(spark):
    frame = spark.createDataFrame
    tables = {
        "dim_patient": frame([(1, "A", "F", "Leeds", 40), (2, "B", None, "York", None)],
                             "patient_key long, patient_id string, gender string, city string, age int"),
        "fact_encounters": frame([(1, "e1", "Emergency", "Renal"), (None, "e2", None, None)],
                                 "patient_key long, encounter_id string, encounter_type string, "
                                 "department string"),
        "fact_lab_tests": frame([(1, "t1", "FBC", True), (1, "t1", "FBC", None)],
                                "patient_key long, test_id string, test_type string, is_abnormal boolean"),
        "fact_appointments": frame([(2, "a1", "Routine", "Attended")],
                                   "patient_key long, appointment_id string, appointment_type string, "
                                   "attendance_status string"),
        "dim_date": frame([(1,)], "date_key int"), "dim_diagnosis": frame([(1,)], "diagnosis_key int")}
    panels = dashboard.panels(tables)
    assert "spark_grouping_id" not in panels._jdf.queryExecution().optimizedPlan().toString()
    found = {(r.panel, r.label): r.value for r in panels.collect()}
    assert found["table_rows", "fact_lab_tests"] == 2 and found["gender", None] == 1
    assert found["lab_result", "Abnormal"] == 1 and ("lab_result", None) not in found
    assert (found["top_encounters", "A"], found["top_lab_tests", "A"]) == (1, 1)
    assert found["top_appointments", "A"] == 0 and ("top_encounters", "B") not in found
