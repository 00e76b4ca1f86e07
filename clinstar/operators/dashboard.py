"""Every panel of the monitoring dashboard, from the stored warehouse tables.

Panels that count one table by different columns come from one pass over it,
with a grouping set for each.  The counts are stored, as every panel that reads
them would make the pass again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.sources.scratch import stored

#: Panels of counts by a column, per table: (panel, column, labels shown; None: all).
_PANELS = {
    "dim_patient": [("gender", "gender", None), ("top_cities", "city", 5)],
    "fact_encounters": [("encounter_type", "encounter_type", None),
                        ("top_departments", "department", 8)],
    "fact_lab_tests": [("test_type", "test_type", None), ("lab_result", "result", None)],
    "fact_appointments": [("appointment_type", "appointment_type", None),
                          ("attendance_status", "attendance_status", None)],
    "dim_date": [], "dim_diagnosis": [],
}
_TOTALS = {"top_encounters": ("fact_encounters", "encounter_id"),
           "top_lab_tests": ("fact_lab_tests", "test_id"),
           "top_appointments": ("fact_appointments", "appointment_id")}


def _panel(df: DataFrame, panel: str | Column, label: str | Column, value: str | Column) -> DataFrame:
    panel = F.lit(panel) if isinstance(panel, str) else panel
    label = F.col(label) if isinstance(label, str) else label
    value = F.col(value) if isinstance(value, str) else value
    return df.select(panel.alias("panel"), label.cast("string").alias("label"),
                     value.cast("double").alias("value"))


def _counts(name: str, table: DataFrame) -> DataFrame:
    """Rows of a table, in total and by each of its panels' columns."""
    columns = [column for _, column, _ in _PANELS[name]]
    if name == "fact_lab_tests":
        table = table.withColumn("result", F.when(F.col("is_abnormal"), "Abnormal")
                                 .when(~F.col("is_abnormal"), "Normal"))
    if not columns:
        return _panel(table.agg(F.count(F.lit(1)).alias("n")), "table_rows", F.lit(name), "n")
    counted = stored(
        table.groupingSets([[c] for c in columns], *columns)
        .agg(F.count(F.lit(1)).alias("n"), *(F.grouping(c).alias(f"_{c}") for c in columns)),
        f"{name}-counts")
    parts = [_panel(counted.where(F.col(f"_{columns[0]}") == 0).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n")), "table_rows", F.lit(name), "n")]
    for panel, column, most in _PANELS[name]:
        own = counted.where(F.col(f"_{column}") == 0)
        if column == "result":
            own = own.where(F.col(column).isNotNull())
        if most:
            own = own.orderBy(F.desc("n"), F.asc_nulls_last(column)).limit(most)
        parts.append(_panel(own, panel, column, "n"))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _busiest(tables: dict[str, DataFrame], k: int) -> DataFrame:
    """Distinct activity of the ``k`` patient ids with the most encounters, at least one."""
    ids = tables["dim_patient"].select("patient_key", "patient_id")

    def totals(table: str, key: str, people: DataFrame) -> DataFrame:
        per_key = (tables[table].join(people.select("patient_key"), "patient_key", "left_semi")
                   .groupBy("patient_key").agg(F.count_distinct(key).alias("n")))
        return people.join(per_key, "patient_key", "left").groupBy("patient_id").agg(
            F.coalesce(F.max("n"), F.lit(0)).alias("n"))

    top = stored(totals(*_TOTALS["top_encounters"], ids).where("n > 0").orderBy(
        F.desc("n"), "patient_id").limit(k), "busiest")
    # At most ``k`` ids, with the keys of their copies.
    chosen = ids.join(F.broadcast(top.select("patient_id")), "patient_id", "left_semi")
    parts = [_panel(top, "top_encounters", "patient_id", "n")]
    for panel in ("top_lab_tests", "top_appointments"):
        parts.append(_panel(totals(*_TOTALS[panel], chosen), panel, "patient_id", "n"))
    return _union(parts)


def panels(tables: dict[str, DataFrame], busiest: int = 20) -> DataFrame:
    """``panel``, ``label`` and ``value`` for the whole dashboard; ``tables`` by name."""
    counts = _union([_counts(name, tables[name]) for name in _PANELS])
    ages = tables["dim_patient"].agg(F.avg("age").alias("mean"), F.min("age").cast("double").alias("min"),
                                     F.max("age").cast("double").alias("max"))
    age = ages.unpivot([], ["mean", "min", "max"], "label", "value")
    share = lambda part, whole: F.try_divide(100.0 * F.count_if(part), F.count_if(whole))
    abnormal = tables["fact_lab_tests"].agg(
        share(F.col("is_abnormal"), F.col("is_abnormal").isNotNull()).alias("value"))
    status = F.col("attendance_status")
    attendance = tables["fact_appointments"].agg(
        share(status == "Attended", ~status.eqNullSafe("Scheduled")).alias("value"))
    return _union([counts, _panel(age, "age", "label", "value"),
                   _panel(abnormal, "rates", F.lit("abnormal"), "value"),
                   _panel(attendance, "rates", F.lit("attendance"), "value"),
                   _busiest(tables, busiest)])
