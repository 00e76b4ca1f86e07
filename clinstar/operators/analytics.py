"""Dashboard analytics: distributions, rates, top-k lists and drilldowns.

Group-by counts are partially aggregated in every task before the shuffle,
so a hot category costs one row per task.  Top-k lists plan as
``TakeOrderedAndProject`` (a bounded heap per task).  Ties are broken by the
group key ascending with nulls last, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.functions.calendar import month_start
from clinstar.operators.quality import pct


def counts_by(df: DataFrame, column: str, largest_first: bool = True) -> DataFrame:
    """Rows per value of ``column`` (null is its own group)."""
    counted = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    if largest_first:
        counted = counted.orderBy(F.col("count").desc(), F.col(column).asc_nulls_last())
    return counted


def top_k(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``column``; ties by value, nulls last."""
    return counts_by(df, column).limit(k)


def age_stats(patients: DataFrame) -> DataFrame:
    return patients.agg(F.avg("age").alias("avg_age"), F.min("age").alias("min_age"),
                        F.max("age").alias("max_age"))


def gender_distribution(patients: DataFrame) -> DataFrame:
    return counts_by(patients, "gender", largest_first=False)


def encounters_by_type(encounters: DataFrame) -> DataFrame:
    return counts_by(encounters, "encounter_type")


def lab_tests_by_type(lab_results: DataFrame) -> DataFrame:
    return counts_by(lab_results, "test_type")


def appointments_by_type(appointments: DataFrame) -> DataFrame:
    return counts_by(appointments, "appointment_type")


def attendance_distribution(appointments: DataFrame) -> DataFrame:
    return counts_by(appointments, "attendance_status")


def lab_result_split(lab_results: DataFrame) -> DataFrame:
    """Abnormal and Normal counts among rows carrying a flag."""
    flagged = lab_results.where(F.col("is_abnormal").isNotNull())
    label = F.when(F.col("is_abnormal"), F.lit("Abnormal")).otherwise(F.lit("Normal"))
    return flagged.groupBy(label.alias("result")).agg(F.count(F.lit(1)).alias("count"))


def abnormal_rate(lab_results: DataFrame) -> DataFrame:
    flag = F.col("is_abnormal")
    return (lab_results.agg(F.count_if(flag).alias("abnormal"), F.count(flag).alias("resulted"))
            .withColumn("pct", pct("abnormal", "resulted")))


def abnormal_rate_all(lab_results: DataFrame) -> DataFrame:
    return (lab_results.agg(F.count_if(F.col("is_abnormal")).alias("abnormal"),
                            F.count(F.lit(1)).alias("total"))
            .withColumn("pct", pct("abnormal", "total")))


def active_patients(patients: DataFrame) -> DataFrame:
    return patients.agg(F.count_if(F.col("is_active")).alias("active"))


def mean_attended_wait(appointments: DataFrame) -> DataFrame:
    """Mean wait over 'Attended' rows with a wait; negative waits count as they are."""
    attended = appointments.where(F.col("attendance_status") == "Attended")
    return attended.agg(F.avg(F.col("wait_time_minutes").cast("double"))
                        .alias("avg_wait_minutes"))


def top_cities(patients: DataFrame, k: int = 5) -> DataFrame:
    return top_k(patients, "city", k)


def top_departments(encounters: DataFrame, k: int = 8) -> DataFrame:
    return top_k(encounters, "department", k)


def category_shares(charts: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Count and share of each value, per chart of (table, column).

    The denominator is a scalar subquery over the same table, so no window
    gathers the grouped rows into one task.
    """
    out = None
    for chart, (df, column) in charts.items():
        total = df.select(F.count(F.lit(1))).scalar()
        shares = (df.groupBy(F.col(column).alias("category"))
                  .agg(F.count(F.lit(1)).alias("count"))
                  .select(F.lit(chart).alias("chart"), F.col("category").cast("string"),
                          "count", pct(F.col("count"), total).alias("pct")))
        out = shares if out is None else out.unionByName(shares)
    return out


def utilisation_quartiles(top: DataFrame) -> DataFrame:
    """Min, quartiles (linear interpolation) and max of encounters per gender."""
    n = F.col("total_encounters").cast("double")
    return top.groupBy("gender").agg(
        F.min(n).alias("min"),
        F.percentile(n, F.lit(0.25)).alias("q1"),
        F.percentile(n, F.lit(0.5)).alias("median"),
        F.percentile(n, F.lit(0.75)).alias("q3"),
        F.max(n).alias("max"))


def drilldown(df: DataFrame, levels: dict[str, Column | str],
              where: Column | None = None) -> DataFrame:
    """Row counts over a hierarchy of ``levels`` with a subtotal at every level.

    ``levels`` maps output names to columns, outermost first.  ``level`` is
    the number of rolled-up columns: 0 for detail rows, ``len(levels)`` for
    the grand total; it tells a rolled-up null from a null data value.
    """
    rows = df if where is None else df.where(where)
    named = rows.select(*[(F.col(c) if isinstance(c, str) else c).alias(name)
                          for name, c in levels.items()])
    names = list(levels)
    depth = None
    for name in names:
        depth = F.grouping(name) if depth is None else depth + F.grouping(name)
    rolled = named.rollup(*names).agg(F.count(F.lit(1)).alias("count"),
                                      depth.cast("int").alias("level"))
    return rolled.select(*names, "level", "count")


def activity_drilldown(encounters: DataFrame, where: Column | None = None) -> DataFrame:
    """Encounter counts by year > department > type with every subtotal."""
    return drilldown(encounters, {"year": F.year("encounter_date"),
                                  "department": "department",
                                  "encounter_type": "encounter_type"}, where)


def latest_per_key(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """The row with the greatest ``order`` for each ``key``, as ``columns``.

    A ``max`` over a struct led by the ordering column is partially
    aggregated in each task, so a key repeated many times costs one row per
    task; equal orders fall back to the other fields, which keeps the choice
    deterministic however the rows are split.
    """
    rest = [c for c in columns if c not in (key, order)]
    best = df.groupBy(key).agg(F.max(F.struct(order, *rest)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in [order, *rest]]).select(
        *columns)


def dna_rate_by_specialty_month(appointments: DataFrame) -> DataFrame:
    """Did-not-attend share per specialty and month over latest appointment versions."""
    latest = latest_per_key(appointments, "appointment_id", "last_updated",
                            ["appointment_id", "last_updated", "specialty", "appointment_date",
                             "attendance_status"])
    status = F.col("attendance_status")
    seen = latest.where(status.isin("Attended", "DNA (Did Not Attend)"))
    return (seen.groupBy("specialty", month_start("appointment_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("seen"),
                 F.count_if(status == "DNA (Did Not Attend)").alias("dna"))
            .withColumn("pct", pct("dna", "seen")))


def lab_order(test_id: Column | str) -> Column:
    """The order part of a test id, before its first underscore; components may hold more."""
    text = F.col(test_id) if isinstance(test_id, str) else test_id
    return F.substring_index(text, "_", 1)


def lab_turnaround_percentiles(lab_results: DataFrame) -> DataFrame:
    """Median and 90th percentile order-to-result hours per laboratory and urgency.

    Each order contributes the latest of its rows.  Orders are first counted
    by whole seconds, so the percentiles work on at most one row per second
    of turnaround, however many orders there are.
    """
    rows = lab_results.withColumn("order_no", lab_order("test_id"))
    latest = latest_per_key(rows, "order_no", "created_timestamp",
                            ["order_no", "created_timestamp", "test_id", "status", "order_date",
                             "result_date", "laboratory", "urgency"])
    done = latest.where((F.col("status") == "Completed") & F.col("order_date").isNotNull()
                        & F.col("result_date").isNotNull()
                        & (F.col("result_date") >= F.col("order_date")))
    hours = F.timestamp_diff("SECOND", F.col("order_date"), F.col("result_date")) / F.lit(3600.0)
    return (done.groupBy("laboratory", "urgency", hours.alias("hours"))
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("laboratory", "urgency")
            .agg(F.sum("n").alias("orders"),
                 F.percentile("hours", F.lit(0.5), F.col("n")).alias("p50_hours"),
                 F.percentile("hours", F.lit(0.9), F.col("n")).alias("p90_hours")))


def abnormal_rate_by_component(lab_results: DataFrame) -> DataFrame:
    """Abnormal share per component and order month over current results."""
    current = latest_per_key(lab_results, "test_id", "created_timestamp",
                             ["test_id", "created_timestamp", "test_component", "order_date",
                              "is_abnormal"])
    flag = F.col("is_abnormal")
    return (current.groupBy("test_component", month_start("order_date").alias("month"))
            .agg(F.count(flag).alias("resulted"), F.count_if(flag).alias("abnormal"))
            .withColumn("pct", pct("abnormal", "resulted")))
