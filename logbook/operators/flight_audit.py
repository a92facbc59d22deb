"""Rules that on-time records should obey, all checked in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbook.operators.flight_stats import DELAY_CAUSES


def _last_day() -> Column:
    """The last day of the record's month; null if there is no such month."""
    real = F.col("year").between(1, 9999) & F.col("month").between(1, 12)
    return F.when(real, F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1)))))


def _weekday() -> Column:
    """1 for Monday to 7 for Sunday; null if the date is not a real one."""
    return F.when(_real_date(), F.weekday(F.make_date("year", "month", "day_of_month")) + 1)


def _real_date() -> Column:
    return F.coalesce(F.col("day_of_month").between(1, _last_day()), F.lit(False))


def _cause_minutes() -> Column:
    return sum((F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in DELAY_CAUSES.values()), F.lit(0))


def flight_rules() -> dict[str, Column]:
    """By name, what makes a record break a rule; null and false mean that it doesn't.

    * valid_date: year, month and day of month name a real day.
    * weekday: the day of the week fits the date (records without a real date are not checked).
    * cancelled_times: a cancelled flight has no actual times.
    * completed_times: a flight neither cancelled nor diverted has both.
    * elapsed_sum: elapsed time is air time plus both taxi times, where all four are known.
    * cause_sum: the delay causes, where any is known, add up to the arrival delay.
    * cancellation_code: only cancelled flights have one.
    """
    departed, arrived = F.col("dep_time").isNotNull(), F.col("arr_time").isNotNull()
    cancelled = F.col("cancelled") == 1
    causes = F.coalesce(*DELAY_CAUSES.values()).isNotNull()
    return {
        "valid_date": ~_real_date(),
        "weekday": _weekday().isNotNull() & ~F.col("day_of_week").eqNullSafe(_weekday()),
        "cancelled_times": cancelled & (departed | arrived),
        "completed_times": (F.col("cancelled") == 0) & (F.col("diverted") == 0) & ~(departed & arrived),
        "elapsed_sum": F.col("actual_elapsed_time") != F.col("air_time") + F.col("taxi_in") + F.col("taxi_out"),
        "cause_sum": causes & ~F.col("arr_delay").cast("long").eqNullSafe(_cause_minutes()),
        "cancellation_code": F.col("cancellation_code").isNotNull() & ~F.coalesce(cancelled, F.lit(False)),
    }


def rule_breakers(legs: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """The records that break a rule, with the broken rules' names in ``broken_rules``; repeats stay."""
    rules = rules or flight_rules()
    names = F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in rules.items())))
    return legs.withColumn("broken_rules", names).where(F.size("broken_rules") > 0)


def violations(breakers: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """How many records break each rule: ``rule, violations``, with 0 for rules that none breaks."""
    names = list(rules or flight_rules())
    counts = breakers.agg(*(F.count_if(F.array_contains("broken_rules", name)).alias(name) for name in names))
    return counts.unpivot([], names, "rule", "violations")
