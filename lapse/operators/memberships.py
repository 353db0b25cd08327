"""Unbroken membership periods from payments, and how long memberships last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRACE_DAYS = 30
"""A payment this many days after the expiry still continues the membership."""
_PERIOD = "struct<start_date:date,end_date:date,is_auto_renew:int,payments:bigint,total_paid:bigint>"


def membership_periods(dedup: DataFrame, cutoff: str) -> DataFrame:
    """One row per unbroken period of each subscriber, from payments up to the cutoff.

    ``dedup`` has at most one payment per subscriber and day, so a subscriber's list is no longer
    than the calendar. A payment more than 30 days after the expiry starts a new period.
    Any other payment, and a cancellation before the expiry, moves the expiry. Unknown
    amounts count as 0; a subscriber with cancellations alone has no period.
    """
    fields = ("transaction_date", "membership_expire_date", "is_cancel", "is_auto_renew", "actual_amount_paid")
    known = dedup.where(F.col("transaction_date") <= F.lit(cutoff).cast("date"))
    payments = known.groupBy("msno").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("p"))
    start = F.struct(F.array().cast(f"array<{_PERIOD}>").alias("closed"), F.lit(None).cast(_PERIOD).alias("current"))
    folded = F.aggregate("p", start, _next_payment, lambda s: F.array_compact(F.array_append(s["closed"], s["current"])))
    rows = payments.select("msno", F.posexplode(folded).alias("k", "period"))
    ended = F.col("period.end_date") <= F.date_sub(F.lit(cutoff).cast("date"), GRACE_DAYS)
    return rows.select("msno", (F.col("k") + 1).alias("period_number"), "period.start_date", "period.end_date", "period.is_auto_renew",
                       "period.payments", "period.total_paid", ended.alias("ended"))


def _next_payment(state: Column, payment: Column) -> Column:
    """The closed periods and the current one after one more payment or cancellation."""
    closed, current, day = state["closed"], state["current"], payment["transaction_date"]
    paid = F.coalesce(payment["actual_amount_paid"], F.lit(0)).cast("long")

    def moved(closed: Column, start: Column, renews: Column, count: Column, total: Column) -> Column:
        period = F.struct(start, payment["membership_expire_date"], renews, count, total).cast(_PERIOD)
        return F.struct(closed.alias("closed"), period.alias("current"))

    first = current.isNull() | (day > F.date_add(current["end_date"], GRACE_DAYS))
    same = (current["start_date"], current["is_auto_renew"])
    return (F.when((payment["is_cancel"] == 0) & first,
                   moved(F.array_compact(F.array_append(closed, current)), day, payment["is_auto_renew"], F.lit(1), paid))
            .when(payment["is_cancel"] == 0, moved(closed, *same, current["payments"] + 1, current["total_paid"] + paid))
            .when(day <= current["end_date"], moved(closed, *same, current["payments"], current["total_paid"]))
            .otherwise(state))


def survival_curve(periods: DataFrame, cutoff: str) -> DataFrame:
    """The share of memberships still running after each number of days (Kaplan-Meier), with and without auto-renewal.

    A period that has not ended counts as at risk up to the cutoff or its expiry. The windows
    run over counts by length in days, not over periods.
    """
    last = F.when(F.col("ended"), F.col("end_date")).otherwise(F.least("end_date", F.lit(cutoff).cast("date")))
    lengths = (periods.groupBy("is_auto_renew", F.datediff(last, "start_date").alias("days"))
               .agg(F.count("*").alias("n"), F.count_if("ended").alias("ended")))
    by_length = Window.partitionBy("is_auto_renew").orderBy("days")
    at_risk = F.sum("n").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    stays = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    return (lengths.withColumn("at_risk", at_risk).where("ended > 0")
            .select("is_auto_renew", "days", "at_risk", "ended", stays.alias("survival")))
