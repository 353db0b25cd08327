"""Subscribers as they stood at several month ends, from one scan of each history.

Payments and listening are first summed per subscriber and stretch of time, inside the
scan tasks. Each snapshot then merges the stretches that it may know. Later rows lie in
later stretches, so they cannot change an earlier snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.operators import members as M
from lapse.operators import transactions as TX
from lapse.operators import usage as U

RENEWAL_DAYS = 30
LOG_MONTHS = 3


def _date(day: str) -> Column:
    return F.lit(day).cast("date")


def derive_churn_labels(dedup: DataFrame, snapshots: list[str]) -> DataFrame:
    """Who expires in the month after each snapshot, and whether they fail to renew.

    The current payment is the latest one known at the snapshot. A subscriber renews by a
    payment, not a cancellation, after the snapshot and within 30 days of the expiry; the
    first payment after the snapshot decides that. So one aggregation finds both, for all
    snapshots, and however many payments a subscriber has, tasks combine them first.
    """
    day, paid = F.col("transaction_date"), F.col("is_cancel") == 0
    at = [F.struct(_date(s).alias("snapshot_date"),
                   F.max(F.when(day <= _date(s), F.struct("transaction_date", "membership_expire_date")))["membership_expire_date"].alias("expire_date"),
                   F.min(F.when((day > _date(s)) & paid, day)).alias("next_payment")) for s in snapshots]
    rows = dedup.groupBy("msno").agg(F.array(*at).alias("s")).select("msno", F.inline("s"))
    renewed = F.coalesce(F.col("next_payment") <= F.date_add("expire_date", RENEWAL_DAYS), F.lit(False))
    return (rows.where(F.trunc("expire_date", "month") == F.add_months(F.trunc("snapshot_date", "month"), 1))
            .select("snapshot_date", "msno", "expire_date", F.when(renewed, 0).otherwise(1).alias("is_churn")))


def payments_at(dedup: DataFrame, panel: DataFrame, snapshots: list[str]) -> DataFrame:
    """Latest payment and payment history of each panel row, from payments up to its snapshot."""
    known_from = F.coalesce(*[F.when(F.col("transaction_date") <= _date(s), _date(s)) for s in sorted(snapshots)])
    last = F.struct("transaction_date", *[(TX.has_discount_expr() if c == "has_discount" else F.col(c)).alias(c) for c in TX.LAST_FIELDS])
    sums = {"cancels": "is_cancel", "renewals": "is_auto_renew", "paid": "actual_amount_paid"}
    parts = (dedup.withColumn("known_from", known_from).where("known_from is not null").groupBy("msno", "known_from")
             .agg(F.max(last).alias("last"), F.min("transaction_date").alias("first"), F.count("*").alias("n"), F.count("is_auto_renew").alias("n_renewals"),
                  F.count("actual_amount_paid").alias("n_paid"), *[F.sum(c).alias(name) for name, c in sums.items()]))
    merged = (panel.select("snapshot_date", "msno").join(parts, "msno").where("known_from <= snapshot_date").groupBy("snapshot_date", "msno")
              .agg(F.max("last").alias("last"), F.min("first").alias("first"), *[F.sum(c).alias(c) for c in ("n", "n_renewals", "n_paid", *sums)]))
    return merged.select(
        "snapshot_date", "msno", *[F.col(f"last.{c}").alias(f"last_{c}") for c in TX.LAST_FIELDS], F.coalesce("cancels", F.lit(0)).alias("cancel_count"),
        F.try_divide("renewals", "n_renewals").alias("avg_auto_renew_rate"), F.try_divide("paid", "n_paid").alias("avg_paid"),
        F.coalesce("paid", F.lit(0)).alias("total_paid"), F.col("n").alias("trans_count"), F.datediff("snapshot_date", "first").alias("trans_tenure_days"))


def usage_at(logs: DataFrame, panel: DataFrame, snapshots: list[str]) -> DataFrame:
    """Listening of each panel row: sums over the snapshot's month and the three before it, and over its month alone."""
    months_before = F.add_months(F.trunc("snapshot_date", "month"), -LOG_MONTHS)
    first = dt.date.fromisoformat(min(snapshots))
    year, month = divmod(first.year * 12 + first.month - 1 - LOG_MONTHS, 12)
    capped = U.usage_window_capped(logs, f"{year:04d}-{month + 1:02d}-01", max(snapshots))
    parts = U.usage_totals(capped.withColumn("msno", F.struct("msno", F.trunc("date", "month").alias("month")))).select("msno.*", *[f"{c}_sum" for c in (*U.COUNTERS, "total_secs")])
    known = panel.select("snapshot_date", "msno").join(parts, "msno").where(F.col("month").between(months_before, F.col("snapshot_date")))
    recent = F.when(F.col("month") == F.trunc("snapshot_date", "month"), F.col("total_secs_sum")).otherwise(0.0)
    return U.recent_ratio(known.groupBy("snapshot_date", "msno").agg(
        *[F.sum(f"{c}_sum").alias(f"{c}_sum") for c in (*U.COUNTERS, "total_secs")], F.sum(recent).alias("recent_total_secs")))


def agreed_profiles(members: DataFrame) -> DataFrame:
    """One profile for each subscriber; equal rows count once, and subscribers with differing rows have none."""
    rows = members.distinct()
    return rows.groupBy("msno").agg(F.count("*").alias("n"), F.min(F.struct(*rows.columns)).alias("r")).where("n = 1").select("r.*")


def panel_features(panel: DataFrame, members: DataFrame, trans: DataFrame, logs: DataFrame, snapshots: list[str]) -> DataFrame:
    """The columns of the feature table for each (snapshot_date, msno), as known at the snapshot, a month's last day."""
    for s in snapshots:
        if (dt.date.fromisoformat(s) + dt.timedelta(1)).day != 1:
            raise ValueError(f"{s} is not the last day of a month")
    last = max(snapshots)
    dedup = TX.dedup_transactions(TX.valid_transactions(trans, last), carry=TX.FEATURE_FIELDS)
    profiles = M.member_features(agreed_profiles(members), last)
    keys = ["snapshot_date", "msno"]
    joined = (panel.join(profiles, "msno", "left").withColumn("tenure_days", F.datediff("snapshot_date", "registration_init_time"))
              .join(payments_at(dedup, panel, snapshots), keys, "left").join(usage_at(logs, panel, snapshots), keys, "left"))
    return joined.na.fill(0)
