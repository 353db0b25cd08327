"""Jobs over the payment and listening histories.

These expose the intermediate steps of the feature job as their own results,
so each can be inspected and tested: validation, same-day de-duplication,
latest state, rollup, discounts, the quarantine of ignored rows, and the
listening-log window, totals and recent seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapse.functions.dates import CUTOFF_DATE
from lapse.operators import memberships as MS
from lapse.operators import transactions as TX
from lapse.operators import usage as U
from lapse.sources.tables import read_table


def _trans(spark, data_dir):
    return read_table(spark, data_dir, "transactions")


def _logs(spark, data_dir):
    return read_table(spark, data_dir, "user_logs")


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with two real dates and expiry not before the transaction."""
    return TX.valid_transactions(_trans(spark, data_dir))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid payment per subscriber and day: the latest line in the file."""
    return TX.dedup_transactions(TX.valid_transactions(_trans(spark, data_dir)))


def last_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest kept payment state per subscriber."""
    return TX.last_transaction(TX.dedup_transactions(TX.valid_transactions(_trans(spark, data_dir))))


def transaction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-subscriber payment history over kept rows."""
    return TX.transaction_rollup(TX.dedup_transactions(TX.valid_transactions(_trans(spark, data_dir))))


def membership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each subscriber joined, left and came back, up to the cutoff."""
    carry = ("membership_expire_date", "is_cancel", "is_auto_renew", "actual_amount_paid")
    return MS.membership_periods(TX.dedup_transactions(TX.valid_transactions(_trans(spark, data_dir)), carry=carry), CUTOFF_DATE)


def membership_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long memberships last, with and without auto-renewal."""
    return MS.survival_curve(membership_periods(spark, data_dir), CUTOFF_DATE)


def transaction_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount amount and flag of every payment row."""
    return TX.transaction_discounts(_trans(spark, data_dir))


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows the feature job ignores, each with its first failing reason."""
    return TX.transaction_quarantine(_trans(spark, data_dir))


def scan_usage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listening log with declared types and a parsed date."""
    return U.typed_usage_logs(_logs(spark, data_dir))


def usage_window_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows from the log start on, seconds clipped to one day."""
    return U.usage_window_capped(_logs(spark, data_dir))


def usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening totals since the log start for every subscriber in the log."""
    return U.usage_totals(U.usage_window_capped(_logs(spark, data_dir)))


def recent_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped seconds since the recent start per subscriber."""
    return U.recent_usage(U.usage_window_capped(_logs(spark, data_dir)))


def cohort_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows of labelled subscribers."""
    return U.cohort_logs(_logs(spark, data_dir), read_table(spark, data_dir, "churn_labels"))


def daily_listening_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, subscribers, clipped seconds and completed songs per day."""
    return U.daily_listening_activity(_logs(spark, data_dir))
