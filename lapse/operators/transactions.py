"""Payment history: validity, same-day de-duplication, latest state and rollup.

Plan shape. The feature job needs, per subscriber, the payment rows that
survive validation and same-day de-duplication ("the later line in the file
is the correction"), then the latest of those rows and a rollup. Both steps
are written as aggregations rather than windows:

* de-duplication is ``groupBy(msno, transaction_date)`` keeping ``max`` of a
  struct that leads with ``line_no``;
* the latest row is ``max`` of a struct that leads with ``transaction_date``.

``max`` over a struct is an ordinary declarative aggregate, so Spark combines
it map-side before each shuffle. A subscriber holding a third of all payment
rows therefore never lands whole in one task - the same is not true of a
``Window.partitionBy('msno')`` plan, which sorts every row of a key in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.dates import CUTOFF_DATE, compact_date, compact_int, days_until

TRANSACTION_COLUMNS = ("msno", "payment_method_id", "payment_plan_days", "plan_list_price",
                       "actual_amount_paid", "is_auto_renew", "transaction_date",
                       "membership_expire_date", "is_cancel", "line_no")

LAST_FIELDS = ("is_auto_renew", "is_cancel", "payment_plan_days", "actual_amount_paid",
               "has_discount")


def has_discount_expr(list_price="plan_list_price", paid="actual_amount_paid"):
    """1 when list price minus paid is positive, else 0 (also when paid is NULL)."""
    return F.when((F.col(list_price) - F.col(paid)) > 0, F.lit(1)).otherwise(F.lit(0))


def transaction_discounts(trans: DataFrame) -> DataFrame:
    """Discount amount and flag for every payment row, no filtering."""
    return trans.select(
        "line_no", "msno",
        (F.col("plan_list_price") - F.col("actual_amount_paid")).alias("discount_amount"),
        has_discount_expr().alias("has_discount"),
    )


def with_typed_dates(trans: DataFrame) -> DataFrame:
    return (trans
            .withColumn("transaction_date", compact_date("transaction_date"))
            .withColumn("membership_expire_date", compact_date("membership_expire_date")))


def valid_transactions(trans: DataFrame, drop_after: str | None = None) -> DataFrame:
    """Rows whose two dates parse and whose expiry is not before the transaction.

    ``drop_after`` additionally removes payments dated after that day (the
    leakage guard of the no-leakage feature build).
    """
    out = with_typed_dates(trans).where(
        F.col("transaction_date").isNotNull()
        & F.col("membership_expire_date").isNotNull()
        & (F.col("transaction_date") <= F.col("membership_expire_date")))
    if drop_after is not None:
        # The raw-integer bound reaches the Parquet scan; the typed one is exact.
        out = out.where((F.col("transaction_date") <= F.lit(drop_after).cast("date")))
    return out.select(*TRANSACTION_COLUMNS)


def _raw_after_filter(trans: DataFrame, drop_after: str | None) -> DataFrame:
    """Pushable pre-filter: a valid date after ``drop_after`` has a larger yyyyMMdd value."""
    if drop_after is None:
        return trans
    bound = compact_int(drop_after)
    return trans.where(F.col("transaction_date") <= bound)


# Payment fields the feature job reads after de-duplication.
FEATURE_FIELDS = ("payment_plan_days", "plan_list_price", "actual_amount_paid", "is_auto_renew", "is_cancel")


def dedup_transactions(valid: DataFrame, carry=None) -> DataFrame:
    """One row per (msno, transaction_date): the valid row with the highest line_no.

    ``carry`` limits the fields kept from the winning row (all by default);
    fields inside the aggregated struct cannot be pruned by the optimizer, so
    narrowing them here narrows both the scan and the shuffle.
    """
    columns = TRANSACTION_COLUMNS if carry is None else ("msno", "transaction_date", "line_no", *carry)
    rest = [c for c in columns if c not in ("msno", "transaction_date", "line_no")]
    kept = (valid.groupBy("msno", "transaction_date")
            .agg(F.max(F.struct("line_no", *rest)).alias("r")))
    return kept.select(*[F.col(c) if c in ("msno", "transaction_date") else F.col(f"r.{c}").alias(c)
                         for c in columns])


def _latest_struct():
    return F.max(F.struct(
        F.col("transaction_date"),
        *[(has_discount_expr() if c == "has_discount" else F.col(c)).alias(c) for c in LAST_FIELDS]))


def last_transaction(dedup: DataFrame) -> DataFrame:
    """Latest kept payment per subscriber; NULLs of that row are kept, never back-filled."""
    agg = dedup.groupBy("msno").agg(_latest_struct().alias("last"))
    return agg.select(
        "msno",
        F.col("last.transaction_date").alias("last_transaction_date"),
        *[F.col(f"last.{c}").alias(f"last_{c}") for c in LAST_FIELDS])


def _rollup_aggs():
    return [
        F.coalesce(F.sum("is_cancel"), F.lit(0)).cast("bigint").alias("cancel_count"),
        F.avg("is_auto_renew").alias("avg_auto_renew_rate"),
        F.avg("actual_amount_paid").alias("avg_paid"),
        F.coalesce(F.sum("actual_amount_paid"), F.lit(0)).cast("bigint").alias("total_paid"),
        F.count(F.lit(1)).alias("trans_count"),
        F.min("transaction_date").alias("first_transaction_date"),
    ]


def transaction_rollup(dedup: DataFrame) -> DataFrame:
    """Per subscriber: cancels, auto-renew rate, mean and total paid, count, first date."""
    return dedup.groupBy("msno").agg(*_rollup_aggs())


def transaction_features(trans: DataFrame, cutoff: str = CUTOFF_DATE,
                         drop_after: str | None = None) -> DataFrame:
    """Latest payment state plus history rollup, one row per subscriber with a kept row.

    The latest-row struct and the rollup share one aggregation, so the plan has
    exactly two exchanges: one on (msno, transaction_date) for the same-day
    de-duplication and one on msno, each preceded by a map-side partial aggregate.
    """
    dedup = dedup_transactions(valid_transactions(_raw_after_filter(trans, drop_after), drop_after),
                               carry=FEATURE_FIELDS)
    return kept_features(dedup, cutoff)


def kept_features(dedup: DataFrame, cutoff: str = CUTOFF_DATE) -> DataFrame:
    """Latest payment state and history rollup from the kept row of each subscriber and day."""
    agg = dedup.groupBy("msno").agg(_latest_struct().alias("last"), *_rollup_aggs())
    return agg.select(
        "msno",
        *[F.col(f"last.{c}").alias(f"last_{c}") for c in LAST_FIELDS],
        "cancel_count", "avg_auto_renew_rate", "avg_paid", "total_paid", "trans_count",
        days_until(cutoff, F.col("first_transaction_date")).alias("trans_tenure_days"),
    )


def transaction_quarantine(trans: DataFrame) -> DataFrame:
    """Every payment row the feature job ignores, with the first reason it fails.

    Superseded rows are found by joining valid rows to the kept ``line_no``
    values. ``line_no`` is unique, so that join spreads evenly however many
    payments one subscriber has.
    """
    typed = with_typed_dates(trans)
    reason = (F.when(F.col("transaction_date").isNull(), F.lit("bad_transaction_date"))
              .when(F.col("membership_expire_date").isNull(), F.lit("bad_expire_date"))
              .when(F.col("membership_expire_date") < F.col("transaction_date"),
                    F.lit("expires_before_transaction")))
    flagged = typed.select("line_no", "msno", reason.alias("reason"))
    invalid = flagged.where(F.col("reason").isNotNull())
    kept = dedup_transactions(valid_transactions(trans), carry=()).select("line_no", F.lit(True).alias("kept"))
    superseded = (flagged.where(F.col("reason").isNull()).select("line_no", "msno")
                  .join(kept, "line_no", "left")
                  .where(F.col("kept").isNull())
                  .select("line_no", "msno", F.lit("superseded").alias("reason")))
    return invalid.unionByName(superseded)
