"""Listening-log features.

The log is the largest input and one household account may hold a large
share of its rows. Every per-subscriber result here is a ``groupBy('msno')``
of sums, which Spark pre-aggregates inside each scan task, so a hot account
leaves each task as a single partial row. Aggregation happens before any
join with labels or a cohort: the joins then see one row per subscriber.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.dates import LOG_START_DATE, RECENT_START_DATE, compact_date, compact_int
from lapse.functions.numeric import clip_listening_seconds

COUNTERS = ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq")
LOG_COLUMNS = ("msno", "date", *COUNTERS, "total_secs")


def typed_usage_logs(logs: DataFrame) -> DataFrame:
    """All log rows with ``date`` parsed to DATE (NULL when not a real day)."""
    return logs.select("msno", compact_date("date").alias("date"), *COUNTERS, "total_secs")


def _date_window(logs: DataFrame, start: str, end: str | None) -> DataFrame:
    # The raw-integer bounds reach the Parquet scan as pushed filters; the
    # typed comparison afterwards is the exact definition.
    out = logs.where(F.col("date") >= compact_int(start))
    if end is not None:
        out = out.where(F.col("date") <= compact_int(end))
    out = typed_usage_logs(out).where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end).cast("date"))
    return out


def usage_window_capped(logs: DataFrame, start: str = LOG_START_DATE,
                        end: str | None = None) -> DataFrame:
    """Rows dated on or after ``start`` (and up to ``end`` when given), seconds clipped to a day."""
    return _date_window(logs, start, end).withColumn(
        "total_secs", clip_listening_seconds(F.col("total_secs")))


def cohort_logs(logs: DataFrame, ids: DataFrame) -> DataFrame:
    """Log rows whose subscriber is in ``ids``; each row at most once.

    A left-semi join never multiplies rows. When ``ids`` is large both sides
    shuffle on msno and adaptive execution splits a hot subscriber's partition.
    """
    return logs.join(ids.select("msno"), "msno", "left_semi")


def _sum0(c):
    return F.coalesce(F.sum(c), F.lit(0))


def _totals_aggs(recent_start: str | None):
    aggs = [_sum0(c).cast("bigint").alias(f"{c}_sum") for c in COUNTERS]
    secs = F.coalesce(F.col("total_secs"), F.lit(0.0))
    aggs.append(_sum0(secs).cast("double").alias("total_secs_sum"))
    if recent_start is not None:
        recent = F.when(F.col("date") >= F.lit(recent_start).cast("date"), secs).otherwise(F.lit(0.0))
        aggs.append(_sum0(recent).cast("double").alias("recent_total_secs"))
    return aggs


def usage_totals(capped: DataFrame) -> DataFrame:
    """Counter sums and clipped seconds per subscriber (NULL seconds count as 0)."""
    return capped.groupBy("msno").agg(*_totals_aggs(None))


def recent_usage(capped: DataFrame, recent_start: str = RECENT_START_DATE) -> DataFrame:
    """Clipped seconds since ``recent_start`` per subscriber with such rows."""
    recent = capped.where(F.col("date") >= F.lit(recent_start).cast("date"))
    return recent.groupBy("msno").agg(
        _sum0(F.coalesce(F.col("total_secs"), F.lit(0.0))).cast("double").alias("recent_total_secs"))


def usage_totals_with_recent(capped: DataFrame, recent_start: str = RECENT_START_DATE) -> DataFrame:
    """Totals and recent seconds from one scan and one aggregation."""
    return capped.groupBy("msno").agg(*_totals_aggs(recent_start))


def recent_ratio(df: DataFrame) -> DataFrame:
    """recent / total seconds; 0 when the total is 0."""
    return df.withColumn(
        "recent_secs_ratio",
        F.coalesce(F.try_divide(F.col("recent_total_secs"),
                                F.when(F.col("total_secs_sum") != 0, F.col("total_secs_sum"))),
                   F.lit(0.0)))


def usage_features(logs: DataFrame, ids: DataFrame | None, start: str = LOG_START_DATE,
                   recent_start: str = RECENT_START_DATE, end: str | None = None) -> DataFrame:
    """Per subscriber in ``ids`` with kept log rows: sums, seconds, recent seconds, share.

    Aggregates first, then inner-joins the one-row-per-subscriber result with
    the distinct ids, so the join never sees the raw log or its hot keys.
    ``ids=None`` keeps every subscriber in the log.
    """
    agg = usage_totals_with_recent(usage_window_capped(logs, start, end), recent_start)
    if ids is not None:
        agg = agg.join(ids.select("msno").distinct(), "msno", "inner")
    return recent_ratio(agg)


def daily_listening_activity(logs: DataFrame) -> DataFrame:
    """Rows, distinct subscribers, clipped seconds and completed songs per day.

    Distinct subscribers per day is computed as a two-level aggregation
    (day, msno) then day, each pre-aggregated map-side, so a hot account or a
    busy day never needs all its rows in one task.
    """
    typed = typed_usage_logs(logs)
    secs = F.coalesce(clip_listening_seconds(F.col("total_secs")), F.lit(0.0))
    per_sub = typed.groupBy("date", "msno").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(secs).alias("secs"),
        _sum0("num_100").alias("done"))
    return (per_sub.groupBy("date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("subscribers"),
        F.sum("secs").cast("double").alias("total_secs"),
        F.sum("done").cast("bigint").alias("songs_completed")))
