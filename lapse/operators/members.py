"""Member profile cleaning.

All steps are projections: the plan is a single scan with no exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.dates import CUTOFF_DATE, compact_date, days_until

# Age bins, right-closed: (0, 18], (18, 35], (35, 50], (50, 100].
AGE_GROUPS = (("0-18", 18), ("19-35", 35), ("36-50", 50), ("51+", 100))
UNKNOWN = "unknown"
PROFILE_COLUMNS = ("msno", "city", "bd", "gender", "registered_via", "registration_init_time")


def clean_age(bd: Column) -> Column:
    """Above 100 becomes 100; at most 0 or NULL becomes NULL."""
    return F.when(bd > 100, F.lit(100)).when(bd > 0, bd)


def age_group(clean_bd: Column) -> Column:
    """Label of the bin holding an already-cleaned age; NULL stays NULL."""
    expr = None
    for label, upper in AGE_GROUPS:
        expr = (F.when(clean_bd <= upper, F.lit(label)) if expr is None
                else expr.when(clean_bd <= upper, F.lit(label)))
    return expr


def member_features(members: DataFrame, cutoff: str = CUTOFF_DATE) -> DataFrame:
    """One row per members row: bounded age, filled gender, parsed date, tenure, age group.

    Repeated profile rows stay repeated; :func:`duplicate_member_keys` finds them.
    Columns that the cleaning doesn't know pass through behind the registration date.
    """
    bd = clean_age(F.col("bd"))
    reg = compact_date("registration_init_time")
    return members.select(
        "msno",
        "city",
        bd.alias("bd"),
        F.coalesce(F.col("gender"), F.lit(UNKNOWN)).alias("gender"),
        "registered_via",
        reg.alias("registration_init_time"),
        *[c for c in members.columns if c not in PROFILE_COLUMNS],
        days_until(cutoff, reg).alias("tenure_days"),
        age_group(bd).alias("age_group"),
    )


def duplicate_member_keys(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Subscribers with more than one profile row, flagged when they are labelled.

    The count is a partial aggregation, so a subscriber with very many profile
    rows is combined map-side before the shuffle.
    """
    dups = members.groupBy("msno").agg(F.count(F.lit(1)).alias("member_rows")).where("member_rows > 1")
    labelled = labels.select("msno").distinct().withColumn("is_labelled", F.lit(True))
    return (dups.join(labelled, "msno", "left")
            .select("msno", "member_rows",
                    F.coalesce(F.col("is_labelled"), F.lit(False)).alias("is_labelled")))
