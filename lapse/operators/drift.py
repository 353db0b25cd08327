"""How far the feature values that requests send lie from those of the feature table.

Both sides are first counted by feature and value. The gap between two distributions is
the largest difference of their running shares; the shares run over ranges of
values, so that no task needs all values of a feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lapse.session import cut_lineage

RANGES = 128
"""Ranges of values per feature; more of them make smaller tasks, not other results."""


def feature_drift(requests: DataFrame, table: DataFrame, names: list[str]) -> DataFrame:
    """Compare the maps in ``requests.features`` with the columns of ``table``, one row per name.

    ``provided`` counts the requests that give the name exactly, and ``request_mean`` is the mean
    of what they give. A name that is no numeric column of the table is 0 in each of its
    rows. ``max_gap`` is the largest difference between the shares of both sides' values up to
    any number. It and ``request_mean`` are null if no request gives the feature; it and
    ``table_mean`` are null if the table is empty.
    """
    requests = cut_lineage(requests.select("features"))
    numeric = {f.name for f in table.schema.fields if isinstance(f.dataType, NumericType)}
    wanted = sorted(set(names))
    stored = [F.struct(F.lit(n).alias("feature"), (F.coalesce(F.col(f"`{n}`").cast("double"), F.lit(0.0)) if n in numeric
                                                   else F.lit(0.0)).alias("value")) for n in wanted]
    sent = requests.select(F.explode("features").alias("feature", "value")).where(F.col("feature").isin(wanted))
    both = (sent.select("feature", "value", F.lit(1).alias("sent"), F.lit(0).alias("stored"))
            .union(table.select(F.inline(F.array(*stored))).select("feature", "value", F.lit(0), F.lit(1))))
    counts = cut_lineage(both.groupBy("feature", "value").agg(F.sum("sent").alias("sent"), F.sum("stored").alias("stored")))
    listed = requests.sparkSession.createDataFrame(list(enumerate(names)), "feature_index int, feature string")
    return (listed.join(_largest_gaps(counts), "feature", "left")
            .select("feature_index", "feature", F.lit(requests.count()).cast("long").alias("requests"),
                    F.coalesce("provided", F.lit(0)).cast("long").alias("provided"), "request_mean", "table_mean", "max_gap"))


def _largest_gaps(counts: DataFrame) -> DataFrame:
    """Means and largest gap per feature, from the number of times that each side has a value."""
    mean = lambda side: F.sum(F.when(F.col(side) > 0, F.col("value") * F.col(side))) / F.nullif(F.sum(side), F.lit(0))
    whole = cut_lineage(counts.groupBy("feature").agg(
        F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)]).alias("cuts"), F.sum("sent").alias("provided"),
        F.sum("stored").alias("rows"), mean("sent").alias("request_mean"), mean("stored").alias("table_mean")))
    dealt = (counts.join(F.broadcast(whole.select("feature", "cuts")), "feature")
             .withColumn("part", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts"))
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("feature", "part").agg(F.sum("sent").alias("s"), F.sum("stored").alias("t"))
              .select("feature", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "st"]))
    so_far = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = dealt.select("feature", "part", F.sum("sent").over(so_far).alias("s"), F.sum("stored").over(so_far).alias("t"))
    share = lambda c, total: (F.col(c) + F.col(f"{c}_before")) / F.nullif(F.col(total), F.lit(0))
    gaps = (running.join(F.broadcast(before), ["feature", "part"]).join(F.broadcast(whole.select("feature", "provided", "rows")), "feature")
            .groupBy("feature").agg(F.max(F.abs(share("s", "provided") - share("t", "rows"))).alias("max_gap")))
    return whole.drop("cuts", "rows").join(gaps, "feature")
