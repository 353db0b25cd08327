"""The monthly panel against one ordinary feature build for each month."""

import pytest
from pyspark.sql import functions as F

from lapse.operators import snapshots as SN
from lapse.plans import features as PF
from lapse.plans import panel
from lapse.sources.tables import read_table
from tests.compare import close, spark_rows

STARTS = {"2016-12-31": ("2016-09-01", "2016-12-01"), "2017-02-28": ("2016-11-01", "2017-02-01")}


def by_key(df):
    return sorted(spark_rows(df), key=lambda r: (str(r[0]), str(r[1])))


@pytest.fixture(scope="module")
def built(spark, sf0001):
    return panel.build_monthly_training_panel(spark, sf0001).cache()


@pytest.mark.parametrize("snapshot", STARTS)
def test_a_month_equals_its_own_build(spark, sf0001, built, snapshot):
    labels = panel.derive_churn_labels(spark, sf0001).where(F.col("snapshot_date") == snapshot)
    start, recent = STARTS[snapshot]
    members = SN.agreed_profiles(read_table(spark, sf0001, "members"))
    alone = PF.assemble_features(labels, members, read_table(spark, sf0001, "transactions"), read_table(spark, sf0001, "user_logs"),
                                 cutoff=snapshot, log_start=start, recent_start=recent, drop_after_cutoff=True)
    got, want = by_key(built.where(F.col("snapshot_date") == snapshot).select(alone.columns)), by_key(alone)
    assert want and len(got) == len(want)
    for a, b in zip(got, want, strict=True):
        assert close(a, b), (a, b)


def test_later_rows_change_no_earlier_snapshot(spark, sf0001):
    """The added payments and listening, made up for the test, all come after the first snapshot."""
    tables = [read_table(spark, sf0001, t) for t in ("members", "transactions", "user_logs")]
    labels = panel.derive_churn_labels(spark, sf0001).where("snapshot_date = '2016-12-31'")
    later = [tables[0], tables[1].union(tables[1].withColumn("transaction_date", F.lit(20170105)).withColumn("actual_amount_paid", F.lit(9999))),
             tables[2].union(tables[2].withColumn("date", F.lit(20170101)))]
    before, after = (by_key(SN.panel_features(labels, *t, panel.SNAPSHOTS)) for t in (tables, later))
    assert before and all(close(a, b) for a, b in zip(before, after, strict=True))


def test_snapshots_are_month_ends(spark, sf0001):
    with pytest.raises(ValueError):
        SN.panel_features(None, None, None, None, ["2017-01-30"])
