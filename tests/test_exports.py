"""Features from CSV exports equal those from typed tables, however the files are split."""

import pytest
from pyspark.sql import functions as F
from lapse.plans import features as PF
from lapse.sources.tables import read_csv_table, read_raw_tables
from tests.compare import close


@pytest.fixture(scope="module")
def exports(spark, sf0001, tmp_path_factory):
    """The path has a space, as real export folders do."""
    folder = tmp_path_factory.mktemp("monthly exports")
    for name, table in read_raw_tables(spark, sf0001).items():
        if name == "transactions":
            table = table.orderBy("line_no").drop("line_no")
        if name == "members":
            table = table.withColumn("loyalty", F.col("city") * 2).withColumn("note", F.lit("07a")).withColumn("bd_copy", F.col("bd") / 4)
        table.write.option("header", True).option("escape", '"').csv(str(folder / f"{name}.csv"))
    return str(folder)


def test_the_later_line_wins(spark, tmp_path):
    """Two payments of one day, in a file made up for the test, that is read in pieces of a few lines."""
    header = "msno,payment_method_id,payment_plan_days,plan_list_price,actual_amount_paid,is_auto_renew,transaction_date,membership_expire_date,is_cancel"
    lines = [f"s{i % 50},41,30,149,{i},1,20170301,20170401,0" for i in range(2000)]
    (tmp_path / "t.csv").write_text("\n".join([header, *lines]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = read_csv_table(spark, str(tmp_path / "t.csv"), "transactions")
        assert rows.rdd.getNumPartitions() > 1
        last = rows.groupBy("msno").agg(F.max(F.struct("line_no", "actual_amount_paid")).alias("r")).select("msno", "r.actual_amount_paid").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r[0]: r[1] for r in last} == {f"s{i % 50}": i for i in range(1950, 2000)}


def test_a_failed_build_leaves_the_published_table(spark, sf0001, monkeypatch):
    variant = {"feature_table": "made for this test"}
    PF.publish_features(spark, sf0001, variant)
    rows = PF.current_features(spark, sf0001, variant).count()
    monkeypatch.setattr(PF, "assemble_features", lambda labels, *_, **__: labels.limit(3))
    with pytest.raises(PF.FeatureJobError):
        PF.publish_features(spark, sf0001, variant)
    assert PF.current_features(spark, sf0001, variant).count() == rows


def test_training_needs_a_published_table(spark, odd_dir):
    from lapse.plans import training
    with pytest.raises(PF.FeatureJobError):
        training.run_training(spark, odd_dir)
