"""Training rows for several months, each as the service knew its subscribers at the month's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapse.operators import snapshots as SN
from lapse.operators import transactions as TX
from lapse.plans.features import feature_columns
from lapse.session import join_path, new_run_path
from lapse.sources.tables import read_table

SNAPSHOTS = ["2016-11-30", "2016-12-31", "2017-01-31", "2017-02-28"]


def derive_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn labels from the payments, for months that the label table doesn't cover."""
    valid = TX.valid_transactions(read_table(spark, data_dir, "transactions"))
    return SN.derive_churn_labels(TX.dedup_transactions(valid, carry=("membership_expire_date", "is_cancel")), SNAPSHOTS)


def build_monthly_training_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each expiring subscriber's features at the month's end, with the outcome that followed; stores the panel."""
    path = join_path(new_run_path(spark, "monthly-panel"), "panel.parquet")
    members, trans, logs = (read_table(spark, data_dir, t) for t in ("members", "transactions", "user_logs"))
    labels = derive_churn_labels(spark, data_dir)
    features = SN.panel_features(labels, members, trans, logs, SNAPSHOTS)
    features.select("snapshot_date", *feature_columns(members)).write.parquet(path)
    return spark.read.parquet(path)
