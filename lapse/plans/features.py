"""The feature job: one row per labelled subscriber.

The plan is a single lazy DataFrame: labels are the spine, and cleaned
profiles, the payment summary and the listening summary are left-joined on
``msno``. The payment and listening sides are aggregated before the join, so
every join input holds at most one row per subscriber; adaptive execution
broadcasts a side only when its measured size is under the broadcast limit
and otherwise keeps a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.dates import CUTOFF_DATE, LOG_START_DATE, RECENT_START_DATE
from lapse.operators import members as M
from lapse.operators import sampling as S
from lapse.operators import transactions as TX
from lapse.operators import usage as U
from lapse.session import join_path, new_run_path
from lapse.sources import registry as RG
from lapse.sources.feature_store import FEATURE_COLUMNS, read_feature_table, write_feature_table
from lapse.sources.tables import RAW_TABLES, read_csv_table, read_raw_tables, read_table


# The kinds of feature table that are kept for each input.
FULL, COHORT, NO_LEAKAGE = ({"feature_table": kind} for kind in ("full", "cohort", "no leakage"))


class FeatureJobError(RuntimeError):
    """The inputs would make the feature table wrong; nothing was written."""


def assemble_features(labels: DataFrame, members: DataFrame, trans: DataFrame, logs: DataFrame,
                      cutoff: str = CUTOFF_DATE, log_start: str = LOG_START_DATE,
                      recent_start: str = RECENT_START_DATE, cohort: DataFrame | None = None,
                      drop_after_cutoff: bool = False) -> DataFrame:
    """The lazy feature plan.

    ``cohort`` restricts usage features to those subscribers (others get 0);
    ``None`` gives usage features to every labelled subscriber.
    ``drop_after_cutoff`` removes payments and log rows dated after the cutoff
    before any other step.
    """
    drop_after = cutoff if drop_after_cutoff else None
    spine = labels.select("msno", "is_churn")
    prof = M.member_features(members, cutoff)
    pay = TX.transaction_features(trans, cutoff, drop_after=drop_after)
    # Without a cohort the left join onto the spine already keeps labelled
    # subscribers only, so the usage side needs no join of its own.
    use = U.usage_features(logs, cohort, log_start, recent_start, end=drop_after)
    joined = (spine.join(prof, "msno", "left")
              .join(pay, "msno", "left")
              .join(use, "msno", "left"))
    return joined.select(*feature_columns(prof)).na.fill(0)


def feature_columns(profiles: DataFrame) -> list[str]:
    """The feature table's columns; further profile columns follow the registration date."""
    at = FEATURE_COLUMNS.index("registration_init_time") + 1
    return [*FEATURE_COLUMNS[:at], *[c for c in profiles.columns if c not in FEATURE_COLUMNS], *FEATURE_COLUMNS[at:]]


def check_unique_keys(labels: DataFrame, members: DataFrame) -> None:
    """Fail when labels repeat a subscriber or a labelled subscriber has several profile rows.

    Both conditions come from one aggregation over labels and profiles
    together (combined map-side); only up to five offending keys reach the
    driver.
    """
    keys = (labels.select("msno", F.lit(1).alias("_l"), F.lit(0).alias("_m"))
            .unionByName(members.select("msno", F.lit(0).alias("_l"), F.lit(1).alias("_m"))))
    bad = (keys.groupBy("msno").agg(F.sum("_l").alias("labels"), F.sum("_m").alias("profiles"))
           .where((F.col("labels") > 1) | ((F.col("labels") > 0) & (F.col("profiles") > 1)))
           .limit(5).collect())
    repeated = [r.msno for r in bad if r.labels > 1]
    if repeated:
        raise FeatureJobError(f"churn_labels repeats msno values, e.g. {repeated}")
    if bad:
        raise FeatureJobError(
            f"labelled subscribers with several members rows, e.g. {[r.msno for r in bad]}")


def build_feature_table(spark: SparkSession, tables: dict[str, DataFrame], path: str,
                        cohort_fraction: float | None = None, seed: int = S.DEFAULT_SEED,
                        drop_after_cutoff: bool = False, cutoff: str = CUTOFF_DATE,
                        log_start: str = LOG_START_DATE,
                        recent_start: str = RECENT_START_DATE) -> DataFrame:
    """Check keys, build, overwrite the table at ``path`` and return it read back.

    Reading the written table back cuts the lineage for every later job and
    makes the row-count check a metadata-cheap count.
    """
    labels, members = tables["churn_labels"], tables["members"]
    check_unique_keys(labels, members)
    cohort = None
    if cohort_fraction is not None and cohort_fraction < 1.0:
        cohort = S.sample_cohort(labels, cohort_fraction, seed)
    df = assemble_features(labels, members, tables["transactions"], tables["user_logs"],
                           cutoff=cutoff, log_start=log_start, recent_start=recent_start,
                           cohort=cohort, drop_after_cutoff=drop_after_cutoff)
    write_feature_table(df, path)
    stored = read_feature_table(spark, path)
    n_out, n_in = stored.count(), labels.count()
    if n_out != n_in:
        raise FeatureJobError(f"feature table has {n_out} rows for {n_in} labels")
    return stored


def publish_features(spark: SparkSession, data_dir: str, variant: dict, **options) -> DataFrame:
    """Build a feature table aside, check it, then make it the current one for these inputs.

    A failed build leaves the current table in place.
    """
    run = RG.new_entry_run(spark, RG.input_key(spark, data_dir, variant), "features")
    table = build_feature_table(spark, read_raw_tables(spark, data_dir), join_path(run, "features.parquet"), **options)
    RG.mark_complete(spark, run)
    return table


def current_features(spark: SparkSession, data_dir: str, variant: dict | None = None) -> DataFrame:
    """The newest published feature table for these inputs; an error if there is none."""
    run = RG.latest_entry_run(spark, RG.input_key(spark, data_dir, variant or FULL), "features", RG.COMPLETE)
    if run is None:
        raise FeatureJobError(f"no feature table is stored for {data_dir}")
    return read_feature_table(spark, join_path(run, "features.parquet"))


def build_features_from_exports(spark: SparkSession, export_dir: str, path: str) -> DataFrame:
    """The full feature build from headered CSV exports, ``<export_dir>/<table>.csv``.

    Payments need no line numbers: a later line of the file corrects an earlier one.
    Further numeric profile columns become features. Overwrites the table at ``path``.
    """
    tables = {name: read_csv_table(spark, join_path(export_dir, f"{name}.csv"), name) for name in RAW_TABLES}
    return build_feature_table(spark, tables, path)


# ---------------------------------------------------------------- jobs


def member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned member profiles: bounded age, filled gender, parsed date, tenure, age group."""
    return M.member_features(read_table(spark, data_dir, "members"))


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid payment state and the de-duplicated payment rollup per subscriber."""
    return TX.transaction_features(read_table(spark, data_dir, "transactions"))


def usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening sums, capped seconds and recent share per labelled subscriber."""
    t = read_raw_tables(spark, data_dir, ("churn_labels", "user_logs"))
    return U.usage_features(t["user_logs"], t["churn_labels"])


def build_subscriber_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full feature build: usage features for every labelled subscriber; publishes the table."""
    return publish_features(spark, data_dir, FULL)


def build_subscriber_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped feature build: usage features only for a seeded 10% cohort."""
    return publish_features(spark, data_dir, COHORT, cohort_fraction=0.1, seed=S.DEFAULT_SEED)


def build_subscriber_features_no_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build that ignores payments and listening dated after the cutoff."""
    return publish_features(spark, data_dir, NO_LEAKAGE, drop_after_cutoff=True)


def feature_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full feature table to Parquet and read it back unchanged."""
    path = join_path(new_run_path(spark, "features-roundtrip"), "features.parquet")
    write_feature_table(full_feature_plan(spark, data_dir), path)
    return read_feature_table(spark, path)


def full_feature_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature build as a lazy plan, without writing (for downstream jobs).

    The key checks of the feature job run first, so every job built on this
    plan refuses the same inputs the feature job refuses.
    """
    t = read_raw_tables(spark, data_dir)
    check_unique_keys(t["churn_labels"], t["members"])
    return assemble_features(t["churn_labels"], t["members"], t["transactions"], t["user_logs"])


def stored_full_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table for these inputs, built once and then reused.

    Jobs that read features (scoring, evaluation, explanation, training) take
    the newest complete table stored for the same input files; the first one
    builds it with all checks of the feature job. The feature build is then
    paid once per input version instead of once per job.
    """
    try:
        return current_features(spark, data_dir)
    except FeatureJobError:
        return publish_features(spark, data_dir, FULL)


def sample_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-size seeded 10% cohort of labelled subscribers."""
    return S.sample_cohort(read_table(spark, data_dir, "churn_labels"), 0.1, S.DEFAULT_SEED)


def approx_cohort_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded Bernoulli 10% cohort: no count, no ranking, size varies."""
    return S.approx_cohort_sample(read_table(spark, data_dir, "churn_labels"), 0.1, S.DEFAULT_SEED)

