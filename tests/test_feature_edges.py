"""Edge cases of the feature operators on small rows built here (all values made up)."""

import datetime as dt

import pytest

from lapse.operators import members as M
from lapse.operators import transactions as TX
from lapse.operators import usage as U
from lapse.plans.features import FeatureJobError, assemble_features, check_unique_keys
from lapse.sources.tables import SCHEMAS

D = dt.date


def members_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["members"])


def trans_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["transactions"])


def logs_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["user_logs"])


def test_age_cleaning_and_groups(spark):
    bds = [-5, 0, None, 18, 19, 35, 36, 50, 51, 1051, 1]
    df = members_df(spark, [(f"m{i}", 1, b, None, 3, 20170101) for i, b in enumerate(bds)])
    got = {r.msno: (r.bd, r.age_group) for r in M.member_features(df).collect()}
    assert [got[f"m{i}"] for i in range(len(bds))] == [
        (None, None), (None, None), (None, None), (18, "0-18"), (19, "19-35"), (35, "19-35"),
        (36, "36-50"), (50, "36-50"), (51, "51+"), (100, "51+"), (1, "0-18")]


def test_registration_dates_and_tenure(spark):
    raw = [20170301, 20170410, 20170230, 0, None, 2017031, 99991231]
    df = members_df(spark, [(f"m{i}", 1, 20, "female", 3, r) for i, r in enumerate(raw)])
    got = {r.msno: (r.registration_init_time, r.tenure_days, r.gender) for r in M.member_features(df).collect()}
    assert got["m0"] == (D(2017, 3, 1), 30, "female")
    assert got["m1"] == (D(2017, 4, 10), -10, "female")
    for i in (2, 3, 4, 5):
        assert got[f"m{i}"][:2] == (None, None)
    assert got["m6"][0] == D(9999, 12, 31)


def test_gender_fill(spark):
    df = members_df(spark, [("a", 1, 20, None, 3, 20170101), ("b", 1, 20, " Male", 3, 20170101)])
    got = {r.msno: r.gender for r in M.member_features(df).collect()}
    assert got == {"a": "unknown", "b": " Male"}


def test_validity_and_same_day_dedup(spark):
    rows = [
        # msno, method, plan, list, paid, auto, tdate, expire, cancel, line
        ("a", 41, 30, 149, 149, 1, 20170301, 20170301, 0, 1),   # expiry equal: kept
        ("a", 41, 30, 149, 149, 1, 20170302, 20170301, 0, 2),   # expiry before: dropped
        ("a", 41, 30, 149, 149, 1, 20170303, 20170431, 0, 3),   # invalid expiry: dropped
        ("b", 41, 30, 149, 99, 1, 20170310, 20170410, 0, 10),    # same day, lower line
        ("b", 41, 30, 149, 129, 0, 20170310, 20170410, 0, 11),   # same day, higher line wins
        ("c", 41, 30, 149, 99, 1, 20170310, 20170410, 0, 20),    # earlier line survives
        ("c", 41, 30, 149, 129, 0, 20170310, 20170230, 0, 21),   # later line is invalid
    ]
    kept = {r.line_no for r in TX.dedup_transactions(TX.valid_transactions(trans_df(spark, rows))).collect()}
    assert kept == {1, 11, 20}
    feats = {r.msno: r for r in TX.transaction_features(trans_df(spark, rows)).collect()}
    assert feats["b"].trans_count == 1 and feats["b"].last_actual_amount_paid == 129
    quarantine = {r.line_no: r.reason for r in TX.transaction_quarantine(trans_df(spark, rows)).collect()}
    assert quarantine == {2: "expires_before_transaction", 3: "bad_expire_date", 10: "superseded",
                          21: "bad_expire_date"}


def test_latest_row_keeps_its_nulls(spark):
    rows = [("a", 41, 30, 149, 149, 1, 20170101, 20170201, 0, 1),
            ("a", 41, 30, 149, None, 1, 20170301, 20170401, 0, 2)]
    f = TX.transaction_features(trans_df(spark, rows)).first()
    assert f.last_actual_amount_paid is None and f.last_has_discount == 0
    assert f.avg_paid == 149.0 and f.total_paid == 149 and f.trans_count == 2
    assert f.trans_tenure_days == 89


def test_discount_flags(spark):
    rows = [("a", 41, 30, 149, p, 1, 20170101, 20170201, 0, i) for i, p in enumerate([99, 149, 180, None])]
    got = [(r.discount_amount, r.has_discount) for r in
           TX.transaction_discounts(trans_df(spark, rows)).orderBy("line_no").collect()]
    assert got == [(50, 1), (0, 0), (-31, 0), (None, 0)]


def test_usage_window_clip_and_ratio(spark):
    rows = [("a", 20161130, 1, 1, 1, 1, 1, 1, 500.0), ("a", 20161201, 1, 1, 1, 1, 1, 1, 90000.0),
            ("a", 20170228, 1, 1, 1, 1, 1, None, -5.0), ("a", 20170301, 1, 1, 1, 1, 1, 1, 21600.0),
            ("z", 20170301, 0, 0, 0, 0, 0, 0, 0.0)]
    ids = spark.createDataFrame([("a",), ("z",)], "msno string")
    got = {r.msno: r for r in U.usage_features(logs_df(spark, rows), ids).collect()}
    a = got["a"]
    assert (a.total_secs_sum, a.recent_total_secs, a.recent_secs_ratio) == (108000.0, 21600.0, 0.2)
    assert a.num_unq_sum == 2 and a.num_25_sum == 3
    assert got["z"].recent_secs_ratio == 0.0


def test_label_without_other_rows_is_zero_filled(spark):
    labels = spark.createDataFrame([("solo", 1)], SCHEMAS["churn_labels"])
    empty = lambda name: spark.createDataFrame([], SCHEMAS[name])
    row = assemble_features(labels, empty("members"), empty("transactions"), empty("user_logs")).first()
    d = row.asDict()
    assert d["gender"] is None and d["age_group"] is None and d["registration_init_time"] is None
    assert all(v == 0 for k, v in d.items()
               if k not in ("msno", "is_churn", "gender", "age_group", "registration_init_time"))


def test_duplicate_labelled_member_fails(spark):
    labels = spark.createDataFrame([("a", 0), ("b", 1)], SCHEMAS["churn_labels"])
    members = members_df(spark, [("a", 1, 20, None, 3, 20170101), ("a", 1, 20, None, 3, 20170101),
                                 ("x", 1, 20, None, 3, 20170101), ("x", 1, 20, None, 3, 20170101)])
    with pytest.raises(FeatureJobError):
        check_unique_keys(labels, members)
    check_unique_keys(labels, members.where("msno = 'x'"))


def test_duplicate_member_keys_report(spark):
    labels = spark.createDataFrame([("a", 0)], SCHEMAS["churn_labels"])
    members = members_df(spark, [("a", 1, 20, None, 3, 1), ("a", 2, 20, None, 3, 1),
                                 ("A", 1, 20, None, 3, 1), ("x", 1, 20, None, 3, 1), ("x", 1, 20, None, 3, 1)])
    got = {r.msno: (r.member_rows, r.is_labelled) for r in M.duplicate_member_keys(members, labels).collect()}
    assert got == {"a": (2, True), "x": (2, False)}
