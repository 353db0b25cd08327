"""Readers and writers: CSV exports with declared schemas, the feature table, the prediction log."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lapse.sources.feature_store import read_feature_table
from lapse.sources.prediction_log import LOG_COLUMNS, append_predictions, read_log
from lapse.sources.tables import RAW_TABLES, read_csv_table, read_table
from tests.compare import _key, spark_rows


@pytest.mark.parametrize("name", RAW_TABLES)
def test_csv_export_reads_back_with_declared_types(spark, sf0001, tmp_path, name):
    df = read_table(spark, sf0001, name)
    # Columns in another order plus an extra one: the reader matches by header name.
    export = df.select(*reversed(df.columns), F.lit("x").alias("extra_column"))
    path = str(tmp_path / name)
    export.write.option("header", True).csv(path)
    back = read_csv_table(spark, path, name)
    assert back.schema == df.schema
    assert sorted(spark_rows(back), key=_key) == sorted(spark_rows(df), key=_key)


def test_missing_feature_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_feature_table(spark, str(tmp_path / "absent")).count()


def test_prediction_log_ids_stay_unique_across_appends(spark, tmp_path):
    path = str(tmp_path / "log")
    rows = spark.range(50).select(F.lit(None).cast("string").alias("features"),
                                  (F.col("id") / 50).alias("probability"),
                                  (F.col("id") % 2).cast("int").alias("prediction")).repartition(4)
    first = append_predictions(spark, rows, path)
    second = append_predictions(spark, rows, path)
    assert first.select(*LOG_COLUMNS).count() == 50 and second.count() == 50
    assert first.select("scored_at").distinct().count() == 1
    log = read_log(spark, path)
    assert log.count() == 100 and log.select("log_id").distinct().count() == 100
