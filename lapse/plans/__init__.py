"""Runnable jobs.

Each job takes a SparkSession and the folder holding the input tables
(``<dir>/<table>.parquet``) and returns its result as a DataFrame. Jobs that
write (feature tables, models, logs) put their output in a fresh run folder
under ``spark.checkpoint.dir``.
"""
