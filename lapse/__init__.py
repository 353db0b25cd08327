"""Subscriber-retention analytics on Spark.

The package turns member profiles, payment histories and daily listening logs
into one feature row per labelled subscriber, trains and cross-validates a
boosted-tree churn model, scores tables and request streams into an
append-only prediction log, and explains every score with exact per-feature
Shapley values.

Layout:

* ``functions`` - column expressions (date parsing, clipping, request checks).
* ``sources``   - declared schemas, table readers and writers, the prediction log.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - runnable jobs that read a directory of tables and return a result.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
