"""Where trained models live between jobs.

A training run saves its model in a fresh folder under a key derived from
the input tables (path, size and modification time of each file) and the
training recipe. Scoring and explanation jobs load the latest complete run
saved for the same inputs, and train one only when none exists yet. Runs
are never overwritten; a run counts as complete once its marker exists.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import pathlib
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from lapse.session import join_path, work_path
from lapse.sources.tables import RAW_TABLES, table_path


COMPLETE = "complete"


def _status(spark: SparkSession, path: str) -> tuple[int, int]:
    """Total size of the files below a path, and the time of the latest change to any of them."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size, changed = 0, int(fs.getFileStatus(p).getModificationTime())
    files = fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        size += int(status.getLen())
        changed = max(changed, int(status.getModificationTime()))
    return size, changed


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run, such as a checkpoint that a newer one replaces."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


_CODE_FINGERPRINT: list[str] = []


def code_fingerprint() -> str:
    """Hash of this package's source, so stored results never outlive the code that made them."""
    if not _CODE_FINGERPRINT:
        root = pathlib.Path(__file__).resolve().parent.parent
        h = hashlib.sha1()
        for p in sorted(root.rglob("*")):
            if p.suffix in (".py", ".sql") and p.is_file():
                h.update(p.relative_to(root).as_posix().encode())
                h.update(p.read_bytes())
        _CODE_FINGERPRINT.append(h.hexdigest()[:16])
    return _CODE_FINGERPRINT[0]


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Put a small file in place whole; False, and nothing changed, if the path exists."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = target.getFileSystem(conf)
    aside = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    out = fs.create(aside, False)
    out.write(bytearray(text.encode()))
    out.close()
    qualified = fs.makeQualified(target)
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(qualified.toUri(), conf).rename(fs.makeQualified(aside), qualified, options)
    except Py4JJavaError:
        fs.delete(aside, False)
        if not fs.exists(target):
            raise
        return False
    return True


def mark_complete(spark: SparkSession, run: str) -> None:
    """Publish a checked run: readers only look at runs with this mark."""
    create_once(spark, join_path(run, COMPLETE), "")


def input_key(spark: SparkSession, data_dir: str, recipe: dict, tables: Iterable[str] = RAW_TABLES) -> str:
    """Key of stored results: input files (path, size, modification time), recipe and code."""
    parts = [(t, table_path(data_dir, t), *_status(spark, table_path(data_dir, t))) for t in tables]
    blob = json.dumps({"inputs": parts, "recipe": recipe, "code": code_fingerprint()},
                      sort_keys=True, default=str)
    return hashlib.sha1(blob.encode()).hexdigest()[:16]


def entry_path(spark: SparkSession, key: str, *parts: str) -> str:
    return join_path(work_path(spark, "registry", key), *parts)


def new_entry_run(spark: SparkSession, key: str, kind: str) -> str:
    """A fresh folder for one run; names sort by creation time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return entry_path(spark, key, kind, f"{stamp}-{uuid.uuid4().hex[:8]}")


def latest_entry_run(spark: SparkSession, key: str, kind: str, marker: str) -> str | None:
    """The newest run folder of ``kind`` that contains ``marker``, or None."""
    root = entry_path(spark, key, kind)
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted((st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()), reverse=True)
    for name in names:
        if path_exists(spark, join_path(root, name, marker)):
            return join_path(root, name)
    return None
