"""Run folders for jobs that write outputs: fresh paths, completion markers, latest run lookup.

A run writes everything under ``<shared>/newsprism/<job>/<input key>/<run id>/``
and marks itself complete with an empty ``_DONE`` file last, so a reader never
picks up a half-written run, and a job killed midway leaves nothing that looks
finished. Run ids start with a UTC timestamp, so the latest run sorts last.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession

from newsprism.session import path_exists, path_fingerprint, shared_dir

DONE = "_DONE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_key(spark: SparkSession, input_path: str, *params) -> str:
    """Short key of an input (path, size, modification time) and job parameters."""
    text = "|".join([path_fingerprint(spark, input_path), *map(str, params)])
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def job_root(spark: SparkSession, job: str, key: str) -> str:
    return f"{shared_dir(spark)}/newsprism/{job}/{key}"


def new_run(spark: SparkSession, job: str, key: str) -> str:
    """A fresh run folder path; it does not exist yet."""
    run_id = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
    return f"{job_root(spark, job, key)}/{run_id}"


def require_free(spark: SparkSession, *paths: str) -> None:
    """Fail before any work when an output path already exists."""
    taken = [p for p in paths if path_exists(spark, p)]
    if taken:
        raise FileExistsError(f"output path already exists: {', '.join(taken)}")


def mark_done(spark: SparkSession, run_dir: str) -> None:
    p, fs = _fs(spark, f"{run_dir}/{DONE}")
    fs.create(p, False).close()


def latest_run(spark: SparkSession, job: str, key: str) -> str | None:
    """The newest complete run folder of a job for an input, or None."""
    root, fs = _fs(spark, job_root(spark, job, key))
    if not fs.exists(root):
        return None
    runs = sorted(str(s.getPath().toString()) for s in fs.listStatus(root) if s.isDirectory())
    for run in reversed(runs):
        if path_exists(spark, f"{run}/{DONE}"):
            return run
    return None


def open_run(spark: SparkSession, job: str, key: str) -> str:
    """The newest run folder if it is unfinished, so that a stopped job goes on, else a new one."""
    found = children(spark, job_root(spark, job, key))
    if found and not path_exists(spark, f"{found[-1]}/{DONE}"):
        return found[-1]
    return new_run(spark, job, key)


# Attempt folders: a step that may be retried writes each attempt to its own new
# folder and never overwrites; Spark's _SUCCESS marks the attempt that finished.


def write_attempt(df, base: str) -> str:
    """Write ``df`` as Parquet to a new attempt folder under ``base``; returns its path."""
    path = f"{base}/attempt-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return path


def complete_attempt(spark: SparkSession, base: str) -> str | None:
    """The first finished attempt folder under ``base``, or None."""
    root, fs = _fs(spark, base)
    if not fs.exists(root):
        return None
    attempts = sorted(str(s.getPath().toString()) for s in fs.listStatus(root) if s.isDirectory())
    for attempt in attempts:
        if path_exists(spark, f"{attempt}/_SUCCESS"):
            return attempt
    return None


def children(spark: SparkSession, base: str) -> list[str]:
    """Sub-folders of ``base`` in name order (empty when ``base`` does not exist)."""
    root, fs = _fs(spark, base)
    if not fs.exists(root):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(root) if s.isDirectory())
