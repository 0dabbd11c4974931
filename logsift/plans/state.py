"""Small committed-state files for jobs that run repeatedly.

A job's state folder holds data written by Spark plus a ``_commits`` folder
with one JSON file per committed run.  A run writes its data first and its
commit file last; the commit file is written to a temporary name and renamed,
so readers see either the whole commit or none of it.  Files go through
Hadoop's FileSystem API, so the same code works on local disks, HDFS or object
stores.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON document atomically (temporary name, then rename)."""
    fs, p, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(json.dumps(payload, sort_keys=True).encode("utf-8")))
    out.close()
    if fs.exists(p):
        raise FileExistsError(path)
    if not fs.rename(tmp, p):
        raise OSError(f"could not commit {path}")


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON document written by ``write_json``."""
    fs, p, jvm = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return json.loads("\n".join(lines))


def last_commit(spark: SparkSession, state_dir: str) -> dict | None:
    """The latest committed run, or None before the first commit."""
    folder = f"{state_dir}/_commits"
    done = [name for name in list_names(spark, folder) if name.endswith(".json")]
    return read_json(spark, f"{folder}/{done[-1]}") if done else None


def commit(spark: SparkSession, state_dir: str, run: int, payload: dict) -> None:
    """Record run ``run`` as committed with ``payload``; a run commits at most once."""
    write_json(spark, f"{state_dir}/_commits/{run:010d}.json", {"run": run, **payload})
