"""Session-level helpers: where jobs keep their files, and how they stay time-zone safe."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Session setting that names the folder jobs write their results and state under.
OUTPUT_ROOT_CONF = "spark.logsift.outputDir"


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs may write tables and checkpoints.

    Taken from ``spark.logsift.outputDir`` if set, else from the cluster's
    ``spark.checkpoint.dir``.  Only a local-mode session with neither setting
    gets a fresh private folder (and that folder becomes its checkpoint dir);
    a cluster session without a shared folder is a configuration error, since
    a machine-local folder would not be visible to other executors.
    """
    conf = spark.conf
    root = conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.logsift.outputDir) to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="logsift-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Runs a block with one session setting changed, then puts the old value back."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, for plans that read it several times."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)
