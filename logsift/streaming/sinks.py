"""An idempotent versioned sink for streaming aggregates.

Update-mode aggregations emit, per micro-batch, the keys whose values changed.
``versioned_writer`` writes each micro-batch to its own ``batch_id=<n>``
folder, replacing it if the batch is replayed after a restart, so the sink is
exactly-once.  ``latest_versions`` reads the table back as the newest version
of every key -- the current result, including windows still open when the
stream stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def versioned_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_versions(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The newest row of every key written by ``versioned_writer``, or the newest of batches earlier than ``before``."""
    table = spark.read.parquet(path)
    if before is not None:
        table = table.where(F.col("batch_id") < before)
    values = [c for c in table.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), "batch_id")
    return table.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
