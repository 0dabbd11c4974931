"""Plain-text log files: one request per line."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_log_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text log files (a path, folder or glob, or a list of them), one row per line.

    The result has the single column ``value``; files are concatenated and
    duplicate lines are kept.
    """
    return spark.read.text(paths)


def write_log_lines(lines: DataFrame, path: str, mode: str = "errorifexists", column: str = "value") -> None:
    """Write one newline-terminated line per row of ``column`` into folder ``path``.

    The folder holds one part file per partition.  By default an existing folder
    makes the write fail; pass ``mode="overwrite"`` to replace it.
    """
    lines.select(column).write.mode(mode).text(path)


#: Where a line was read: its file, the part of the file that one task reads, and its place in that task.
PLACE = ["_file", "_part", "_at"]


def read_placed_lines(spark: SparkSession, paths: str | list[str], base_path: str | None = None) -> DataFrame:
    """Text log files with every line's ``PLACE``, from which ``number_lines`` tells its number.

    A file that several paths or patterns name is read once.  Only a newline ends a
    line.  With ``base_path`` the folders below it that are named ``column=value`` give columns.
    """
    files = [re.sub(r"([{}\[\]*?\\])", r"\\\1", unquote(name)) for name in sorted(spark.read.text(paths).inputFiles())]
    reader = spark.read.option("lineSep", "\n")
    if base_path:
        reader = reader.option("basePath", base_path)
    if not files:
        return spark.createDataFrame([], "value string, _file string, _part bigint, _at bigint")
    return reader.text(files).select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_part"),
                                     F.monotonically_increasing_id().alias("_at"))


def number_lines(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``rows`` with ``line_no``, the number in its file, in place of ``PLACE``.

    ``rows`` come from ``lines`` (``read_placed_lines``) and may leave out some of
    them.  Lines are counted in each part of a file, and the counts of the parts
    before give a part's first number, so files may be split anywhere and no task
    reads a whole file.  The counts have one row for each part.
    """
    earlier = Window.partitionBy("_file").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (lines.groupBy("_file", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .select("_file", "_part", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    return rows.join(starts, ["_file", "_part"]).withColumn("line_no", F.col("_at") + F.col("_shift")).drop(*PLACE, "_shift")
