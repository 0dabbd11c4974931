"""A lasting index of the log lines already received, as bitmaps.

A line is one ``(file_path, line_no)``.  Each file's line numbers are cut into
buckets of 32,768, and a bucket's lines are the bits of one bitmap, so history
takes about a bit for each line.  New arrivals are compared with the
bitmaps of their own buckets, never with the lines themselves.

Every run stores the bitmaps of the lines that it saw first in a folder of its
own.  The index as of a run is what the folders before it hold together, so a run
that is repeated after a stop replaces its folder with the same content.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.columns import utc_date
from logsift.plans import state
from logsift.session import new_run_dir
from logsift.sources.tables import read_access_lines

_BUCKET = ["file_path", "bucket"]
BITMAP_SCHEMA = "file_path string, bucket bigint, lines binary, delivered_rows bigint"


def line_bitmaps(lines: DataFrame, counted: Column | None = None) -> DataFrame:
    """``file_path, bucket, lines, delivered_rows``: the line numbers of each bucket as a bitmap.

    With ``counted`` only rows for which it is true set their bit, while all rows
    count as delivered.
    """
    bit = F.bitmap_bit_position("line_no")
    return (lines.groupBy("file_path", F.bitmap_bucket_number("line_no").alias("bucket"))
            .agg(F.bitmap_construct_agg(bit if counted is None else F.when(counted, bit)).alias("lines"), F.count(F.lit(1)).alias("delivered_rows")))


def has_line(bitmap: Column, line_no: Column) -> Column:
    """Whether a bucket's bitmap holds a line; a missing bitmap holds none."""
    position = F.bitmap_bit_position(line_no)
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def mark_known(lines: DataFrame, index: DataFrame, name: str = "known") -> DataFrame:
    """``lines`` with a column that says whether ``index`` holds the line.

    Only bitmaps of the buckets that occur are joined.  A bucket has a bounded
    number of lines, so no file, however long, gathers in one task.
    """
    known = index.groupBy(*_BUCKET).agg(F.bitmap_or_agg("lines").alias("_lines"))
    return (lines.withColumn("bucket", F.bitmap_bucket_number("line_no")).join(known, _BUCKET, "left")
            .withColumn(name, has_line(F.col("_lines"), F.col("line_no"))).drop("bucket", "_lines").select(*lines.columns, name))


def new_lines(lines: DataFrame, index: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose line ``index`` doesn't hold."""
    return mark_known(lines, index, "_known").where(~F.col("_known")).drop("_known")


def read_index(spark: SparkSession, index_dir: str, run_column: str) -> DataFrame:
    """All stored bitmaps with the run that wrote them (``run_column``, as 'name type'); filter it to go back in time."""
    return spark.read.schema(f"{BITMAP_SCHEMA}, {run_column}").parquet(index_dir)


def index_day(lines: DataFrame, index_dir: str, day: date) -> None:
    """Adds one day's arrivals to the index; lines that an earlier day brought are left out."""
    spark = lines.sparkSession
    names = [name for name in state.list_names(spark, index_dir) if name.startswith("day=") and name < f"day={day}"]
    if names:
        marked = mark_known(lines, read_index(spark, index_dir, "day date").where(F.col("day") < F.lit(day)))
    else:
        marked = lines.withColumn("known", F.lit(False))
    line_bitmaps(marked, ~F.col("known")).write.mode("overwrite").parquet(f"{index_dir}/day={day}")


def index_arrivals(spark: SparkSession, data_dir: str, index_dir: str) -> DataFrame:
    """Brings the index up to date, a day of arrivals at a time, and reports every day.

    Starts with the latest day that is stored, as more of it may have arrived or a
    run may have stopped in it.  Returns ``arrival_date, delivered_rows, new_lines,
    repeated_rows``, from the index alone.
    """
    lines = read_access_lines(spark, data_dir).select("file_path", "line_no", utc_date("ingested_at").alias("day"))
    stored = [name.removeprefix("day=") for name in state.list_names(spark, index_dir) if name.startswith("day=")]
    open_days = lines.where(F.col("day") >= F.to_date(F.lit(max(stored)))) if stored else lines
    for row in open_days.select("day").where("day is not null").distinct().orderBy("day").collect():
        index_day(lines.where(F.col("day") == F.lit(row.day)).drop("day"), index_dir, row.day)
    if not state.exists(spark, index_dir):
        return spark.createDataFrame([], "arrival_date date, delivered_rows bigint, new_lines bigint, repeated_rows bigint")
    return (read_index(spark, index_dir, "day date").groupBy(F.col("day").alias("arrival_date"))
            .agg(F.sum("delivered_rows").alias("delivered_rows"), F.sum(F.bitmap_count("lines")).alias("new_lines"))
            .withColumn("repeated_rows", F.col("delivered_rows") - F.col("new_lines")))


def seen_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """New lines and repeats by arrival date; the latest date is run twice, as after a restart."""
    index_dir = f"{new_run_dir(spark, 'seen_line_index')}/index"
    index_arrivals(spark, data_dir, index_dir)
    return index_arrivals(spark, data_dir, index_dir)
