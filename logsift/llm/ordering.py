"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that each group's order is cut into; a power of two.
RANGES = 256


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: Column, name: str,
                  ties: Sequence[str] = (), ranges: int = RANGES) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before this one within ``keys``.

    ``order`` names a column of 64-bit hashes, so its values spread evenly and
    cutting them into ``ranges`` ranges splits even one group holding most rows.
    Each range is summed on its own and then shifted by the sum of the ranges
    before it.  ``keys`` must hold no nulls.  ``df`` is read twice, so it should
    be stored.
    """
    part = f"__range_{name}"
    cut = df.withColumn(part, F.shiftright(F.col(order), 64 - (ranges.bit_length() - 1)))
    within = (Window.partitionBy(*keys, part).orderBy(order, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    before = (Window.partitionBy(*keys).orderBy(part)
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (cut.groupBy(*keys, part).agg(F.sum(value).alias("__sum"))
              .withColumn("__start", F.coalesce(F.sum("__sum").over(before), F.lit(0)))
              .drop("__sum"))
    return (cut.withColumn("__within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(starts, [*keys, part])
            .withColumn(name, F.col("__start") + F.col("__within"))
            .drop("__start", "__within", part))
