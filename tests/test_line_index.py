"""The index of received lines, and how few files a day of requests takes."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from logsift.plans import incremental as INC
from logsift.plans import jobs as J
from logsift.plans import line_index as X
from logsift.plans.common import load_requests
from tests.helpers import as_bag

SCHEMA = "file_path string, line_no bigint"


def test_bitmaps_know_exactly_their_lines(spark):
    held = [("a", n) for n in (1, 7, 8, 32_768, 32_769, 10 ** 12)] + [("b", 0), ("b", -5)]
    asked = held + [("a", 0), ("a", 2), ("a", 9), ("a", 32_770), ("a", 10 ** 12 + 1), ("b", 5), ("b", 1), ("c", 1)]
    index = X.line_bitmaps(spark.createDataFrame(held, SCHEMA)).union(X.line_bitmaps(spark.createDataFrame(held[:2], SCHEMA)))
    found = X.mark_known(spark.createDataFrame(asked, SCHEMA), index).collect()
    assert {(r.file_path, r.line_no): r.known for r in found} == {line: line in held for line in asked}
    assert X.new_lines(spark.createDataFrame(asked, SCHEMA), index).count() == len(asked) - len(held)
    assert X.new_lines(spark.createDataFrame(asked, SCHEMA), index.limit(0)).count() == len(asked)


def test_a_stopped_day_is_indexed_again(spark, scratch_dir):
    def day(lines):
        return spark.createDataFrame(lines, SCHEMA)

    def lines(index_day):
        return X.read_index(spark, scratch_dir, "day date").where(f"day = '{index_day}'").selectExpr("sum(delivered_rows)", "sum(bitmap_count(lines))").first()

    X.index_day(day([("f", 1), ("f", 1), ("f", 2)]), scratch_dir, date(2026, 3, 2))
    X.index_day(day([("f", 2), ("f", 3)]), scratch_dir, date(2026, 3, 3))
    for _ in range(2):
        X.index_day(day([("f", 2), ("f", 3), ("f", 4), ("f", 4)]), scratch_dir, date(2026, 3, 3))
    assert tuple(lines("2026-03-02")) == (3, 2) and tuple(lines("2026-03-03")) == (4, 2)


@pytest.fixture()
def many_tasks(spark):
    """A session that reads and shuffles in many tasks, as for a large log."""
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_a_day_is_a_few_files_however_many_tasks_write(spark, small_dir, scratch_dir, many_tasks):
    stored = J.ingest_access_log_to(spark, small_dir, f"{scratch_dir}/requests")
    assert as_bag(stored.collect()) == as_bag(load_requests(spark, small_dir).collect())
    INC.incremental_ingest_run(spark, small_dir, f"{scratch_dir}/state")
    J.ingest_with_quarantine_to(spark, small_dir, f"{scratch_dir}/both")
    for table in ("requests", "state/requests", "both"):
        for folder in Path(scratch_dir, table).rglob("day=*"):
            assert len(list(folder.glob("*.parquet"))) <= 2, folder
