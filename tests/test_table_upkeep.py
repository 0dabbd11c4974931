"""Compacting the request table, and the copy of it that can be shared."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter
from pathlib import Path

from logsift.plans import incremental as INC
from logsift.plans import jobs as J
from logsift.plans.common import load_requests
from tests.helpers import as_bag


def test_compaction_keeps_every_row_and_rests_when_done(spark, odd_dir, scratch_dir):
    cuts = INC.arrival_cutoffs(spark, odd_dir, 3)
    for until in cuts[:2]:
        INC.incremental_ingest_run(spark, odd_dir, scratch_dir, until)
    rows = as_bag(INC.committed_requests(spark, scratch_dir).collect())
    report = INC.compact_requests(spark, scratch_dir).collect()
    assert any(r.files_before > 1 for r in report) and all(r.files_after == 1 for r in report)
    assert sum(r.requests for r in report) == len(rows)
    assert as_bag(INC.committed_requests(spark, scratch_dir).collect()) == rows
    again = INC.compact_requests(spark, scratch_dir).collect()
    assert as_bag(again) == as_bag((r.request_date, r.requests, 1, 1) for r in report)

    INC.incremental_ingest_run(spark, odd_dir, scratch_dir, cuts[2])
    assert as_bag(INC.committed_requests(spark, scratch_dir).collect()) == as_bag(load_requests(spark, odd_dir).collect())


def test_a_compaction_stopped_before_its_commit_changes_nothing(spark, odd_dir, scratch_dir, monkeypatch):
    INC.incremental_ingest_run(spark, odd_dir, scratch_dir)
    rows = as_bag(INC.committed_requests(spark, scratch_dir).collect())

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(INC.state, "commit", stopped)
        try:
            INC.compact_requests(spark, scratch_dir)
        except KeyboardInterrupt:
            pass
    assert as_bag(INC.committed_requests(spark, scratch_dir).collect()) == rows
    INC.compact_requests(spark, scratch_dir)
    assert as_bag(INC.committed_requests(spark, scratch_dir).collect()) == rows


def test_a_small_target_leaves_several_files(spark, odd_dir, scratch_dir):
    for until in INC.arrival_cutoffs(spark, odd_dir, 12):
        INC.incremental_ingest_run(spark, odd_dir, scratch_dir, until)
    first = INC.compact_requests(spark, scratch_dir, target_bytes=40_000).collect()
    assert all(r.files_after <= r.files_before for r in first) and any(1 < r.files_after < r.files_before for r in first)
    second = INC.compact_requests(spark, scratch_dir, target_bytes=40_000).collect()
    assert as_bag((r.request_date, r.files_after) for r in first) == as_bag((r.request_date, r.files_after) for r in second)


def test_every_merged_file_is_written_by_its_own_task(spark, odd_dir, scratch_dir):
    for until in INC.arrival_cutoffs(spark, odd_dir, 3):
        INC.incremental_ingest_run(spark, odd_dir, scratch_dir, until)
    report = INC.compact_requests(spark, scratch_dir).collect()
    files = list(Path(scratch_dir).glob("requests/run=4/day=*/part-*"))
    assert len(files) == sum(r.files_before > 1 for r in report) > 3
    assert len({f.name.split("-")[1] for f in files}) == len(files)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_pseudonyms_hide_addresses_and_keep_counts(spark, odd_dir, scratch_dir):
    requests = load_requests(spark, odd_dir)
    key = b"made up for this test"
    shared = J.pseudonymised_requests_to(requests, f"{scratch_dir}/a", key)
    expected = [(hmac.new(key, r.ip.encode(), hashlib.sha256).hexdigest(), r.timestamp, r.method, r.url.split("?")[0], r.status, r.bytes)
                for r in requests.collect()]
    assert as_bag(shared.collect()) == as_bag(expected)
    other = J.pseudonymised_requests_to(requests, f"{scratch_dir}/b", b"another made-up key")
    clients, others = (Counter(r.client for r in t.collect()) for t in (shared, other))
    assert not clients.keys() & others.keys() and sorted(clients.values()) == sorted(others.values())
