from __future__ import annotations

import hashlib
import math
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from logsift.llm import langid, mixing, topk, warc
from tests.llm.helpers import TEXTS, no_documents, odd_documents


def test_targets_share_by_weight_below_the_caps():
    assert mixing.share_targets([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert mixing.share_targets([10, 100, 100], [5, 2, 1]) == [30.0, 120.0, 60.0]
    assert mixing.share_targets([0, 5], [5, 2]) == [0.0, 5.0]
    assert mixing.share_targets([], []) == []


def test_mix_meets_the_targets(spark):
    docs = odd_documents(spark)
    rows = mixing.mixed_words(docs).collect()
    sizes = [len((t or "").encode().split()) for t in TEXTS]
    source = {r.doc_id: r.source for r in docs.collect()}
    assert {r.doc_id: r.size for r in rows} == dict(enumerate(sizes)) and len(rows) == len(TEXTS)
    names = sorted(set(source.values()), key=lambda s: (s is None, s or ""))
    totals = [sum(n for i, n in enumerate(sizes) if source[i] == s) for s in names]
    targets = mixing.share_targets(totals, [(5, 2, 1)[i % 3] for i in range(len(names))])
    for name, total, target in zip(names, totals, targets):
        own = [r for r in rows if source[r.doc_id] == name]
        assert all(r.source_size == total and math.isclose(r.target, target) for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 1 + target / 200
    assert all(r.taken <= 3 * r.size for r in rows)
    assert sorted(mixing.mixed_words(docs.repartition(7)).collect()) == sorted(rows)
    assert mixing.mixed_words(no_documents(spark)).count() == 0


def test_sources_without_words_leave_the_others_their_mix(spark):
    schema = "doc_id bigint, text string, source string"
    rows = mixing.mixed_words(spark.createDataFrame([(1, None, "a"), (2, " ", "a"), (3, "two words", "b"), (4, "", "c")], schema)).collect()
    assert {r.doc_id: (r.size, r.taken) for r in rows} == {1: (0, 0), 2: (0, 0), 3: (2, 2), 4: (0, 0)}
    blank = mixing.mixed_words(spark.createDataFrame([(1, None, "a"), (2, " ", "b")], schema)).collect()
    assert {r.doc_id: (r.size, r.taken) for r in blank} == {1: (0, 0), 2: (0, 0)}


def test_schedule_keeps_every_stretch_close_to_the_shares(spark):
    quotas = [500, 300, 199, 1]
    slots = sorted(mixing.schedule(no_documents(spark), quotas).collect())
    assert [r.slot for r in slots] == list(range(1000))
    for i, quota in enumerate(quotas):
        assert sorted(r.rank for r in slots if r.source_at == i) == list(range(quota))
        for end in range(100, 1000, 100):
            assert abs(sum(r.source_at == i for r in slots[:end]) - quota * end / 1000) <= 5


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    code = langid.fit_language_code(docs.where("doc_id % 4 <> 0"))
    found = langid.identify_languages(docs.where("doc_id % 4 = 0"), code)
    right = found.join(docs, "doc_id").where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_letters_have_no_language(spark):
    docs = odd_documents(spark)
    rows = {r.doc_id: r for r in langid.identify_languages(docs, langid.fit_language_code(docs)).collect()}
    assert [rows[i].lang_pred for i in range(3)] == ["und"] * 3
    assert all(r.lang_pred in ("en", "de") and 0 <= r.score <= 1 for i, r in rows.items() if i > 2)
    nothing = langid.fit_language_code(no_documents(spark))
    assert {r.lang_pred for r in langid.identify_languages(docs, nothing).collect()} == {"und"}
    one = langid.fit_language_code(docs.where("lang = 'en'"))
    assert {r.lang_pred for r in langid.identify_languages(docs, one).collect()} == {"und", "en"}


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 9, 40])
def test_codewords_differ_in_many_bits(languages):
    code = langid.codewords(languages).astype(int)
    gaps = [(code[a] != code[b]).sum() for a in range(languages) for b in range(a)]
    assert min(gaps) >= max(1, code.shape[1] // 4)


@pytest.mark.parametrize("scale", [0.2, 1e9])
def test_top_k_equals_brute_force(spark, scale, monkeypatch):
    for name, value in (("NODE_ROWS", 100), ("BLOCK_ROWS", 40)):
        monkeypatch.setattr(topk, name, value)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    data = [(i, [float(x) for x in (centres[i % 6] + draw.normal(size=8) * 0.1) * scale]) for i in range(600)]
    data += [(1000 + i, data[0][1]) for i in range(30)] + [data[5], (2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (2020, [1.0])]
    found = topk.nearest_by_product(spark.createDataFrame(data, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    good = {i: [math.floor(64 * x) for x in v] + [0] * (8 - len(v)) for i, v in data if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    wrap = lambda x: (x + 2 ** 63) % 2 ** 64 - 2 ** 63
    for q in (i for i in good if i % 20 == 0):
        scores = sorted((-wrap(sum(a * b for a, b in zip(good[q], v))), i) for i, v in good.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)}
    if scale < 1:
        assert {tuple(r) for r in found} == expected
    else:
        assert len(found) == len(expected)


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (20, [3.0])], "vec_id bigint, embedding array<float>")
    rows = topk.nearest_by_product(few, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 20, 64 * 192), (0, 2, 1, 64 * 128), (20, 1, 1, 192 * 128), (20, 2, 0, 192 * 64)]
    assert topk.nearest_by_product(few.limit(0), F.lit(True)).count() == 0


def test_archives_round_trip(spark, scratch_dir):
    html = ["<p>" + "ä" * 600, "<p>short", None, "", "<i>" * 400, "<p>" + "ä" * 600, "<p>short", warc.EMPTY_FRAME * 200, "<p>" + "ä" * 600]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x.org/ü {i}\r\n", h, "z") for i, h in enumerate(html)],
                                  "page_id bigint, url string, html string, digest string").repartition(2)
    warc.write_archives(pages, f"{scratch_dir}/warc")
    rows = {r.page_id: r for r in warc.read_archives(spark, f"{scratch_dir}/warc").collect()}
    for i, text in enumerate(html):
        payload, refers = (text or "").encode(), 8 if i in (0, 5) else None
        assert rows[i][2:-1] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers else "response",
                               refers, None if refers else payload)
    warc.write_archives(pages.limit(0), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0


def test_damaged_archives_are_refused():
    records = [warc.format_record(i, "http://x.org", b"body" * i, None, "2026-01-01T00:00:00Z") for i in range(300)]
    data = b"".join(warc.encode_archive(iter(records)))
    assert list(warc.decode_archive(data)) == records
    assert warc.parse_record(records[3])["payload"] == b"body" * 3
    for bad in (records[3][:-5], records[3].replace(b"body", b"bodi"), records[3].replace(b"WARC-Date", b"Date"), b"junk"):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    with pytest.raises(ValueError):
        list(warc.decode_archive(data[:-3]))


def test_archives_of_other_writers(spark, scratch_dir):
    """Records made up for the test, as other tools write them."""
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hi</p>"
    info = {"WARC-Date": "2026-01-01T00:00:00Z", "WARC-Target-URI": "http://x.org/"}
    made = [("warcinfo", "application/warc-fields", b"software: x\r\n\r\n", {}), ("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\n\r\n", {}),
            ("response", "application/http; msgtype=response", page, {}),
            ("response", "application/http; msgtype=response", page, {"WARC-Payload-Digest": "sha1:" + hashlib.sha1(b"<p>hi</p>").hexdigest().upper()}),
            ("response", "application/http; msgtype=response", page, {"WARC-Payload-Digest": "sha256:00", "X-Note": "goes\r\n  on"}),
            ("revisit", "message/http", b"", {"WARC-Refers-To": "<urn:uuid:2>"}), ("resource", "text/plain", b"a\r\n\r\nb", {})]
    data = b""
    for i, (kind, content, block, more) in enumerate(made):
        fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{i}>", **info, **more, "Content-Type": content, "Content-Length": len(block)}
        data += zstandard.compress(b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n")
    Path(scratch_dir, "other.warc.zst").write_bytes(data)
    rows = sorted(warc.read_archives(spark, scratch_dir).collect(), key=lambda r: r.record_id)
    assert [r.record_type for r in rows] == [kind for kind, *_ in made]
    assert [r.payload for r in rows] == [made[0][2], b"", *[b"<p>hi</p>"] * 3, None, made[6][2]]
    assert {(r.page_id, r.refers_to) for r in rows} == {(None, None)}
    assert rows[5].payload_bytes is None and rows[2].payload_digest == hashlib.sha1(b"<p>hi</p>").hexdigest()


def test_archives_stay_small(spark, scratch_dir):
    pages = spark.range(2000).selectExpr("id as page_id", "'http://x.org' as url", "sha2(string(id), 512) as html").coalesce(1)
    warc.write_archives(pages, f"{scratch_dir}/many", archive_bytes=20_000)
    sizes = [file.stat().st_size for file in Path(scratch_dir, "many").glob("part-*")]
    assert len(sizes) > 5 and max(sizes) < 20_000 + warc.DICTIONARY_BYTES + 8 + 128 * 400
    found = warc.read_archives(spark, f"{scratch_dir}/many").select("page_id", F.col("payload").cast("string").alias("html"))
    assert found.exceptAll(pages.select("page_id", "html")).isEmpty() and found.count() == 2000
