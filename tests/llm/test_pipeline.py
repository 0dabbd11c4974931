"""The corpus pipeline, stage by stage, on a few documents made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline
from logsift.llm.tables import DOCUMENTS_SCHEMA
from tests.llm.helpers import prose


def write_documents(spark, folder, rows):
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def rows():
    """Twenty clean texts of two sources, two copies of the first, and rows without a letter."""
    clean = [(i, prose(i, 300), "en", "web" if i % 2 else None, None) for i in range(20)]
    return [*clean, (20, prose(0, 300), None, "web", 1), (21, prose(0, 300), "en", None, 1),
            (22, None, "en", "web", 0), (23, "", None, None, 0), (24, "12 34 !", "en", "web", 7)]


def test_stages_drop_only_what_they_should(spark, tmp_path, rows):
    docs = corpus_pipeline.read_documents(spark, write_documents(spark, tmp_path, rows))
    kept = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept == [set(range(22)), set(range(1, 20)) | {21}, set(range(1, 20)) | {21}]


def test_null_and_shared_ids_lose_no_clean_document(spark, tmp_path):
    texts = [prose(i, 300) for i in range(6)]
    ids = [None, None, 7, 7, 8, 9]
    rows = [*((i, t, "en", "web", 0) for i, t in zip(ids, texts)), (8, "12 34", "en", "web", 0), (9, texts[5], "en", "web", 0)]
    docs = corpus_pipeline.read_documents(spark, write_documents(spark, tmp_path, rows))
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(r.text for r in docs.collect()) == sorted(texts)


def test_packed_pieces_are_whole_documents(spark, tmp_path, rows):
    packed = corpus_pipeline.run(spark, write_documents(spark, tmp_path, rows)).collect()
    assert {r.doc_id for r in packed} <= set(range(1, 20)) | {21}
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for (a, start, length), (b, following, _) in zip(places, places[1:]):
        assert following == (start + length if a == b else 0)


def test_without_known_languages_nothing_is_rejected(spark, tmp_path, rows):
    docs = corpus_pipeline.read_documents(spark, write_documents(spark, tmp_path, [(i, t, None, s, n) for i, t, _, s, n in rows]))
    assert corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).count() == len(rows)


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).count() == 0
