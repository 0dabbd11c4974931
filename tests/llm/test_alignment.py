"""Aligned tokens against a plain walk over the bytes."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from logsift.llm import alignment
from logsift.llm.tables import cut_lineage
from tests.llm.helpers import TEXTS, no_documents, odd_documents


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def plain_alignment(text):
    """Groups and linked pairs of a text, by the libraries' own tokens and a set of bytes for each."""
    folder = os.environ["TOKENIZER_DIR"]
    first, second = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    first.encode_special_tokens = True
    # Byte-level entries write the printable bytes as themselves and number the others from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text) for p in [second.id_to_piece(i)]]
    if not text or b"".join(x for _, x in b) != (" " + text).encode() or b"".join(x for _, x in a) != (" " + text).encode():
        return "", 0, 0, []
    spans = []
    for tokens in (a, b):
        at, own = 0, []
        for i, x in tokens:
            own.append((i, at, at + len(x)))
            at += len(x)
        spans.append(own)
    cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    groups = [[[i for i, s, e in own if low <= s and e <= high] for own in spans] for low, high in zip([0, *cuts], cuts)]
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    return ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups), len(a), len(b), links


SHORT = [*(t for t in TEXTS if len(t or "") < 2000), "▁ piece", "<s> </s> <|endoftext|> <0x41>", "日本語 ½ \x00 \U0001F600", "  double  blanks ", "\n", "ﬁ ligature", "same same"]


@pytest.mark.parametrize("block_pairs", [50, 1 << 21])
def test_alignment_equals_a_plain_walk(spark, monkeypatch, block_pairs):
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", block_pairs)
    monkeypatch.setattr(alignment, "BATCH_CHARS", 3000)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(SHORT)], "doc_id bigint, text string, pairs string, block int").repartition(2)
    aligned = cut_lineage(alignment.align_tokens(docs, *paths()))
    groups = {r.doc_id: r.groups for r in aligned.collect()}
    expected = [plain_alignment(t or "") for t in SHORT]
    counts = Counter(pair for *_, links in expected for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    rows = alignment.weigh_links(aligned).collect()
    assert len(rows) == len(SHORT) == len(groups)
    for r in rows:
        text, n_a, n_b, links = expected[r.doc_id]
        assert groups[r.doc_id] == text
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(text.split(";")) if text else 0, len(links))
        assert r.count_sum == sum(counts[x] for x in links)
        assert r.n_best == sum(counts[x] == highest[x[0]] for x in links)


def test_pointers_reach_the_end_of_a_long_group():
    """Tokens of two bytes, one tokenisation shifted by a byte: they end together only at the very end."""
    a_ends, b_ends = np.arange(2, 20_001, 2), np.append(np.arange(1, 20_000, 2), 20_000)
    a, b = alignment.group_labels(a_ends, b_ends)
    assert set(a) == set(b) == {len(a) + len(b) - 1}


def test_long_texts_and_none(spark):
    aligned = cut_lineage(alignment.align_tokens(odd_documents(spark), *paths()))
    rows = {r.doc_id: r for r in alignment.weigh_links(aligned).collect()}
    assert len(rows) == len(TEXTS) and rows[6].n_links >= max(rows[6].n_a, rows[6].n_b) > 20_000
    assert rows[0].n_a == rows[1].n_b == rows[0].count_sum == 0
    assert alignment.weigh_links(cut_lineage(alignment.align_tokens(no_documents(spark), *paths()))).count() == 0
