from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from logsift.llm import packing, shards
from logsift.llm.tokens import default_vocabulary, load_encoding, text_ids
from tests.llm.helpers import TEXTS, no_documents, odd_documents


def reference_ids(texts):
    """Ids by an independent tokenizer of the same vocabulary."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [[*e.ids, 2] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_those_of_another_tokenizer():
    texts = ["don't  stop  now \n\n x y\x1c z ", "  lead", "tail   ", "\t\n", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "a1b2 ½ ²", "日本語 text", *TEXTS[:20]]
    encoding = load_encoding(default_vocabulary())
    assert [[*text_ids(encoding, t or ""), 2] for t in texts] == reference_ids(texts)


def test_packing_places_every_token_once(spark):
    rows = packing.pack_documents(odd_documents(spark)).collect()
    ids = reference_ids(TEXTS)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], dtype="<u4")
        assert r.ids_crc32 == zlib.crc32(part.tobytes())
    for doc_id, found in pieces.items():
        found.sort(key=lambda r: r.piece)
        assert [r.piece for r in found] == list(range(len(found)))
        assert [r.start for r in found] == [sum(p.length for p in found[:i]) for i in range(len(found))]
        assert sum(r.length for r in found) == len(ids[doc_id])
        assert len(found) == 1 or all(r.length == 1024 for r in found[1:])
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024
    assert len(pieces) == len(TEXTS)
    assert len(sequences) <= -(-sum(map(len, ids)) // 1024) + 2


def test_program_uses_all_pieces_and_nearly_fills_the_sequences():
    draw = np.random.default_rng(5)
    sizes = np.append(np.clip(draw.lognormal(5.5, 1.2, 20_000), 1, 1024).astype(int), [600] * 9_000)
    lengths, counts = np.unique(sizes, return_counts=True)
    runs = packing.solve_configurations(lengths, counts, 1024)
    assert (sum(copies * amount for copies, amount in runs) <= counts * (1 + 1e-9)).all()
    plan = packing.plan_sequences(lengths, counts, 1024)
    assert (sum(copies * times for copies, times in plan) == counts).all()
    assert all((copies * lengths).sum() <= 1024 for copies, _ in plan)
    assert sum(times for _, times in plan) <= 1.01 * max(sizes.sum() / 1024, (sizes > 512).sum())


def test_program_packs_nearly_all_and_beats_plain_filling():
    """Pieces of just over half a sequence, which filling the largest first pairs badly."""
    draw = np.random.default_rng(5)
    lengths, counts = np.unique(np.append(draw.integers(200, 500, 20_000), [520] * 10_000), return_counts=True)
    runs = packing.solve_configurations(lengths, counts, 1024)
    assert sum(int(amount) * (copies @ lengths) for copies, amount in runs) > 0.97 * (counts @ lengths)
    planned = sum(times for _, times in packing.plan_sequences(lengths, counts, 1024))
    filled = sum(times for _, times in packing.round_configurations([], lengths, counts, 1024))
    assert planned < 0.97 * filled


def test_knapsack_finds_the_most_valuable_sequence():
    lengths, prices = np.array([3, 5, 7]), np.array([3.0, 5.5, 7.4])
    best = max((a * 3.0 + b * 5.5 + c * 7.4) for a in range(6) for b in range(4) for c in range(3) if 3 * a + 5 * b + 7 * c <= 16)
    assert packing.best_fill(lengths, prices, 16) @ prices == best


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 100, 1025):
        assert sorted(shards.permute(np.arange(size), size, key=9)) == list(range(size))
    assert (shards.permute(np.arange(1000), 1000, 1) != shards.permute(np.arange(1000), 1000, 2)).any()


def assert_shards_hold(rows, documents, length):
    """Full sequences are found as they are; the rest of each shard is remainders in a row, then end ids.

    No document may contain the end id itself.
    """
    cut = [tuple(ids[at:at + length]) for ids in documents for at in range(0, len(ids), length)]
    full, rests = Counter(c for c in cut if len(c) == length), Counter(c for c in cut if len(c) < length)
    joined = defaultdict(list)
    for r in sorted(rows):
        ids = tuple(np.frombuffer(r.ids, "<u2").tolist())
        assert len(ids) == length and r.ids_crc32 == zlib.crc32(r.ids)
        if full[ids]:
            full[ids] -= 1
        else:
            joined[r.shard] += ids
    assert not +full
    found = Counter()
    for ids in joined.values():
        ends = [i + 1 for i, token in enumerate(ids) if token == 2]
        assert ends[-1] == len(ids)
        found.update(tuple(ids[a:b]) for a, b in zip([0, *ends], ends))
    padding = found[2,] - rests[2,]
    assert 0 <= padding < length * len(joined)
    assert found - Counter({(2,): padding}) == rests


def test_shards_hold_every_document_and_resume_anywhere(spark, scratch_dir):
    path = f"{scratch_dir}/shards"
    shards.write_shards(odd_documents(spark), path, sequence_tokens=64, shard_chars=60_000)
    rows = sorted(shards.read_slots(spark, path, sequence_tokens=64).collect())
    assert [r.slot for r in rows] == list(range(len(rows))) and len({r.shard for r in rows}) > 2
    ids = reference_ids(TEXTS)
    assert_shards_hold(rows, ids, 64)
    late = sorted(shards.read_slots(spark, path, first_slot=len(rows) - 5, sequence_tokens=64).collect())
    assert late == rows[-5:]
    again = f"{scratch_dir}/again"
    shards.write_shards(odd_documents(spark).repartition(5), again, sequence_tokens=64, shard_chars=60_000)
    assert [r.ids_crc32 for r in sorted(shards.read_slots(spark, again, sequence_tokens=64).collect())] == [r.ids_crc32 for r in rows]


def test_a_long_document_spreads_over_the_whole_order(spark, scratch_dir):
    docs = spark.createDataFrame([(0, "wizards " * 20_000), *((i, "the old mills " * 500) for i in range(1, 40))], "doc_id bigint, text string")
    shards.write_shards(docs, f"{scratch_dir}/long", sequence_tokens=64, shard_chars=60_000)
    rows = sorted(shards.read_slots(spark, f"{scratch_dir}/long", sequence_tokens=64).collect())
    word = np.bincount(load_encoding(default_vocabulary()).encode_ordinary("wizards " * 50)).argmax()
    own = [r.slot for r in rows if (np.frombuffer(r.ids, "<u2") == word).any()]
    quarters = np.bincount([4 * slot // len(rows) for slot in own], minlength=4)
    assert quarters.min() > len(own) / 8


def test_shards_take_any_ids(spark, scratch_dir):
    """Ids at both ends of 64 bits, repeated rows, missing ids, and texts that just fill a sequence or miss it by one id."""
    texts = [" the" * n for n in (62, 63, 64, 127, 0, 5, 5, 300)]
    docs = spark.createDataFrame(list(zip([2 ** 63 - 1, -2 ** 63, None, None, 7, 8, 8, 8], texts)), "doc_id bigint, text string")
    shards.write_shards(docs, f"{scratch_dir}/ids", sequence_tokens=64, shard_chars=1000)
    assert_shards_hold(shards.read_slots(spark, f"{scratch_dir}/ids", sequence_tokens=64).collect(), reference_ids(texts), 64)


def test_empty_tables(spark, scratch_dir):
    assert packing.pack_documents(no_documents(spark)).count() == 0
    shards.write_shards(no_documents(spark), f"{scratch_dir}/none")
    assert shards.read_slots(spark, f"{scratch_dir}/none").count() == 0
