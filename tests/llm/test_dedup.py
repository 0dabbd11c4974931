from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from logsift.llm import exact_dedup, simhash
from logsift.llm.components import connected_components
from tests.llm.helpers import TEXTS, no_documents, odd_documents, prose


def test_exact_groups_equal_those_of_the_texts(spark):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(odd_documents(spark)).collect()} == expected
    kept = exact_dedup.drop_exact_duplicates(odd_documents(spark))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))
    assert set(kept.columns) == set(odd_documents(spark).columns)


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "same"), (2, "same"), (2, "same"), (2, "other"), (None, "lone"), (None, "lone")], "doc_id bigint, text string")
    assert sum(r.kept for r in exact_dedup.exact_duplicates(docs).collect()) == 3
    kept = exact_dedup.drop_exact_duplicates(docs).collect()
    assert sorted(map(tuple, kept), key=str) == [(2, "other"), (2, "same"), (None, "lone")]


def test_texts_with_an_ambiguous_chunk_are_compared_by_their_characters(spark):
    docs = spark.createDataFrame([(1, "same"), (2, "same"), (3, "other")], "doc_id bigint, text string")
    recipes = docs.select("doc_id", F.array(F.lit(7).cast("bigint")).alias("recipe"), F.sha2("text", 256).alias("text_sha256"))
    clash = spark.createDataFrame([(7,)], "chunk_id bigint")
    found = exact_dedup._with_texts_of_ambiguous(docs, recipes, clash)
    assert {r.doc_id: r.exact_text for r in found.collect()} == {1: "same", 2: "same", 3: "other"}


def test_chunks_make_up_the_whole_text(spark):
    rows = odd_documents(spark).where("text is not null").select("text", exact_dedup.chunks_of(F.col("text")).alias("chunks")).collect()
    assert all("".join(r.chunks) == r.text for r in rows)


def test_empty_tables_give_empty_results(spark):
    assert exact_dedup.exact_duplicates(no_documents(spark)).count() == 0
    assert simhash.simhash_duplicates(no_documents(spark)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_near_groups_equal_brute_force(spark):
    base = prose(77, 900)
    texts = [*TEXTS, *(base + f" tail{i}" for i in range(12)), base.replace("fox", "FOX", 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    prints = [plain_fingerprint(t) for t in texts]
    expected = roots(range(len(texts)), [(a, b) for a, b in combinations(range(len(texts)), 2)
                                         if (prints[a] ^ prints[b]).bit_count() <= 2])
    found = simhash.simhash_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{p:016x}", expected[i]) for i, p in enumerate(prints)}


@pytest.mark.parametrize("crowd", [12, 400])
def test_crowded_buckets_lose_no_link(spark, crowd):
    """Many fingerprints around a few centres: pairs in small buckets, stars in large ones."""
    state, prints = 12345, set()
    for i in range(crowd):
        state = (state * 6364136223846793005 + 1442695040888963407) % 2 ** 64
        centre = [0x0123456789ABCDEF, 0xFEDCBA9876543210][i % 2]
        flips = (1 << (state >> 58)) | (1 << (state >> 40 & 63)) | (1 << (state >> 20 & 63))
        prints.add(centre ^ flips)
    signed = sorted(p - 2 ** 64 if p >= 2 ** 63 else p for p in prints)
    links = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2]
    found = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp bigint")).collect()
    assert all(((r.a ^ r.b) & (2 ** 64 - 1)).bit_count() <= 2 for r in found)
    assert roots(signed, [(r.a, r.b) for r in found]) == roots(signed, links)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.root for r in found} == {**{i: 0 for i in range(1, 201)}, **{i: 1000 for i in range(1001, 1300)}}
