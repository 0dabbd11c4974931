"""Small document tables with awkward rows, made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards brew potions near old mills".split()


def prose(seed: int, words: int) -> str:
    """Repeatable made-up prose; different seeds share no long passage."""
    state, out = seed * 7919 + 13, []
    for _ in range(words):
        state = (state * 1103515245 + 12345) % 2 ** 31
        out.append(WORDS[state >> 12 & 15] + ("" if state % 5 else str(state % 97)))
    return " ".join(out)


#: Null, empty, blank, one-word and very long texts, exact copies and a hot source.
TEXTS = [None, "", "  \n\t ", "word", "two words", "ünï çödé ñandú", prose(1, 30_000), *[prose(2, 90)] * 9,
         *(prose(i, 20 + 7 * i) for i in range(3, 40)), "a.b.\nc " * 700, "x" * 40_000]


def odd_documents(spark: SparkSession) -> DataFrame:
    """The texts above as documents, with extra columns named like the operators' own."""
    rows = [(i, text, [None, "en", "de"][i % 3], None if i % 11 == 0 else "web" if i % 3 else f"s{i % 5}", len(text or ""), i, "x", "y", 0)
            for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, fp string, recipe string, rank int")


def no_documents(spark: SparkSession) -> DataFrame:
    return odd_documents(spark).limit(0)
