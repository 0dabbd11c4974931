"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.llm.exact_dedup import drop_exact_duplicates
from logsift.llm.langid import drop_undetermined, fit_language_code
from logsift.llm.mixing import repeat_to_mix
from logsift.llm.packing import pack_documents
from logsift.llm.simhash import drop_near_duplicates
from logsift.llm.tables import read_documents
from logsift.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text or letters, for which no language can be told.

    Where no document has a language to learn from, none is rejected.
    """
    code = fit_language_code(docs)
    return drop_undetermined(docs, code) if code.languages else docs


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their target weights."""
    return repeat_to_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir`` and returns the packed pieces.

    Each stage's result is stored as Parquet and read again by the next.
    """
    root = new_run_dir(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
