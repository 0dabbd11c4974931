"""Exact deduplication of documents by the recipes of their content-defined chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import cut_lineage, row_key, text_digest

#: A chunk ends at the first sentence or line end after 1,024 characters, so equal
#: passages cut alike wherever they stand; without such an end it is 16,384 long.
CHUNK_PATTERN = r"(?s).{1024,16383}?(?:[.!?]\s|\n|\z)|.{1,16384}"


def chunks_of(text: Column) -> Column:
    """The chunks of a text, in order; together they are the whole text."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the copy that stays of its group of equal texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Null text counts
    as empty; the largest id of a group stays.  Rows that repeat an id are
    separate copies, and exactly one row of each group is marked kept.  An empty
    table gives an empty result.

    Every chunk gets its 64-bit hash as identifier.  The identifiers are verified:
    the distinct chunks are brought together by hash, once, and a hash that
    stands for two different chunks is ambiguous.  Texts are then compared by
    their lists of identifiers alone; only a text with an ambiguous identifier
    is also compared by its characters.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    recipes = cut_lineage(texts.select(
        "doc_id",
        F.transform(chunks_of(F.col("text")), lambda c: F.xxhash64(c)).alias("recipe"),
        F.sha2("text", 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row_id")))

    distinct_chunks = (texts.select(F.explode(chunks_of(F.col("text"))).alias("chunk"))
                       .select(F.xxhash64("chunk").alias("chunk_id"), "chunk").distinct())
    ambiguous = cut_lineage(distinct_chunks.groupBy("chunk_id").count()
                            .where("count > 1").select("chunk_id"))
    if not ambiguous.isEmpty():
        recipes = _with_texts_of_ambiguous(texts, recipes, ambiguous)
    else:
        recipes = recipes.withColumn("exact_text", F.lit(None).cast("string"))

    same = ["recipe", "exact_text"]
    groups = recipes.groupBy(*same).agg(F.max(F.struct("doc_id", "row_id")).alias("keep"), F.count("*").alias("group_size"))
    left, right = recipes.alias("l"), groups.alias("r")
    return (left.join(right, (F.col("l.recipe") == F.col("r.recipe"))
                      & F.col("l.exact_text").eqNullSafe(F.col("r.exact_text")))
            .select("l.doc_id", F.col("r.keep.doc_id").alias("keep_id"), "r.group_size",
                    (F.col("l.row_id") == F.col("r.keep.row_id")).alias("kept"), "l.text_sha256"))


def _with_texts_of_ambiguous(texts: DataFrame, recipes: DataFrame, ambiguous: DataFrame) -> DataFrame:
    """Adds ``exact_text``: the text of documents holding an ambiguous chunk hash, else null."""
    unclear = (recipes.select("text_sha256", F.explode("recipe").alias("chunk_id"))
               .join(ambiguous, "chunk_id", "left_semi").select("text_sha256").distinct())
    exact = (texts.select(F.sha2("text", 256).alias("text_sha256"), F.col("text").alias("exact_text"))
             .join(unclear, "text_sha256", "left_semi").distinct())
    return recipes.join(exact, "text_sha256", "left")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one of the largest id."""
    gone = (exact_duplicates(docs, id_col, text_col).where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .select(row_key(F.col("text_sha256"), F.col("doc_id")).alias("__row")))
    return (docs.withColumn("__row", row_key(text_digest(text_col), F.col(id_col)))
            .join(gone, "__row", "left_anti").dropDuplicates(["__row"]).select(*docs.columns))
