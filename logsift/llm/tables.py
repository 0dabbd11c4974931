"""Reading the corpus tables, and cutting lineage between the steps of a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import shared_root

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CONVERSATIONS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def read_corpus(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Table ``name`` of ``data_dir`` under its declared schema."""
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents", DOCUMENTS_SCHEMA)


def text_digest(text_col: str) -> Column:
    """The SHA-256 of a text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def row_key(text_sha256: Column, doc_id: Column) -> Column:
    """A key that only rows equal in text and id share; a null id is an id of its own."""
    return F.concat_ws(":", text_sha256, doc_id.cast("string"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder that all executors share.

    Later steps read the stored rows, so a lost executor costs no recomputation
    of what came before and several readers see the same rows.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)
