"""Jobs over a folder of corpus tables; each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import alignment, byte_bpe, chat, exact_dedup, langid, mixing, packing, secret_scan, shards, simhash, topk, warc
from logsift.llm.tables import CONVERSATIONS_SCHEMA, EMBEDDINGS_SCHEMA, PAGES_SCHEMA, cut_lineage, read_corpus, read_documents
from logsift.session import new_run_dir

#: Documents whose id's CRC-32 leaves this remainder by four test the language classifiers.
HELD_OUT = 2


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    return packing.pack_documents(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT
    code = langid.fit_language_code(docs.where(~held_out))
    return langid.identify_languages(docs, code).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document, by place."""
    return secret_scan.scan_secrets(read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of the highest inner product for every twentieth vector."""
    return topk.nearest_by_product(read_corpus(spark, data_dir, "embeddings", EMBEDDINGS_SCHEMA), F.col("vec_id") % 20 == 0)


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token shards and lists every slot with a checksum of its ids."""
    path = new_run_dir(spark, "token-shards")
    shards.write_shards(read_documents(spark, data_dir), path)
    return shards.read_slots(spark, path).drop("ids")


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation at its full length, in chat format."""
    return chat.render_conversations(read_corpus(spark, data_dir, "conversations", CONVERSATIONS_SCHEMA))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with weights 5, 2 and 1 takes."""
    return mixing.mixed_words(read_documents(spark, data_dir))


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its SimHash fingerprint and near-duplicate group."""
    return simhash.simhash_duplicates(read_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and lists the records as read back."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages", PAGES_SCHEMA), path)
    return warc.read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document, and its text as decoded from them, as digests."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.decode_ids(byte_bpe.encode_texts(read_documents(spark, data_dir), vocabulary), vocabulary)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies go together in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_tokens(read_documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                                     os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = cut_lineage(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return alignment.weigh_links(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
