"""The text-corpus operators applied to whole tables of a folder.

Each function takes ``(spark, folder)``, where the folder holds the tables as
``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.benchmarks import find_contamination
from tabulon.llm.jaccard import similar_documents
from tabulon.llm.language import identify_language, train_language_model
from tabulon.llm.bpe import Vocabulary, encode_documents
from tabulon.llm.pages import extract_main_text
from tabulon.llm.radix import remove_repeated_strings
from tabulon.llm.repeats import remove_repeats
from tabulon.llm.credentials import find_secrets
from tabulon.llm.sharding import even_tree, place_documents
from tabulon.llm.topk import top_k
from tabulon.sources.tables import read_table


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best scored other vectors for every embedding whose id is divisible by 50."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside a held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language_model(docs.where(~held_out & F.col("lang").isNotNull()))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model, keep_text=False)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat 50-word passages of earlier ones, and a digest of the others."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document lie in 200-byte strings that occur elsewhere too, and a digest of the others."""
    return remove_repeated_strings(read_table(spark, folder, "documents")).drop("kept")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 8 shards by their id, and where a ninth shard would put them."""
    placed = place_documents(read_table(spark, folder, "documents"), even_tree(8), even_tree(9))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the fixed patterns, a digest of their spans, and all spans."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with few edits at most."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def encode_table(docs: DataFrame, tokenizer_dir: str | None = None, key_col: str | None = None) -> DataFrame:
    """Encode ``docs`` with ``byte_bpe_50k.tiktoken`` of ``tokenizer_dir``, by default the folder that the environment variable TOKENIZER_DIR names."""
    return encode_documents(docs, Vocabulary.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")), key_col=key_col)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of every document, and its text decoded from them, as digests."""
    return encode_table(read_table(spark, folder, "documents")).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more over their 4-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)
