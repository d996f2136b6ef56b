"""The operators applied to whole tables, with the parameters used in production.

Each function takes ``(spark, root)``; ``root`` is the folder that holds the
tables ``<name>.parquet``. Vocabulary files lie in the folder that the setting
TOKENIZER_DIR of the environment names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm import covers
from airlake.llm.byte_bpe import byte_bpe
from airlake.llm.forest_search import nearest_vectors
from airlake.llm.language_model import language_scores
from airlake.llm.mixing import mix_sources
from airlake.llm.ngram_join import near_duplicates
from airlake.llm.passage_dedup import repeated_words
from airlake.llm.repetition import repetition_quality
from airlake.llm.sharding import shard_by_bytes
from airlake.llm.suffix_dedup import repeated_bytes
from airlake.llm.token_shards import read_token_shards, write_token_shards
from airlake.llm.toxicity import toxicity_scores
from airlake.session import new_work_dir, read_table


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_byte_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    coded = byte_bpe(read_table(spark, root, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def documents_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition figures and the verdict for every document."""
    return repetition_quality(read_table(spark, root, "documents"))


def documents_token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum in token shards, read back from their files."""
    path = f"{new_work_dir(spark, 'tokens')}/shards"
    write_token_shards(read_table(spark, root, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=2)
    return read_token_shards(spark, path).drop("ids")


def documents_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document, those in repeated strings of 200 bytes, and a digest of the rest."""
    docs = read_table(spark, root, "documents")
    found = repeated_bytes(docs).withColumn("kept", F.sha2("kept", 256))
    return with_removed(docs, found, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), "n_bytes", F.col("text"))


def documents_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, those in repeated windows of 35 words, and a digest of the rest."""
    docs = read_table(spark, root, "documents")
    found = repeated_words(docs).withColumn("kept", F.sha2("kept", 256))
    joined = F.array_join(words(F.col("text")), " ")
    return with_removed(docs, found, word_count(F.col("text")), "n_words", joined)


def documents_sharded(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    placed = shard_by_bytes(read_table(spark, root, "documents"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def documents_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four words in a row are alike by 85 % or more."""
    return near_duplicates(read_table(spark, root, "documents"), n=4, percent=85)


def documents_mixed(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mix_sources(read_table(spark, root, "documents")).drop("copies")


def words(text: Column) -> Column:
    """The runs without ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")


def word_count(text: Column) -> Column:
    return F.when(text.isNull(), 0).otherwise(F.size(words(text))).cast("long")


def with_removed(docs: DataFrame, found: DataFrame, size: Column, size_name: str, whole: Column) -> DataFrame:
    """Join what was removed from texts to their documents; only digests are shuffled, not texts."""
    whole = F.sha2(F.coalesce(whole, F.lit("")).cast("binary"), 256)
    digests = docs.select("doc_id", size.alias(size_name), whole.alias("whole"), covers.text_hash("text").alias("text_hash"))
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in found.columns if name.startswith("n_")]
    kept = F.coalesce("kept", "whole").alias("kept_sha256")
    return digests.join(found, "text_hash", "left").select("doc_id", size_name, *counts, kept)


def embeddings_nearest(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5))
    docs = read_table(spark, root, "documents")
    scored = toxicity_scores(docs, read_table(spark, root, "labels"), fold != 0)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", "predicted")


def documents_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely a language model finds every document; a seventh of them is held out from learning."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(7)) == 2
    return language_scores(read_table(spark, root, "documents"), ~held_out).withColumn("held_out", held_out)
