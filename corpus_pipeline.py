"""Prepare the documents of a corpus for training a language model.

``run`` takes the table ``documents`` through all stages: documents that repeat
themselves go, one document of each group of near copies stays, passages that
documents share are cut out, sources are mixed to their weights, and the result is
encoded. Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.byte_bpe import byte_bpe
from airlake.llm.mixing import take_copies
from airlake.llm.ngram_join import keep_one_of_each_group
from airlake.llm.passage_dedup import remove_repeated_words
from airlake.llm.queries import vocabulary
from airlake.llm.repetition import drop_repetitive
from airlake.llm.storage import Scratch
from airlake.session import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and do not repeat themselves."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word sequences or more."""
    return keep_one_of_each_group(docs, n=5, percent=80)


def shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur elsewhere, too."""
    return remove_repeated_words(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return take_copies(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    return byte_bpe(docs, vocabulary("byte_bpe_multi_50k.tiktoken")).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("shared passages", shared_passages),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.write(name.replace(" ", "-"), stage(spark, docs, sf_dir))
    return docs
