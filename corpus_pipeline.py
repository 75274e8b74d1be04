"""From raw documents to packed training sequences, in stages that each keep what the last one left.

Documents of poor quality and of no recognised language go, one of each group of near-duplicates
stays, passages that occurred before are cut, and the rest is packed into sequences of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.llm import language, near_duplicates, packing, quality_forest, repeated_passages
from tidelake.llm.tables import corpus_table, stored
from tidelake.llm.token_ids import read_tokenizer


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the isolation forest, fitted on the labels."""
    return quality_forest.keep_good(docs, corpus_table(spark, sf_dir, "labels"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised with enough certainty."""
    return language.keep_identified(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one, or the same one further up, contains."""
    return repeated_passages.without_repeats(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of each document with their places in training sequences."""
    spec = read_tokenizer("word_bpe_49k.json")
    return packing.pack(packing.pieces_of(docs, spec, end_id=1, capacity=packing.SEQUENCE))


STAGES = [
    ("quality rules", good_quality),
    ("language identification", known_language),
    ("near-duplicates", one_of_each),
    ("repeated passages", new_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one returns."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
