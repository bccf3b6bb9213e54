"""Prepare a training corpus: filter, de-duplicate, mix and tokenise the ``documents`` table.

Each stage is a function of ``(spark, docs, sf_dir)``. Its result is written as Parquet in the
shared checkpoint folder and read again as the next stage's ``docs``, so a lost executor never costs
more than the stage at work. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.llm import bpe_codec, exact_dedup, jaccard_join, quality_rules, source_mix
from streamtally.llm.byte_pairs import tokenizer_file
from streamtally.llm.tables import documents, saved


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, and the boilerplate lines of the others."""
    return quality_rules.keep_good(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, 80 % similar)."""
    return jaccard_join.drop_near_duplicates(docs, words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that domains, languages and sources come close to their weights."""
    return source_mix.apply_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text: ``doc_id``, ``ids``, ``decoded``."""
    return bpe_codec.encoded(docs, tokenizer_file(bpe_codec.VOCABULARY))


STAGES = [("quality", quality), ("exact_copies", exact_copies), ("near_copies", near_copies), ("mix", mix), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to ``documents``."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
