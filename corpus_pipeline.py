"""From raw documents to packed training sequences, as stages that run on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm import exact_dedup, jaccard_join, mixing, packing, quality_rules
from clickpulse.llm.queries import special_tokens, vocabulary
from clickpulse.llm.storage import stored
from clickpulse.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the base test or the rules learned from ``labels`` reject."""
    return quality_rules.without_rejected(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_copies(docs, scanned=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return jaccard_join.without_near_copies(docs, scanned=True)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources up to twice, so that sources near equal weights."""
    return mixing.mix_sources(docs).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, vocabulary(None), special_tokens(None))


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact deduplication", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is stored before the next one starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
