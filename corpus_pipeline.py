"""From raw documents to training tokens: filter, de-duplicate, mix and encode.

Each stage takes what the one before it kept and returns documents with the same columns. Mixing adds
each document's slot and place, and the last stage returns them with the token ids: sorted by slot and
place, the result is in the order of the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import exact_dedup, minhash_forest, mixing, repetition, sentencepiece_bpe
from quarry.llm.storage import free_name, stored
from quarry.tables import load


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are very short or mostly repeat themselves."""
    return repetition.drop_repetitive(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every distinct text."""
    return exact_dedup.drop_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of similar texts."""
    return minhash_forest.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give the documents places that interleave their sources at the target weights."""
    row = free_name(docs, "_row")
    rows = docs.withColumn(row, minhash_forest.id_or_text_hash())
    return mixing.with_places(rows, id_col=row).drop(row)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into token ids and keep its place in the mixture."""
    model = sentencepiece_bpe.read_model()
    return sentencepiece_bpe.encode(docs, model, keep=("doc_id", "source", "slot", "place"))


STAGES = [("quality rules", quality_rules), ("exact duplicates", exact_duplicates),
          ("near duplicates", near_duplicates), ("mix sources", mix_sources), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage starts."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
