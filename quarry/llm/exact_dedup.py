"""Exact de-duplication through an extendible hash index kept on shared files.

Every distinct text becomes one index entry under its 64-bit hash key. A directory over the
leading key bits assigns entries to buckets: a bucket that holds too many entries is split by
looking at one more bit, as often as needed, so buckets stay small at any corpus size. Entries
whose keys collide are chained under the key and told apart by their bytes, never by the hash.
Documents then look their text up in the index.

Copies are combined inside each task before they are exchanged, so a text that makes up a third
of the corpus costs one row per task. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.storage import free_name, stored
from quarry.tables import load

BUCKET_ENTRIES = 50_000
#: Leaves are this many bits finer than an even spread needs, so uneven keys can split further.
SPARE_BITS = 4


def _leading_bits(key: str, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: (key, text, keep_id, group_size).

    Grouping on the text itself compares bytes; texts with equal keys but other bytes stay apart.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.xxhash64(text).alias("key"), text.alias("text"),
                        F.col(id_col).alias("id"))
            .groupBy("key", "text")
            .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))


def leaf_bits(n_entries: int, bucket_entries: int = BUCKET_ENTRIES) -> int:
    """How many leading key bits the directory tells apart for an index of this size."""
    return math.ceil(math.log2(max(n_entries / bucket_entries, 1))) + SPARE_BITS


def directory(entries: DataFrame, bits: int, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The index directory: (leaf, depth, bucket), one row per used leaf of ``bits`` key bits.

    Each leaf belongs to the shallowest bucket around it that holds at most ``bucket_entries``
    entries; keys that no further bit can part share the deepest bucket.
    """
    leaves = (entries.groupBy(_leading_bits("key", bits).alias("leaf"))
              .agg(F.count(F.lit(1)).alias("entries")))
    levels = (leaves.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits))))
              .withColumn("prefix", F.expr(f"shiftright(leaf, {bits} - depth)")))
    fill = levels.groupBy("depth", "prefix").agg(F.sum("entries").alias("filled"))
    fits = (F.col("filled") <= bucket_entries) | (F.col("depth") == bits)
    return (levels.join(fill, ["depth", "prefix"]).where(fits)
            .groupBy("leaf").agg(F.min(F.struct("depth", "prefix")).alias("b"))
            .select("leaf", F.col("b.depth").alias("depth"),
                    F.concat_ws(":", "b.depth", "b.prefix").alias("bucket")))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Store the index and return it: (bucket, key, chain, text_sha256, keep_id, group_size).

    ``chain`` numbers the different texts under one key, from 1. Each bucket is written by one
    owner task, in key order.
    """
    entries = stored(distinct_texts(docs, id_col, text_col)
                     .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id",
                             "group_size"), "hash-entries")
    bits = leaf_bits(entries.count(), bucket_entries)
    buckets = directory(entries, bits, bucket_entries)
    chained = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    owned = (entries.withColumn("leaf", _leading_bits("key", bits)).join(buckets, "leaf")
             .repartition("bucket").withColumn("chain", F.row_number().over(chained))
             .select("bucket", "key", "chain", "text_sha256", "keep_id", "group_size"))
    return stored(owned, "hash-index")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Per document: (id, keep_id, group_size, kept, text_sha256).

    Of documents with identical text the one with the largest id is kept. NULL counts as the
    empty text. A row that repeats both the kept id and its text is marked kept as well; a NULL
    id is kept only if all ids of its group are NULL. An empty table gives an empty result.
    """
    index = build_index(docs, id_col, text_col, bucket_entries)
    text = F.coalesce(F.col(text_col), F.lit(""))
    probes = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"),
                         F.sha2(text, 256).alias("text_sha256"))
    found = probes.join(index.drop("bucket", "chain"), ["key", "text_sha256"])
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of every distinct text, with all its columns.

    Rows that repeat both the kept id and its text, as after a file was loaded twice, are reduced
    to one as well; copies are combined inside each task first.
    """
    index = build_index(docs, id_col, text_col)
    keep_id, keep_key, hashed = (free_name(docs, n) for n in ("_keep", "_key", "_text_sha256"))
    keep = index.select(F.col("keep_id").alias(keep_id), F.col("key").alias(keep_key))
    key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    same = F.col(id_col).eqNullSafe(F.col(keep_id)) & (key == F.col(keep_key))
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    return (docs.join(keep, same, "left_semi").withColumn(hashed, digest)
            .dropDuplicates([id_col, hashed]).drop(hashed))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group equal texts over all documents and say which document of each group stays."""
    return exact_duplicates(load(spark, data_dir, "documents"))
