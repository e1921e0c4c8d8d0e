"""Exact copies of documents, found through an extendible-hash index on shared files.

Texts are equal when they are identical after lower-casing the letters A-Z. Every
text gets a 64-bit key; the index holds one entry for each distinct key, in buckets
that a directory addresses by the first bits of the key. A bucket with more keys
than its capacity is split by one more bit, as often as needed. Copies share an
entry, so a text with many copies fills no bucket.

The texts of keys that occur more than once go to shared files, one folder for each
bucket. The tasks that write them own ranges of buckets and keys; a key with many
copies spans several tasks, so a text may make up a third of the rows. The texts of a
bucket's files are then compared byte by byte, and different texts under one key form
a chain of entries. Of each text and file one row is left to be merged with the others.

Everything is DataFrame operations.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import ROW, numbered, without
from marquee.operators.distribution import materialize

#: Distinct keys that a bucket of the index may hold.
BUCKET_KEYS = 1_000_000


def normalised(text: Column) -> Column:
    """Lower-case A-Z only; NULL counts as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def build_index(keys: DataFrame, capacity: int = BUCKET_KEYS) -> DataFrame:
    """Give each row of ``keys`` (distinct values of ``key``) the bucket that owns it.

    ``bucket`` is a 1 followed by the first ``depth`` bits of the key. The directory
    starts at the depth that spreads the keys evenly, and overfull buckets are split
    until none holds more than ``capacity`` keys.
    """
    depth = max(0, math.floor(math.log2(max(1, keys.count()) / capacity))) if capacity else 0
    prefix = lambda bits: F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")
    index = keys.withColumn("bucket", prefix(depth) + F.lit(1 << depth))
    while True:
        full = index.groupBy("bucket").count().filter(F.col("count") > capacity).select("bucket")
        full = materialize(full)
        if depth >= 62 or full.isEmpty():
            return index
        depth += 1
        split = F.col("bucket") * 2 + F.shiftrightunsigned("key", 64 - depth).bitwiseAND(F.lit(1))
        index = materialize(
            index.join(full.withColumn("full", F.lit(True)), "bucket", "left")
            .withColumn("bucket", F.when(F.col("full"), split).otherwise(F.col("bucket")))
            .drop("full")
        )


def mark_copies(docs: DataFrame, capacity: int = BUCKET_KEYS) -> DataFrame:
    """One row per row of ``docs``: which row of its equal texts stays.

    Columns: the row number, doc_id, keep_id (the largest doc_id among the equal
    texts), group_size, kept, text_sha256 (of the normalised text). Exactly one row
    of a group is kept, also when its doc_id is repeated or NULL (NULL ids come
    last). Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    text = normalised(F.col("text"))
    entries = materialize(
        numbered(docs.select("doc_id", "text"))
        .withColumn("text", text)
        .select(ROW, "doc_id", F.xxhash64("text").alias("key"), F.unhex(F.sha2("text", 256)).alias("sha"))
    )
    index = build_index(materialize(entries.groupBy("key").count()), capacity)
    repeated = materialize(index.filter("count > 1").select("bucket", "key"))
    owned = materialize(
        entries.join(repeated, "key").select(ROW, "bucket", "key", F.struct("doc_id", ROW).alias("row"))
    )
    texts = numbered(docs.select("text")).join(owned.hint("merge"), ROW).select("bucket", "key", "row", text.alias("text"))
    buckets = materialize(texts.repartitionByRange("bucket", "key", f"row.{ROW}"), folders="bucket")
    chains = materialize(
        buckets.groupBy("bucket", "key", "text")
        .agg(F.max("row").alias("keep"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.unhex(F.sha2("text", 256)).alias("sha"), "keep", "group_size")
    )
    return entries.join(chains, ["key", "sha"], "left").select(
        ROW,
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col(f"keep.{ROW}") == F.col(ROW), F.lit(True)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """The marks of ``mark_copies`` without the row numbers: one row per document."""
    return mark_copies(docs).drop(ROW)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    return without(docs, mark_copies(docs).filter(~F.col("kept")))
