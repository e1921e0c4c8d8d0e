"""Repeated lines of documents, removed by a deletion-neighbourhood join.

Two lines are the same when they are equal, or, from ``NEAR_WORDS`` words on, when one
edit (a word replaced, added or left out) turns one into the other. Every line gives a
hashed key for each place where a word may be missing: all words before the place and
all after it, once with the word at the place left out and once with none. Lines within
one edit share such a key. The earliest line of a key stays; a line is removed once the
edit distance to an earlier one is verified.

Most lines resemble no other. One edit leaves the first or the second half of a line as
it is, so only lines that share a half with another line, in aggregated counts, enter
the join. Everything is DataFrame operations; equal lines are one row from the start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.rows import ROW, numbered
from marquee.operators.distribution import materialize

NEAR_WORDS = 8


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _halves(line: Column, size: Column) -> Column:
    """Hashes of the first and last halves of a line, for its own length and for one word less."""
    part = lambda side, h: F.xxhash64(F.lit(side), h, F.call_function("substring_index", line, F.lit(" "), F.lit(side) * h))
    own, less = (size / 2).cast("int"), ((size - 1) / 2).cast("int")
    return F.when(size >= NEAR_WORDS, F.array_distinct(F.array(part(1, own), part(-1, own), part(1, less), part(-1, less))))


def _earlier_near_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """(line): the distinct lines with an earlier line at one edit."""
    halves = materialize(distinct.filter("halves IS NOT NULL").select("line", F.explode("halves").alias("half")))
    shared = materialize(halves.groupBy("half").count().filter("count > 1").select("half"))
    near = materialize(halves.join(shared, "half").select("line").distinct().join(distinct.select("line", "place"), "line"))
    wanted = near.groupBy(F.col(f"place.{ROW}").alias(ROW)).agg(F.collect_list(F.struct("line", "place")).alias("wanted"))
    texts = numbered(docs.select("text")).join(wanted.hint("merge"), ROW).select(_lines(F.col("text")).alias("lines"), F.explode("wanted").alias("w"))
    words = F.transform(F.split(F.trim(F.element_at("lines", F.col("w.place.at") + 1)), " "), lambda w: F.xxhash64(w))
    texts = materialize(texts.select("w.line", "w.place", words.alias("words")))
    each = texts.select("line", "place", F.size("words").alias("size"), F.posexplode("words").alias("i", "word"))
    own = Window.partitionBy("line").orderBy("i")
    before = F.bit_xor(F.xxhash64("i", "word")).over(own.rowsBetween(Window.unboundedPreceding, -1))
    after = F.bit_xor(F.xxhash64(F.col("size") - F.col("i"), "word")).over(own.rowsBetween(1, Window.unboundedFollowing))
    each = each.select("line", "place", "i", "size", F.coalesce(before, F.lit(0)).alias("before"), F.coalesce(after, F.lit(0)).alias("after"), F.xxhash64("i", "word").alias("from_start"), F.xxhash64(F.col("size") - F.col("i"), "word").alias("from_end"))
    left_out = F.xxhash64("before", "after")
    none_after = F.xxhash64(F.col("before").bitwiseXOR(F.col("from_start")), "after")
    none_before = F.xxhash64("before", F.col("after").bitwiseXOR(F.col("from_end")))  # needed for the first word only
    keys = F.when(F.col("i") == 0, F.array(left_out, none_after, none_before)).otherwise(F.array(left_out, none_after))
    keys = materialize(each.select("line", "place", F.explode(keys).alias("key")))
    first = keys.groupBy("key").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("count")).filter("count > 1")
    pairs = keys.join(materialize(first.select("key", "first")), "key").filter("first < place").select("line", "first").distinct()
    pairs = pairs.join(texts.select("line", F.col("words").alias("a")), "line").join(texts.select(F.col("place").alias("first"), F.col("words").alias("b")), "first")
    alike = lambda a, b: F.coalesce(F.nullif(F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)), F.lit(0).cast("long")) - 1, F.least(F.size(a), F.size(b)).cast("long"))
    same = alike(F.col("a"), F.col("b")) + alike(F.reverse("a"), F.reverse("b"))
    longest = F.greatest(F.size("a"), F.size("b"))
    return pairs.filter((F.abs(F.size("a") - F.size("b")) <= 1) & (same >= longest - 1)).select("line").distinct()


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its text less the lines that occurred before.

    Columns: doc_id, n_lines, n_removed, text. Lines are compared without outer blanks;
    blank lines stay. Earlier means a smaller doc_id (NULL last), then the earlier line.
    A NULL text becomes an empty one; other columns are ignored.
    """
    texts = numbered(docs.select("doc_id", "text"))
    lines = texts.select(ROW, "doc_id", F.posexplode(_lines(F.col("text"))).alias("at", "line")).withColumn("line", F.trim("line"))
    lines = lines.filter("line <> ''").withColumn("size", F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW, "at").alias("place")
    lines = materialize(lines.select(place, F.xxhash64("line").alias("line"), _halves(F.col("line"), F.col("size")).alias("halves")))
    distinct = materialize(lines.groupBy("line").agg(F.min(F.struct("place", "halves")).alias("one")).select("line", "one.*"))
    near = materialize(_earlier_near_lines(docs, distinct).withColumn("near", F.lit(True)))
    fate = distinct.select("line", F.col("place").alias("first")).join(near, "line", "left")
    gone = lines.join(materialize(fate), "line").filter("near OR place <> first")
    gone = materialize(gone.groupBy(F.col(f"place.{ROW}").alias(ROW)).agg(F.collect_list("place.at").alias("gone")))
    joined = texts.join(gone.hint("merge"), ROW, "left").withColumn("lines", _lines(F.col("text")))
    kept = F.filter("lines", lambda _, i: ~F.array_contains("gone", i))
    return joined.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"),
        F.when(F.col("gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n")).alias("text"),
    )
