"""Jobs over a folder with one parquet dataset per table: documents, labels, pages, benchmark, embeddings.

Each takes the session and the folder and returns a DataFrame over whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    decontamination,
    exact_copies,
    mixing,
    near_copies,
    page_text,
    quality,
    quality_rules,
    repeated_bytes,
    repeated_lines,
    repeated_passages,
    token_alignment,
    toxicity,
    whitening,
)
from marquee.llm.labelled import fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out from fitting."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), fold("doc_id", 5) == 0
    models = toxicity.fit(docs, _table(spark, folder, "labels").filter(~held_out))
    return toxicity.score(docs, models).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies (five-word shingles, Jaccard 0.8) of every document."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a benchmark item in a document, small edits included."""
    return decontamination.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.page_texts(_table(spark, folder, "pages"))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of length 200 that occur twice in the corpus."""
    return repeated_bytes.drop_repeated_bytes(_table(spark, folder, "documents")).drop("kept")


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document holds, small edits included."""
    return repeated_lines.drop_repeated_lines(_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return repeated_passages.drop_repeated_passages(_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix(_table(spark, folder, "documents")).drop(mixing.ROW)


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays, equal but for the case of A-Z."""
    return exact_copies.exact_copies(_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out from fitting."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), fold("doc_id", 3) == 1
    weights = quality.fit(docs, _table(spark, folder, "labels").filter(~held_out))
    return quality.score(docs, weights).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the main components of all, scaled to variance 1."""
    return whitening.whitened(_table(spark, folder, "embeddings"))


def align_tokenizers(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies match in every document; their files lie in TOKENIZER_DIR by default."""
    tokenizer_folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    models = token_alignment.Tokenizers(f"{tokenizer_folder}/byte_bpe_50k.json", f"{tokenizer_folder}/piece_bpe_32k.model")
    return token_alignment.aligned_documents(_table(spark, folder, "documents"), models)


def judge_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the weighed quality rules on every document, with the statistics behind it."""
    judged = quality_rules.judge(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *quality_rules.STATISTICS[:5], "base_failed", "kept", "quality")
