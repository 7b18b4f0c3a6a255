"""Every corpus operator applied to the ``documents`` table of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm import (exact_dedup, language_id, line_dedup, lm_score, packing, piece_codec,
                          quality_ranker, quality_rules, secret_scan, sharding)
from relgraph.llm.text import fold

PIECES = "piece_bpe_32k.model"
SHARDS = 40


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document; one fold in five is held out of the training texts."""
    held_out = fold(F.col("doc_id"), 5) == 1
    scored = lm_score.likelihoods(read_documents(spark, root), tokenizer_file(PIECES), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def find_copied_lines(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its lines that repeat an earlier line up to two edits."""
    return line_dedup.copied_lines(read_documents(spark, root))


def identify_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; one fold in four is held out of the labelled texts."""
    held_out = fold(F.col("doc_id"), 4) == 2
    found = language_id.identify_languages(read_documents(spark, root), tokenizer_file(PIECES), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document as token pieces packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(read_documents(spark, root), tokenizer_file("word_bpe_49k.json"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts, distances from the language references and verdict of every document."""
    return quality_rules.quality_verdicts(read_documents(spark, root))


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the newest document with the same text and whether this row stays."""
    return exact_dedup.exact_duplicates(read_documents(spark, root), keep="largest")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts, digest and spans."""
    return secret_scan.scan_secrets(read_documents(spark, root))


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and the text that decoding them gives back."""
    return piece_codec.encode_documents(read_documents(spark, root), tokenizer_file(PIECES), decoded=True)


def rank_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; one fold in three is held out of the labels."""
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").where(~held_out)
    scored = quality_ranker.quality_scores(read_documents(spark, root), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def shuffle_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in a random order over 40 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = read_documents(spark, root).select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                                               F.crc32(text).alias("text_crc32"))
    dealt = sharding.shuffle_into_shards(sized, SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
