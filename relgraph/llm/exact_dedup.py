"""Exact duplicate detection by content hash, with a byte comparison inside every hash group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relgraph.llm.text import free_name, id_and_text
from relgraph.session import stored


def content_hash(text: Column) -> Column:
    """128-bit hash of the UTF-8 bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     hash_of=content_hash) -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256.  Texts are equal
    when their bytes are; a null text counts as empty.  ``keep`` names the id
    that stays, ``smallest`` or ``largest`` (null ids only stay when a group has
    no other).  Of rows that repeat both id and text one is kept.  An empty table gives
    an empty result; other columns are ignored.

    Only hashes are shuffled for the whole corpus.  Texts are read again, and
    compared as bytes, just for hashes that occur more than once; a text whose
    hash belongs to several different texts is told apart by its SHA-256, and
    should even that agree, it is left as unique, so no text is lost to a collision.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    texts = id_and_text(docs, id_col, text_col).select("doc_id", "text", hash_of(F.col("text")).alias("hash"))
    rows = stored(texts.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"),
                               F.monotonically_increasing_id().alias("row")), "hashes")
    key = ["hash", "text_sha256"]
    place = F.struct(F.col("doc_id").isNull().alias("no_id") if keep == "smallest" else F.col("doc_id").isNotNull(),
                     "doc_id", (F.col("row") if keep == "smallest" else -F.col("row")).alias("row"))
    groups = (rows.groupBy(key).agg((F.min if keep == "smallest" else F.max)(place).alias("keeper"),
                                    F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1"))
    copied = groups.select("hash").distinct()
    colliding = (texts.join(copied, "hash", "left_semi").groupBy("hash", "text").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("hash", F.sha2("text", 256).alias("text_sha256")).agg(F.count(F.lit(1)).alias("texts"))
                 .where("texts > 1").select(key))
    joined = rows.join(groups.join(colliding, key, "left_anti"), key, "left")
    alone = F.col("keeper").isNull()
    return joined.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.abs("keeper.row") == F.col("row"))).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "smallest") -> DataFrame:
    """The documents with one row left of every group of equal texts, all columns unchanged."""
    sha, key = free_name(docs, "sha"), free_name(docs, "key")
    marks = exact_duplicates(docs, id_col, text_col, keep).groupBy(
        F.col("doc_id").alias(key), F.col("text_sha256").alias(sha)).agg(
        F.bool_or("kept").alias("stays"), F.count(F.lit(1)).alias("n"))
    marks = stored(marks.where("not stays or n > 1"), "copies")
    hashed = docs.withColumn(sha, F.sha2(F.coalesce(docs[text_col], F.lit("")), 256))

    def matching(marked: DataFrame, how: str) -> DataFrame:
        return hashed.join(marked, hashed[id_col].eqNullSafe(marked[key]) & (hashed[sha] == marked[sha]), how)

    # Rows that repeat id and text share one mark; only those few are compared with one another.
    repeated = matching(marks.where("stays"), "left_semi").dropDuplicates([id_col, sha])
    return matching(marks, "left_anti").unionByName(repeated).drop(sha)
