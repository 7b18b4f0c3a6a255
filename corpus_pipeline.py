"""From raw documents to packed training sequences, stage by stage.

Each stage gets the session, the documents that the stage before it kept, and
the folder of the tables, and works on all of them.  Every stage but the last returns the
columns it got.  Between stages the documents are written and read again, so a
stage that loses an executor starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm import exact_dedup, ngram_join, packing, quality_rules, secret_scan
from relgraph.llm.queries import read_documents, tokenizer_file
from relgraph.session import stored


def keep_readable(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality rules reject: too short, repetitive, or unlike text in any language."""
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the smallest id of every group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the smallest id of every group of near copies."""
    return ngram_join.drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps all documents, with ``[SECRET]`` in place of credentials in their texts."""
    return secret_scan.mask_secrets(docs, length_col="n_chars")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places the documents' tokens in sequences of at most 2048; one row for each piece of a document."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_readable),
    ("exact dedup", drop_exact_copies),
    ("near-copy dedup", drop_near_copies),
    ("secret masking", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
