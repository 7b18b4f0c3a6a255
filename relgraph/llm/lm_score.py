"""Language-model score of texts: every segmentation of every word counts.

A word's probability is summed over all ways to build it from the pieces of an
existing vocabulary, whose weights are re-estimated on the training texts.  A word seen in
training is one more path, weighted by its discounted count, so the model is sharp on
known words and never at a loss on new ones.  The probability of a text is the
product over its words and its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relgraph.llm.subwords import fit_weights, log_probabilities, vocabulary
from relgraph.llm.wordtable import blocks, split_words
from relgraph.session import stored

#: The most frequent words, whose figures every task holds; all others are joined.
FREQUENT = 50_000
END = b""


def word_counts(texts: DataFrame) -> DataFrame:
    """Distinct words (word, n) of ``texts`` (text, trains), n counting only training texts.

    The empty word stands for the end of a text.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            encoded = [t.encode().lower() for t in batch["text"]]
            trains = batch["trains"].to_numpy()
            for block in blocks(encoded):
                words = split_words(encoded[block])
                _, first, own = np.unique(words.code, return_index=True, return_inverse=True)
                seen = np.repeat(trains[block], np.diff(words.bounds))
                yield pd.DataFrame({"word": [END, *map(words.word, first.tolist())],
                                    "n": [int(trains[block].sum()), *np.bincount(own, seen, len(first)).astype(int)]})

    return texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_scores(counts: DataFrame, vocabulary_file: str, totals: dict[str, int]) -> DataFrame:
    """Per word (word, n, base, score): the base and the model's log10 probability."""
    weights = fit_weights(counts.where((F.col("n") > 0) & (F.length("word") > 0)).withColumn("grp", F.lit("all")),
                          vocabulary_file).get("all")
    total, types = max(totals["total"], 1), totals["types"]
    # Absolute discounting; the share taken from seen words goes to the segmentations.
    discount = (totals["once"] + 1) / (totals["once"] + 2 * totals["twice"] + 2)
    smoothed = totals["total"] + 0.5 * (types + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab = vocabulary(vocabulary_file)
        model = vocab.log_prior if weights is None else weights
        for batch in batches:
            n = batch["n"].to_numpy()
            pieces = log_probabilities(vocab, batch["word"].tolist(), model[:, None])[:, 0]
            new = np.log(discount * max(types, 1) / total) + pieces
            with np.errstate(divide="ignore"):
                known = np.log(np.maximum(n - discount, 0) / total)
            yield batch.assign(base=np.log10((n + 0.5) / smoothed), score=np.logaddexp(new, known) / np.log(10))

    return counts.mapInPandas(score, "word binary, n long, base double, score double")


def likelihoods(docs: DataFrame, vocabulary_file: str, trains: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model learned from the rows where ``trains`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score, score.  A-Z
    count as lower case; the end of a text is a token.  ``base_score`` is the
    plain word model with half a count added.  Null and empty texts are an end alone; repeated rows
    are scored, and learned from, each for itself; an empty table gives an empty result.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
                        F.coalesce(trains, F.lit(False)).alias("trains"))
    counts = stored(word_counts(texts), "words")
    of = lambda holds: F.count(F.when(holds, 1))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), of(F.col("n") > 0).alias("types"),
                        of(F.col("n") == 1).alias("once"), of(F.col("n") == 2).alias("twice")).first().asDict()
    scored = stored(word_scores(counts, vocabulary_file, totals), "scores")
    parts = stored(tally(texts, scored), "tallies")
    rest = (parts.where("word is not null").join(scored, "word").groupBy("row")
            .agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
                 F.sum(F.col("times") * scored["base"]).alias("more_base"),
                 F.sum(F.col("times") * scored["score"]).alias("more_score")))
    both = lambda name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
    heads = parts.where("word is null").select("row", "doc_id", "n_tokens", "known", "base", "score")
    return heads.join(rest, "row", "left").select(
        "doc_id", "n_tokens", both("known").cast("long").alias("n_known"),
        F.lit(totals["total"]).cast("long").alias("train_tokens"), both("base").alias("base_score"),
        both("score").alias("score"))


def tally(texts: DataFrame, scored: DataFrame) -> DataFrame:
    """What each text needs from the word table.

    One row per text (no word) with the summed figures of its end and its
    frequent words, and one row for every other distinct word in it with how often it occurs.
    """
    figures = ["n", "base", "score"]
    frequent = scored.where(F.length("word") > 0).orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    ends = scored.where(F.length("word") == 0).toPandas()[figures].to_numpy(float)
    codes = split_words([b"\n".join(frequent["word"])]).code
    order = np.argsort(codes)
    codes, table = codes[order], frequent[figures].to_numpy(float)[order]
    for values in (table, ends):
        values[:, 0] = values[:, 0] > 0

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            encoded = [t.encode().lower() for t in batch["text"]]
            for block in blocks(encoded):
                words, rows = split_words(encoded[block]), batch["row"].to_numpy()[block]
                tokens = np.diff(words.bounds)
                owner = np.repeat(np.arange(len(rows)), tokens)
                slot = np.searchsorted(codes, words.code) % max(len(codes), 1)
                listed = codes[slot] == words.code if len(codes) else np.zeros(len(owner), bool)
                known, base, score = (np.bincount(owner[listed], table[slot[listed], i], len(rows)) + ends[0, i]
                                      for i in range(3))
                yield pd.DataFrame({"row": rows, "doc_id": batch["doc_id"].array[block], "word": None, "times": 0,
                                    "n_tokens": tokens + 1, "known": known, "base": base, "score": score})
                others = np.flatnonzero(~listed)
                others = others[np.lexsort((words.code[others], owner[others]))]
                first = np.flatnonzero(np.diff(owner[others], prepend=-1).astype(bool)
                                       | (np.diff(words.code[others], prepend=np.uint64(0)) != 0))
                yield pd.DataFrame({"row": rows[owner[others[first]]], "doc_id": None,
                                    "word": [words.word(i) for i in others[first].tolist()],
                                    "times": np.diff([*first, len(others)]), "n_tokens": 0, "known": 0.0, "base": 0.0,
                                    "score": 0.0})

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
        add_up, f"row long, doc_id {kind}, word binary, times long, n_tokens long, known double, base double, "
                "score double")
