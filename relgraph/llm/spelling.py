"""Spelling variants: words of a corpus that one inserted, deleted or replaced letter turns into each other.

Words are compared in blocks by their letter counts.  The product of two blocks' count matrices gives all squared distances
between them at once; one edit changes at most two counts by one, so only pairs at a distance of at most two are looked at
letter by letter.  Blocks hold words with the same number of letters from each of a few letter classes.  One
edit moves one letter in, out or between classes, so a block meets only those next to it, of its own length or one more or less.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.session import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTER_RUN = "[a-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT = 5, 3
#: Letters whose numbers name a word's block, besides its length; about equally frequent in European languages.
CLASSES = ("ehl", "tnv", "aru", "osc")
BLOCK_WORDS = 1_000
#: Blocks that one task compares with their neighbours; tasks are few by size of data, but not by work.
BLOCKS_PER_TASK = 50


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words (word, n) of all texts: runs of Latin letters up to U+00FF with A-Z in lower case."""
    runs = F.regexp_extract_all(F.translate(docs[text_col], CAPITALS, SMALL), F.lit(LETTER_RUN), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where((F.length("word") >= min_letters) & (F.col("n") >= min_count)))


def word_blocks(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks (cell, block, words, counts) of at most about ``block_words`` words with equal length and class counts."""
    inside = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in CLASSES]
    placed = words.withColumn("cell", F.array(F.length("word"), *inside))
    parts = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_words).alias("parts"))
    pairs = F.array_sort(F.collect_list(F.struct("word", "n"))).alias("pairs")
    return (placed.join(parts, "cell").groupBy("cell", F.pmod(F.xxhash64("word"), "parts").alias("block")).agg(pairs)
            .select("cell", "block", F.col("pairs.word").alias("words"), F.col("pairs.n").alias("counts")))


def one_edit_moves() -> list[tuple[int, ...]]:
    """How one edit can change (length, class counts), of either direction the one that is not below zero."""
    moves = set()
    for left, came in product(range(-1, len(CLASSES) + 1), repeat=2):
        # -1: no letter there, the last number: one outside all classes.
        move = [(came >= 0) - (left >= 0)] + [(came == c) - (left == c) for c in range(len(CLASSES))]
        moves.add(max(tuple(move), tuple(-m for m in move)))
    return sorted(moves)


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its letters as numbers (0 after its end), its length, and how often it has each letter."""
    flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    length = np.array([len(w) for w in words])
    letter = np.where(flat < 192, flat - 96, flat - 165)
    row = np.repeat(np.arange(len(words)), length)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(length) - length, length)
    table = np.zeros((len(words), int(length.max()) + 1), np.uint8)
    table[row, place] = letter
    return table, length, np.bincount(row * 91 + letter, minlength=91 * len(words)).reshape(-1, 91).astype(np.float32)


def near_pairs(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places (in ``a``, in ``b``) of words one edit apart; all of ``a`` have one length, all of ``b`` the same or one letter more."""
    (one, size_a, count_a), (other, size_b, count_b) = letters_of(a), letters_of(b)
    longer = int(size_b[0] - size_a[0])
    # |a - b|^2 = |a|^2 - 2ab + |b|^2, as one product of rows with two numbers more.
    left = np.column_stack([count_a, (count_a ** 2).sum(1), np.ones_like(size_a, np.float32)])
    right = np.column_stack([-2 * count_b, np.ones_like(size_b, np.float32), (count_b ** 2).sum(1)])
    i, j = np.divmod(np.flatnonzero(left @ right.T == (1 if longer else 2)), len(b))
    width = int(size_a[0])
    x, y = one[i, :width], other[j]
    same = x == y[:, :width]
    if not longer:
        near = same.sum(1) == width - 1
    else:
        # Equal up to the letter more, and from there on with the letters moved up by one.
        near = (np.logical_and.accumulate(same, 1) | (x == y[:, 1:width + 1])).all(1)
    return i[near], j[near]


def best_near(word: np.ndarray, mate: np.ndarray, words: list[str], mates: list[str], counts: np.ndarray) -> pd.DataFrame:
    """Per word with a near one: how many, and the most frequent of them, the first in order among equals."""
    order = np.lexsort((mate, -counts[mate], word))
    word, mate = word[order], mate[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return pd.DataFrame({"word": [words[k] for k in word[first]], "n_near": np.diff([*first, len(word)]),
                         "form": [mates[k] for k in mate[first]], "form_n": counts[mate[first]]})


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for a, n_a, b, n_b, own in zip(*(batch[c] for c in ("words", "counts", "others", "other_counts", "own")), strict=True):
            i, j = near_pairs(list(a), list(b))
            if len(i):
                yield best_near(i, j, a, b, n_b)
                if not own:
                    yield best_near(j, i, b, a, n_a)


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per word that has near ones: word, n_near, and the most frequent one with its count (form, form_n)."""
    blocks = stored(word_blocks(words, block_words), "blocks")
    cell = F.col("cell")
    moves = F.array(*[F.array(*[cell[k] + step for k, step in enumerate(move)]) for move in one_edit_moves()])
    tasks = blocks.count() // BLOCKS_PER_TASK + 1
    others = blocks.toDF("cell", "other_block", "others", "other_counts").repartition(tasks, "cell")
    own = (F.col("own_cell") == cell) & (F.col("block") == F.col("other_block"))
    met = (blocks.select(cell.alias("own_cell"), "block", "words", "counts", F.explode(moves).alias("cell"))
           .repartition(tasks, "cell").join(others, "cell")
           .where((F.col("own_cell") != cell) | (F.col("block") <= F.col("other_block")))
           .select("words", "counts", "others", "other_counts", own.alias("own")))
    found = met.mapInPandas(_compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends.  Every round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.toDF("root", "next")
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, text_col: str = "text", times: int = 2, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every word of the corpus with the word it is likely a variant of.

    Words have at least five letters and occur at least three times.  Returns word, form, root, n, n_near, form_n: ``form`` is the most
    frequent word one edit away (the first in code-point order among equals) if it occurs at least ``times`` as often (more than once),
    else null; ``root`` is where following forms ends.  Null and empty texts have no words, repeated rows count again, long texts are
    read whole, an empty table gives an empty result, and other columns are ignored.

    Texts meet only as counted words.  The comparison grows with the square of the vocabulary, divided by the number of blocks.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants, else forms lead in circles")
    words = stored(word_counts(docs, text_col), "words")
    near = words.join(near_words(words, block_words), "word", "left")
    is_form = F.col("form_n") >= times * F.col("n")
    judged = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                *[F.when(is_form, F.col(c)).alias(c) for c in ("form", "form_n")]), "forms")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
