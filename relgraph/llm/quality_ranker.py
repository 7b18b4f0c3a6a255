"""Text quality learned from preferences: of two texts, which one is better.

Under a Bradley-Terry model the chance that one text is preferred to another is the logistic function of
the difference of their scores.  A score is linear in a few measures of the
text, so fitting it is logistic regression on differences of measures.  All labelled texts take
part: every step of the fit sums over their pairs in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relgraph.llm.text import id_and_text
from relgraph.session import Workspace, stored

#: Labelled texts among which pairs are made, about; and texts of the other kind that each of them meets.
GROUP_TEXTS, PARTNERS = 20_000, 5
PENALTY = 1e-3
NEWTON_STEPS, SETTLED = 25, 1e-9
#: Rank accuracy of the threshold among the scores of the labelled texts.
ACCURACY = 1_000_000
#: Words of a window in which distinct words are counted; a share of the whole text would fall with its length.
WINDOW = 200

MEASURES = ("upper", "digits", "stops", "calls", "symbols", "other", "repeats", "distinct", "word length", "words",
            "starts")
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#*$%&|<>~^=", b"\"'()[]{}/\\_+-@`")


def distinct_share(words: list[str], window: int = WINDOW) -> float:
    """Mean share of distinct words over all windows of so many successive words; a shorter text is one window.

    A word adds to the windows that hold it but not its previous occurrence.
    """
    size = min(window, len(words))
    if not size:
        return 0.0
    seen: dict[str, int] = {}
    previous = []
    for at, word in enumerate(words):
        previous.append(seen.get(word, -1))
        seen[word] = at
    here, starts = np.arange(len(words)), len(words) - size + 1
    first = np.maximum(np.array(previous), here - size) + 1
    return float(np.maximum(np.minimum(here, starts - 1) - np.maximum(first, 0) + 1, 0).sum() / (starts * size))


def measures(text: str) -> list[float]:
    """Shares of character classes among all characters that are not blank, and of repeated and distinct words."""
    data, words = text.encode(), text.split()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shown = max(counts.sum() - sum(counts[[9, 10, 11, 12, 13, 32]]), 1)
    many = max(len(words), 1)
    repeats = sum(map(str.__eq__, words, words[1:]))
    return [*(counts[list(c)].sum() / shown for c in _CLASSES), repeats / many, distinct_share(words),
            min(shown / many, 30) / 10, np.log1p(many) / 5, counts[10] / many]


def preferences(table: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Measures of a good text less those of another, for pairs in which every text meets ``PARTNERS`` or more others."""
    sides = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(sides[0]) or not len(sides[1]):
        return np.empty((0, table.shape[1]))
    longest = np.arange(max(map(len, sides)))
    return np.concatenate([table[sides[0][longest % len(sides[0])]] - table[sides[1][(longest + step) % len(sides[1])]]
                           for step in range(PARTNERS)])


def fit_preferences(taught: DataFrame, space: Workspace) -> tuple[np.ndarray, float]:
    """Weights of the measures, and the score that as many texts reach as are good.

    ``taught`` has doc_id, good and measures of every labelled text.
    """
    size = len(MEASURES)
    spread = [F.stddev_pop(F.col("measures")[i]) for i in range(size)]
    total, n_good, *scale = taught.agg(F.count(F.lit(1)), F.count_if(F.col("good") == 1), *spread).first()
    if n_good in (0, total):
        return np.zeros(size), 0.0 if n_good else 1.0
    scale = np.array(scale) + 1e-9

    def pair(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["order", "good"])
        apart = preferences(np.array(group["measures"].tolist()), group["good"].to_numpy() == 1) / scale
        return pd.DataFrame({"apart": list(apart)})

    mixed = taught.select("good", "measures", F.xxhash64("doc_id").alias("order"))
    groups = -(-total // GROUP_TEXTS)
    pairs = space.stored(mixed.groupBy(F.pmod("order", F.lit(groups))).applyInPandas(pair, "apart array<double>"), "pairs")
    weights = np.zeros(size)
    for _ in range(NEWTON_STEPS):
        def add(batches: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            for batch in batches:
                apart = np.array(batch["apart"].tolist())
                missed = 1 / (1 + np.exp(np.clip(apart @ weights, -30, 30)))
                bend = (apart * (missed * (1 - missed))[:, None]).T @ apart
                yield pd.DataFrame([[len(apart), *(apart.T @ missed), *bend.ravel()]], columns=sums)

        sums = [f"s{i}" for i in range(1 + size + size * size)]
        parts = pairs.mapInPandas(add, ", ".join(f"{c} double" for c in sums))
        count, *rest = parts.agg(*[F.sum(c) for c in sums]).first()
        if not count:
            break
        slope = np.array(rest[:size]) / count - PENALTY * weights
        bend = np.array(rest[size:]).reshape(size, size) / count + PENALTY * np.eye(size)
        step = np.linalg.solve(bend, slope)
        weights = weights + step
        if np.abs(step).max() < SETTLED:
            break
    weights = weights / scale
    scores = taught.select(reduce(Column.__add__, [F.col("measures")[i] * float(w) for i, w in enumerate(weights)]).alias("s"))
    below = scores.agg(F.percentile_approx("s", 1 - n_good / total, ACCURACY)).first()[0]
    above = scores.where(F.col("s") > below).agg(F.min("s")).first()[0]
    return weights, below if above is None else (below + above) / 2


def _measured(texts: DataFrame, kind: str) -> DataFrame:
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(measures=[measures(t) for t in batch.pop("text")])

    return texts.mapInPandas(measure, f"doc_id {kind}, measures array<double>")


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """Quality of every text from 0 to 1, learned from ``labels`` (id, 0 or 1).

    Returns doc_id, score, predicted; predicted is 1 from a score of 0.5 on,
    which as large a share of the labelled texts reaches as is labelled 1.  All labels are used but null ones.  A null text counts as
    empty and is scored like any other; with labels of one value only, all texts get it; repeated
    rows get equal scores.
    """
    known = (labels.where(labels[label_col].isNotNull())
             .select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("good")))
    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    # Every text is measured once; only its few measures meet the labels and are kept.
    measured = stored(_measured(texts, kind), "measures")
    with Workspace(docs.sparkSession, "quality") as space:
        taught = space.stored(measured.join(known, "doc_id").select("doc_id", "good", "measures"), "taught")
        weights, threshold = fit_preferences(taught, space)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = np.array(batch["measures"].tolist()).reshape(-1, len(MEASURES)) @ weights - threshold
            value = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "score": value,
                                "predicted": (value >= 0.5).astype("int32")})

    return measured.mapInPandas(score, f"doc_id {kind}, score double, predicted int")
