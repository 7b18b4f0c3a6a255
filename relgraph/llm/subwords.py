"""All segmentations of words into the pieces of an existing vocabulary.

A word is read after one space, as the vocabulary marks word starts.  Besides
the vocabulary's pieces every single byte is a piece, so each word can be
segmented.  A ``Lattice`` holds the pieces that match anywhere in many words;
recursions over it run in log space, all words at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Words in one lattice; bounds the memory of a worker.
WORDS_AT_ONCE = 20_000
EM_ROUNDS = 2
#: Expected count that every piece has before any text is seen.
PRIOR_COUNT = 0.01

FACTOR = np.uint64(0x9E3779B97F4A7C15)


class PieceVocabulary:
    """Pieces as bytes, in levels by length: a prefix tree with hashed nodes."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        pieces = {model.id_to_piece(i).replace("▁", " ").encode(): model.get_score(i) for i in plain}
        scores = list(pieces.values())
        self.pieces = list(pieces)
        for byte in (bytes([b]) for b in range(256)):
            if byte not in pieces:
                self.pieces.append(byte)
                scores.append(min(scores))
        self.size = len(self.pieces)
        # The vocabulary's scores order its pieces by use; frequencies fall about as one over the rank.
        rank = np.empty(self.size)
        rank[np.argsort(-np.array(scores), kind="stable")] = np.arange(self.size)
        prior = 1 / (rank + 3)
        self.log_prior = np.log(prior / prior.sum())
        self.levels = self._levels()

    def _levels(self) -> list[tuple[np.ndarray, np.ndarray]]:
        nodes: list[dict[int, int]] = []
        for number, piece in enumerate(self.pieces):
            value = 0
            for depth, byte in enumerate(piece):
                value = (value * int(FACTOR) + byte + 1) % 2**64
                if depth == len(nodes):
                    nodes.append({})
                nodes[depth].setdefault(value, -1)
            nodes[len(piece) - 1][value] = number
        out = []
        for level in nodes:
            keys = np.array(sorted(level), dtype=np.uint64)
            out.append((keys, np.array([level[int(k)] for k in keys])))
        return out


@lru_cache(maxsize=1)
def vocabulary(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


class Lattice:
    """Every piece that matches in each of ``words``, as edges between byte positions."""

    def __init__(self, vocab: PieceVocabulary, words: Sequence[bytes]):
        data = np.frombuffer(b"".join(b" " + w for w in words), np.uint8)
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.size = vocab.size
        # Nodes lie between bytes: one more than bytes in each word.
        self.first = np.cumsum(size + 1) - size - 1
        self.last = self.first + size
        self.nodes = int(self.last[-1]) + 1
        owner = np.repeat(np.arange(len(words)), size)
        left = np.repeat(np.cumsum(size), size) - np.arange(len(data))
        at, value = np.arange(len(data)), np.zeros(len(data), np.uint64)
        found = []
        for depth, (keys, piece) in enumerate(vocab.levels):
            fits = left[at] > depth
            at, value = at[fits], value[fits]
            value = value * FACTOR + data[at + depth].astype(np.uint64) + np.uint64(1)
            slot = np.minimum(np.searchsorted(keys, value), len(keys) - 1)
            known = keys[slot] == value
            at, value, slot = at[known], value[known], slot[known]
            whole = piece[slot] >= 0
            found.append((at[whole] + owner[at[whole]], np.full(whole.sum(), depth + 1), piece[slot[whole]]))
        start, length, self.piece = (np.concatenate(x) for x in zip(*found, strict=True))
        self.start, self.end, self.owner = start, start + length, np.searchsorted(self.last, start)

    def _recursion(self, into: np.ndarray, out_of: np.ndarray, distance: np.ndarray, seeds: np.ndarray,
                   weight: np.ndarray) -> np.ndarray:
        """Log of the summed weight of all paths from the seeds to every node, nearest nodes first."""
        total = np.full((self.nodes, weight.shape[1]), -np.inf)
        total[seeds] = 0.0
        order = np.lexsort((into, distance))
        into, out_of, weight = into[order], out_of[order], weight[order]
        steps = np.flatnonzero(np.diff(distance[order], prepend=-1))
        for a, b in zip(steps, [*steps[1:], len(order)], strict=True):
            paths = total[out_of[a:b]] + weight[a:b]
            heads = np.flatnonzero(np.diff(into[a:b], prepend=-1))
            most = np.maximum.reduceat(paths, heads)
            spread = np.repeat(most, np.diff([*heads, b - a]), axis=0)
            total[into[a:b][heads]] = most + np.log(np.add.reduceat(np.exp(paths - spread), heads))
        return total

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Log probability of reaching each node; ``log_weights`` has a row per piece and a column per model."""
        return self._recursion(self.end, self.start, self.end - self.first[self.owner], self.first,
                               log_weights[self.piece])

    def log_probability(self, log_weights: np.ndarray) -> np.ndarray:
        """Log probability of each word, summed over all its segmentations, per model."""
        return self.forward(log_weights)[self.last]

    def expected_counts(self, log_weights: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words when word i occurs ``times[i]`` times; one model."""
        weight = log_weights[self.piece]
        before = self.forward(log_weights)
        after = self._recursion(self.start, self.end, self.last[self.owner] - self.start, self.last, weight)
        share = np.exp((before[self.start] + weight + after[self.end] - before[self.last[self.owner]])[:, 0])
        return np.bincount(self.piece, share * times[self.owner], self.size)


def log_probabilities(vocab: PieceVocabulary, words: Sequence[bytes], log_weights: np.ndarray) -> np.ndarray:
    """``Lattice.log_probability`` of any number of words, in blocks."""
    parts = [Lattice(vocab, words[at:at + WORDS_AT_ONCE]).log_probability(log_weights)
             for at in range(0, len(words), WORDS_AT_ONCE)]
    return np.concatenate(parts) if parts else np.empty((0, log_weights.shape[1]))


def fit_weights(counts: DataFrame, vocabulary_file: str, rounds: int = EM_ROUNDS) -> dict[str, np.ndarray]:
    """Log piece probabilities per group, re-estimated from ``counts`` (grp, word, n) by expectation maximisation.

    The vocabulary's own scores are the start.  Tasks sum expected counts; the driver
    gets one row per group and piece.
    """
    start = vocabulary(vocabulary_file).log_prior
    weights: dict[str, np.ndarray] = {}
    for _ in range(rounds):
        current = dict(weights)

        def expect(batches: Iterator[pd.DataFrame], current=current) -> Iterator[pd.DataFrame]:
            vocab, sums = vocabulary(vocabulary_file), {}
            for batch in batches:
                for grp, rows in batch.groupby("grp"):
                    model = current.get(grp, vocab.log_prior)[:, None]
                    for at in range(0, len(rows), WORDS_AT_ONCE):
                        part = rows.iloc[at:at + WORDS_AT_ONCE]
                        lattice = Lattice(vocab, part["word"].tolist())
                        sums[grp] = sums.get(grp, 0) + lattice.expected_counts(model, part["n"].to_numpy())
            for grp, total in sums.items():
                used = np.flatnonzero(total)
                yield pd.DataFrame({"grp": grp, "piece": used, "n": total[used]})

        summed = (counts.mapInPandas(expect, "grp string, piece int, n double")
                  .groupBy("grp", "piece").agg(F.sum("n").alias("n")).toPandas())
        for grp, rows in summed.groupby("grp"):
            total = np.full(len(start), PRIOR_COUNT)
            total[rows["piece"].to_numpy()] += rows["n"].to_numpy()
            weights[grp] = np.log(total / total.sum())
    return weights
