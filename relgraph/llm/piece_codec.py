"""Encoding text as vocabulary pieces by the best path, and decoding it back.

The encoder reads a text once.  It keeps back pointers only for a window behind
the reading position: as soon as the best paths to all places a piece may still start from run
through one boundary, everything before that boundary is decided and its ids are
given out.  No piece spans the start of a word, so what a word becomes is
decided at its end and remembered.

A vocabulary built by merging has ranks for scores, which say nothing about how likely a piece is.  So the path is
sought with the likelihoods that ranks suggest: about as one over the rank.  Ids depend on the vocabulary file alone, but differ
from those of its own merging encoder: use them for models that are trained with this encoder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from relgraph.llm.text import id_and_text

#: Scores this low mark pieces that only the original trainer may use.
UNUSED = -1e8
#: Score of a character outside the vocabulary, below that of the rarest piece.
FALLBACK_PENALTY = 10.0
REMEMBERED = 300_000
#: Texts that a task holds encoded at once.
TEXTS_AT_ONCE = 500


class PieceCodec:
    """The pieces and scores of one vocabulary file, with a memory of encoded words."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.score: dict[str, tuple[float, int]] = {}
        self.shown: list[bytes] = []
        self.byte_ids = [0] * 256
        by_score = sorted(range(model.get_piece_size()), key=lambda i: (-model.get_score(i), i))
        likely = {i: -np.log(rank + 3.0) for rank, i in enumerate(by_score)}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte = int(piece[3:5], 16)
                self.byte_ids[byte] = i
                self.shown.append(bytes([byte]))
                continue
            plain = not (model.is_control(i) or model.is_unknown(i))
            text = piece.replace("▁", " ") if plain else ""
            self.shown.append(text.encode())
            if plain and model.get_score(i) > UNUSED and " " not in text[1:]:
                self.score[text] = (likely[i], i)
        self.lowest = min(s for s, _ in self.score.values()) - FALLBACK_PENALTY
        #: Score of every piece, and minus infinity for what only begins a piece.
        self.reach = {p[:k]: -np.inf for p in self.score for k in range(1, len(p))}
        self.reach |= {piece: score for piece, (score, _) in self.score.items()}
        self.longest = max(map(len, self.score))
        self.known: dict[str, bytes] = {}

    def stream(self, text: str, window: int | None = None) -> Iterator[list[int]]:
        """Ids of the best-scoring segmentation, given out piece by piece as they are decided.

        Of equal paths the one with the shortest last piece wins, which lets paths meet early.  ``window`` is how many
        undecided characters are held before the paths are compared, by default twice the longest piece.
        """
        window = window or 2 * self.longest
        score: dict[int, float] = {0: 0.0}  # of the best path to each place
        before: dict[int, int] = {}  # where its last piece starts
        reach, size, decided, due = self.reach, len(text), 0, window
        for at in range(size):
            so_far = score[at]
            if text[at] not in self.score:
                score[at + 1], before[at + 1] = max((so_far + self.lowest, at),
                                                    (score.get(at + 1, -np.inf), before.get(at + 1, at)))
            for end in range(at + 1, size + 1):
                if (piece := reach.get(text[at:end])) is None:
                    break
                if so_far + piece >= score.get(end, -np.inf) and piece > -np.inf:
                    score[end], before[end] = so_far + piece, at
            if at + 1 - decided >= due:
                open_ends = {place for place in score if place > at}
                while len(open_ends) > 1:
                    last = max(open_ends)
                    open_ends.remove(last)
                    open_ends.add(before[last])
                (meeting,) = open_ends
                # Paths that stay apart are looked at more and more rarely.
                due = window if meeting > decided else 2 * due
                if meeting > decided:
                    yield self._path(text, before, decided, meeting)
                    score = {place: s for place, s in score.items() if place >= meeting}
                    before = {place: b for place, b in before.items() if place > meeting}
                    decided = meeting
        if decided < size:
            yield self._path(text, before, decided, size)

    def _path(self, text: str, before: dict[int, int], start: int, end: int) -> list[int]:
        """Ids along the back pointers from ``end`` to ``start``."""
        steps = []
        while end > start:
            first = before[end]
            piece = text[first:end]
            steps.append([self.score[piece][1]] if piece in self.score else [self.byte_ids[b] for b in piece.encode()])
            end = first
        return [i for ids in reversed(steps) for i in ids]

    def _word(self, word: str) -> bytes:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        ids = b"".join(np.array(part, "<i4").tobytes() for part in self.stream(f" {word}"))
        self.known[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; as the vocabulary expects, it is read after one space."""
        known = self.known
        return np.frombuffer(b"".join([known.get(w) or self._word(w) for w in text.split(" ")]), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` made ``ids`` from."""
        return b"".join(map(self.shown.__getitem__, ids.tolist())).decode()[1:]


@lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_documents(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id",
                     text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Every document as piece ids: doc_id, n_ids, ids; with ``decoded`` also ``text``, what the ids decode to.

    A null or empty text is one space, as the vocabulary reads it.  Long texts are read whole.  Repeated rows are
    encoded each for itself, an empty table gives an empty result, and other columns are ignored.
    Decoding in the same step spares every task a second worker with a vocabulary of its own.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = piece_codec(vocabulary_file)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at:at + TEXTS_AT_ONCE]
                ids = [codec.encode(t) for t in part["text"]]
                out = pd.DataFrame({"doc_id": part["doc_id"].array, "n_ids": list(map(len, ids)), "ids": ids})
                yield out.assign(text=list(map(codec.decode, ids))) if decoded else out

    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(encode, f"doc_id {kind}, n_ids long, ids array<int>" + ", text string" * decoded)


def decode_documents(encoded: DataFrame, vocabulary_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``text`` of the decoded ids; null ids give a null text."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = piece_codec(vocabulary_file)
        for batch in batches:
            yield batch.assign(text=[None if i is None else codec.decode(i) for i in batch[ids_col]])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "text")
    return encoded.drop("text").mapInPandas(decode, f"{schema}, text string")
