"""Words of many texts at once as arrays, so that work is done per distinct word and not per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Bytes of text handled at a time; one longer text is a block of its own.
BLOCK_BYTES = 4_000_000

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: Odd constants with well-spread bits, for multiplying hashes.
SPREAD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


@dataclass(frozen=True)
class Words:
    """The words of a block of texts in order; ``code`` is a 64-bit hash of a word's bytes."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    #: Position in ``start`` where each text begins, and the number of words at the end.
    bounds: np.ndarray

    def word(self, at: int) -> bytes:
        return self.data[self.start[at]:self.end[at]]


def split_words(texts: Sequence[bytes]) -> Words:
    """Splits UTF-8 texts at ASCII white space."""
    data = b"\n".join([*texts, b"\0" * 8])
    raw = np.frombuffer(data, np.uint8)[:-8]
    inside = np.concatenate([[False], ~BLANK[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    # Eight bytes from any position on, read as one number.
    lanes = np.lib.stride_tricks.as_strided(np.frombuffer(data, "<u8", 1), (len(raw) + 1,), (1,), writeable=False)
    size = end - start
    code = mixed(size.astype(np.uint64) * SPREAD)
    open_, at = np.arange(len(start)), 0
    while len(open_):
        left = size[open_] - at
        lane = lanes[start[open_] + at]
        short = left < 8
        lane[short] &= (np.uint64(1) << (left[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        code[open_] = mixed((code[open_] ^ lane) * SPREAD)
        at += 8
        open_ = open_[left > 8]
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(data, start, end, code, np.searchsorted(start, offsets))


def blocks(texts: Sequence[bytes], size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slices of ``texts`` that hold about ``size`` bytes each."""
    first, held = 0, 0
    for at, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield slice(first, at + 1)
            first, held = at + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


class Remembered:
    """A value for each distinct word, computed once while the word keeps coming back.

    Holds at most twice ``limit`` words: when the newer half is full, words not met since are let go.
    """

    def __init__(self, compute: Callable[[list[bytes]], list], limit: int = 500_000):
        self.compute, self.limit = compute, limit
        self.newer: dict[int, object] = {}
        self.older: dict[int, object] = {}

    def of(self, words: Words) -> tuple[list, np.ndarray]:
        """Values of the distinct words, and for each word which of them is its own."""
        codes, first, own = np.unique(words.code, return_index=True, return_inverse=True)
        keys = codes.tolist()
        if len(self.newer) > self.limit:
            self.newer, self.older = {}, self.newer
        newer, older = self.newer, self.older
        missing = []
        for at, key in enumerate(keys):
            if key not in newer:
                if key in older:
                    newer[key] = older[key]
                else:
                    missing.append(at)
        if missing:
            values = self.compute([words.word(first[at]) for at in missing])
            newer.update(zip((keys[at] for at in missing), values, strict=True))
        return [newer[key] for key in keys], own
