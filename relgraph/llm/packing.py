"""Best-fit packing of token sequences, planned over the histogram of lengths.

The plan places lengths, not documents: it sees one count per length, so its
input, its run time and its size depend on the sequence capacity and not on the
corpus.  Each document then takes the planned slot that has its rank among the
documents of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relgraph.llm.text import id_and_text
from relgraph.llm.wordtable import Remembered, blocks, split_words
from relgraph.session import stored

CAPACITY = 2048
#: The id that ends every document.
END = np.uint32(0).tobytes()
#: Parts words that are encoded together.
BETWEEN = "<|endoftext|>"


class WordwiseTokenizer:
    """Token ids of whole texts, encoding every distinct word once.

    For vocabularies whose tokens never span white space and do not depend on
    the words around them; ids then equal those of the text encoded at once.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.between = self.tokenizer.token_to_id(BETWEEN)
        self.known = Remembered(self.encode_words)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        out: list[bytes] = []
        for at in range(0, len(words), 1000):
            texts = [w.decode() for w in words[at:at + 1000]]
            joined = f" {BETWEEN} ".join(texts)
            ids = np.array(self.tokenizer.encode(joined, add_special_tokens=False).ids, "<u4")
            cuts = np.flatnonzero(ids == self.between)
            if len(cuts) != len(texts) - 1:  # a word holds the parting token itself
                out += [np.array(e.ids, "<u4").tobytes()
                        for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
                continue
            data = ids.tobytes()
            out += [data[4 * a:4 * b] for a, b in zip([0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)], strict=True)]
        return out

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for block in blocks(texts):
            words = split_words(texts[block])
            values, own = self.known.of(words)
            flat = np.frombuffer(b"".join(values), "<u4")
            size = np.fromiter(map(len, values), np.int64, len(values)) // 4
            first = np.cumsum(size) - size
            size = size[own]
            after = np.cumsum(size)
            ids = flat[np.repeat(first[own] - after + size, size) + np.arange(after[-1] if len(after) else 0)]
            data = ids.tobytes()
            at = (4 * np.concatenate([[0], after])[words.bounds]).tolist()
            yield from (data[a:b] for a, b in pairwise(at))


@lru_cache(maxsize=1)
def wordwise_tokenizer(path: str) -> WordwiseTokenizer:
    return WordwiseTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Documents as token sequences, each ended by id 0 and cut where it exceeds ``capacity``.

    Returns doc_id, piece (from 0), start (tokens before it), length, ids_crc32
    and, if asked for, ids.  A null text counts as empty and is the end id alone.
    """
    size = 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = wordwise_tokenizer(tokenizer_file)
        for batch in batches:
            rows = []
            encoded = tokenizer.encode([t.encode() for t in batch["text"]])
            for doc_id, ids in zip(batch["doc_id"].array, encoded, strict=True):
                ids += END
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at:at + size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part),
                                 *([np.frombuffer(part, "<i4")] if with_ids else [])))
            yield pd.DataFrame(rows, columns=names)

    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
              + ", ids array<int>" * with_ids)
    names = [part.split()[0] for part in schema.split(", ")]
    return texts.mapInPandas(cut, schema)


def plan_best_fit(counts: Mapping[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best-fit-decreasing slots for ``counts[length]`` items of each length.

    One row per run of slots: length, rank of its first item, first sequence,
    items in each sequence, offset of the first item.  Sequences with equal room are
    handled together, so the number of runs does not grow with the counts.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, how many)
    free: list[int] = []  # its keys, ascending
    runs, opened = [], 0

    def put_back(left: int, first: int, many: int) -> None:
        if left and many:
            if left not in room:
                room[left] = []
                insort(free, left)
            room[left].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, items = 0, counts[length]
        while items:
            if (at := bisect_left(free, length)) < len(free):
                left = free[at]
                first, many = room[left].pop()
                if not room[left]:
                    del room[left], free[at]
            else:
                left, first, many = capacity, opened, -(-items // (capacity // length))
                opened += many
            each = min(left // length, items)
            used = min(many, items // each)
            runs.append((length, rank, first, each, capacity - left))
            put_back(left - each * length, first, used)
            put_back(left, first + used, many - used)
            rank += used * each
            items -= used * each
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def with_rank(pieces: DataFrame, order: list[str]) -> DataFrame:
    """``pieces`` with ``rank``, from 0, among the rows of equal length.

    Rows are ranked inside hashed shares of each length, and the sizes of the
    shares before it are added, so a length that most rows have is spread over many tasks.
    """
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64(*order), F.lit(shares)))
    key = ["length", "share"]
    before = (dealt.groupBy(key).count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")).drop("count"))
    inside = F.row_number().over(Window.partitionBy(key).orderBy(*order)) - 1
    return (dealt.withColumn("inside", inside).join(before, key)
            .withColumn("rank", F.col("inside") + F.col("before")).drop("share", "inside", "before"))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Gives every row of ``token_pieces`` its sequence_id and offset.

    Sequences hold at most ``capacity`` tokens and have no gaps.  Repeated rows are packed each for
    itself; an empty table gives an empty result.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = plan_best_fit(counts, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    span = max(counts.values(), default=0) + 1

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts = runs[:, 0] * span + runs[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("rank").to_numpy()
            _, first_rank, first, each, offset = runs[np.searchsorted(starts, length * span + rank, "right") - 1].T
            nth = rank - first_rank
            yield batch.assign(sequence_id=first + nth // each, offset=offset + nth % each * length)

    ranked = with_rank(pieces, ["doc_id", "piece", "ids_crc32"]).select(*pieces.columns, "rank")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenizes documents once and packs them into as few sequences as best fit finds.

    Returns the columns of ``token_pieces`` with sequence_id and offset.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, id_col, text_col, with_ids), "pieces")
    return pack_pieces(pieces, capacity)
