"""Lines that repeat an earlier line, give or take a few characters.

If two lines are at most t edits apart and one is cut into t + 1 segments, one of these is
found unchanged in the other, close to its place.  So lines meet by a segment,
its number and the line's length; the pairs found are verified by edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.llm.linking import link
from relgraph.llm.text import id_and_text
from relgraph.session import stored

#: Most edits between copies, and the length from which on lines that are not equal are compared.
EDITS = 2
MIN_CHARS = 24


def code_of(line: str, seed: int = 0) -> int:
    """64-bit code of a line or a part of it, as a signed number."""
    return xxhash.xxh3_64_intdigest(line.encode(), seed) - 2**63


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and size of the edits + 1 nearly equal parts of a line of this length."""
    parts = edits + 1
    cuts = [length * k // parts for k in range(parts + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def line_keys(line: str, edits: int = EDITS) -> tuple[list[int], list[int]]:
    """Codes of the line's own segments, and of all parts that may be a segment of a line not longer.

    Only places are tried that leave as many edits before and after the segment as its number allows.
    """
    own, tried = [], []
    for shorter in range(edits + 1):
        length = len(line) - shorter
        for number, (start, size) in enumerate(segments(length, edits)):
            seed = length * (edits + 1) + number
            after = edits - number
            for at in range(max(start - number, start + shorter - after), min(start + number, start + shorter + after) + 1):
                part = code_of(line[at:at + size], seed)
                (own if shorter == 0 and at == start else tried).append(part)
    return own, tried


def within(one: str, other: str, edits: int = EDITS) -> bool:
    """Whether the edit distance of two texts is at most ``edits``.

    Columns of the distance table are kept as the steps between neighbouring rows, one bit each, and only
    for the 2 * edits + 1 rows around the diagonal.
    """
    if abs(len(one) - len(other)) > edits:
        return False
    band = 2 * edits + 1
    mask, lowest = (1 << band) - 1, 1 << (band - 1)
    places: dict[str, int] = {}
    for at, char in enumerate(one):
        places[char] = places.get(char, 0) | 1 << (at + edits)
    # Bit k of column j stands for row j - edits + k; ``distance`` is that of row j + edits.
    up, down, distance = mask & ~((1 << edits) - 1), 0, edits
    for column, char in enumerate(other):
        same = places.get(char, 0) >> column & mask
        level = ((((same & up) + up) ^ up) | same | down) & mask
        right_up, right_down = down | mask & ~(level | up), level & up
        distance += not level & lowest
        up, down = right_down | mask & ~(level >> 1 | right_up), level >> 1 & right_up
    beyond = (lowest - 1) & ~((1 << (len(one) - len(other) + edits)) - 1)
    return distance - (up & beyond).bit_count() + (down & beyond).bit_count() <= edits


def character_bits(line: str) -> int:
    """One bit per bucket of characters: whether the line has an odd number of them.

    An edit changes two bits at most.
    """
    characters = np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64) % np.uint64(64)
    return int(np.bitwise_xor.reduce(np.uint64(1) << characters).view(np.int64))


def split_lines(docs: DataFrame, least: int) -> DataFrame:
    """Every line that is not blank (doc_id, row, line, code, check, text).

    ``text`` is given once in a batch, then null; lines under ``least`` characters have none.
    One more row for each document, without a code, has its number of lines in ``line``.
    """
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, seen = [], set()
            for doc_id, row, text in zip(batch["doc_id"].array, batch["row"], batch["text"], strict=True):
                split_text = text.split("\n")
                rows.append((doc_id, row, len(split_text), None, None, None))
                for number, line in enumerate(split_text):
                    if line := line.strip():
                        code = code_of(line)
                        given = len(line) < least or code in seen
                        rows.append((doc_id, row, number, code, code_of(line, 1), None if given else line))
                        seen.add(code)
            out = pd.DataFrame(rows, columns=["doc_id", "row", "line", "code", "check", "text"], dtype=object)
            yield out.astype({"row": "int64", "line": "int32", "code": "Int64", "check": "Int64"})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
        split, f"doc_id {kind}, row long, line int, code long, check long, text string")


def shared_segments(lines: DataFrame, edits: int) -> DataFrame:
    """Entries (key, row, own) of distinct lines whose key another line has too."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 5000):
                part = batch.iloc[at:at + 5000]
                keys = [line_keys(text, edits) for text in part["text"]]
                own, tried = ([k[i] for k in keys] for i in (0, 1))
                for codes, is_own in ((own, True), (tried, False)):
                    yield pd.DataFrame({"key": np.array([c for k in codes for c in k], np.int64),
                                        "row": np.repeat(part["code"].to_numpy(), [len(k) for k in codes]),
                                        "own": is_own})

    entries = lines.where("text is not null").select("code", "text").mapInPandas(cut, "key long, row long, own boolean")
    key = Window.partitionBy("key")
    return (entries.withColumns({"least": F.min("row").over(key), "most": F.max("row").over(key)})
            .where("least < most").select("key", "row", "own").distinct())


def copied_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = EDITS,
                 min_chars: int = MIN_CHARS) -> DataFrame:
    """For every document, which of its lines repeat an earlier line of any document.

    Returns doc_id, n_lines, n_copied, copied (line numbers from 0).  Lines count as
    copies when a chain of steps of at most ``edits`` edits joins them, white space around them
    aside; earlier means a smaller id, then a smaller line number.  Lines under ``min_chars`` characters are
    copies only of equal lines, blank lines never.  Null and empty texts have one empty line; of repeated rows one keeps its
    lines; an empty table gives an empty result.
    """
    texts = id_and_text(docs, id_col, text_col)
    all_lines = stored(split_lines(texts, max(min_chars, edits + 1)), "lines")
    lines = all_lines.where("code is not null")
    entries = stored(shared_segments(lines, edits), "segments")

    wanted = lines.where("text is not null").join(entries.select(F.col("row").alias("code")).distinct(), "code")
    bits_of = F.pandas_udf(lambda texts: texts.map(character_bits), "long")
    known = stored(wanted.groupBy("code").agg(F.first("text").alias("text")).withColumn("bits", bits_of("text")),
                   "candidates")
    entries = entries.join(known.select(F.col("code").alias("row"), "bits"), "row")
    known = known.drop("bits")

    def may_fit(one: dict[str, np.ndarray], other: dict[str, np.ndarray]) -> np.ndarray:
        """Whether one of the two has the key as its own segment, and few characters tell them apart."""
        apart = np.bitwise_count((one["bits"] ^ other["bits"]).view(np.uint64))
        return (one["own"] | other["own"]) & (apart <= 2 * edits)

    def verify(pairs: DataFrame) -> DataFrame:
        def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.loc[[within(*two, edits) for two in zip(batch["one"], batch["other"], strict=True)], ["a", "b"]]

        return (pairs.join(known.toDF("a", "one"), "a").join(known.toDF("b", "other"), "b")
                .mapInPandas(check, "a long, b long"))

    groups = link(entries, may_fit, verify)
    # A line that was never compared is alone with its exact copies, which both codes tell.
    kinds = lines.drop("text").join(groups.toDF("code", "grp"), "code", "left").withColumns({
        "check": F.when(F.col("grp").isNull(), F.col("check")).otherwise(0), "grp": F.coalesce("grp", "code")})
    first = kinds.groupBy("grp", "check").agg(F.min(F.struct("doc_id", "row", "line")).alias("first"),
                                              F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    copies = (kinds.join(first, ["grp", "check"])
              .where((F.col("first.row") != F.col("row")) | (F.col("first.line") != F.col("line")))
              .groupBy("row").agg(F.sort_array(F.collect_list("line")).alias("copied")))
    heads = all_lines.where("code is null").select("doc_id", "row", F.col("line").cast("long").alias("n_lines"))
    return heads.join(copies, "row", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("copied"), F.lit(0)).cast("long").alias("n_copied"),
        F.coalesce("copied", F.array().cast("array<int>")).alias("copied"))
