"""Uniform shuffle of a corpus into shards of exact size.

A random order of all rows deals each source partition's rows over the shards with hypergeometric counts.  Those counts are drawn
first, so every partition can deal its own rows without knowing the others, and shard sizes come out exact.  Rows are
then exchanged once and ordered at random within their target.  A target is a block of consecutive slots of one
shard, so no task has to hold a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.llm.text import free_name
from relgraph.session import stored

SLOTS_PER_BLOCK = 100_000


def hypergeometric(rng: np.random.Generator, good: int, other: int, taken: int) -> int:
    """How many of ``taken`` items drawn from ``good`` and ``other`` ones are good; exact for any size.

    Chances are multiplied up from the likeliest number to both sides, as far as they can be told from zero.
    """
    low, high = max(0, taken - other), min(good, taken)
    if low == high:
        return low
    total = good + other
    mode = min(max((taken + 1) * (good + 1) // (total + 2), low), high)
    spread = (taken * (good / total) * (other / total) * ((total - taken) / max(total - 1, 1))) ** 0.5
    reach = int(12 * spread) + 40
    number = np.arange(max(low, mode - reach), min(high, mode + reach) + 1)
    k = number[:-1].astype(float)
    steps = np.log((good - k) * (taken - k)) - np.log((k + 1) * (other - taken + k + 1))
    chance = np.concatenate([[0.0], np.cumsum(steps)])
    summed = np.cumsum(np.exp(chance - chance.max()))
    return int(number[np.searchsorted(summed, rng.random() * summed[-1], "right")])


def split_sizes(rng: np.random.Generator, sizes: np.ndarray, taken: int) -> np.ndarray:
    """How many of ``taken`` rows go to each target, when all ways to fill ``sizes`` places are equally likely."""
    out, left = np.zeros_like(sizes), int(sizes.sum())
    for at, size in enumerate(sizes.tolist()):
        left -= size
        out[at] = hypergeometric(rng, size, left, taken)
        taken -= int(out[at])
    return out


def dealt_counts(part: int, rows: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Row ``part`` of the matrix of rows that each source partition sends to each target.

    Partitions are split in halves again and again; each half's share is drawn from a seed of its own.  So a task draws the few
    shares above its partition, all tasks agree, and the matrix is nowhere whole.
    """
    low, high = 0, len(rows)
    while high - low > 1:
        middle = (low + high) // 2
        first = split_sizes(np.random.default_rng([seed, low, high]), sizes, int(rows[low:middle].sum()))
        low, high, sizes = (low, middle, first) if part < middle else (middle, high, sizes - first)
    return sizes


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, slots_per_block: int = SLOTS_PER_BLOCK) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Shard sizes differ by one row at most, and every order of the rows is equally likely.  What the columns hold makes no
    difference: nulls, long texts and repeated rows are dealt like any others.  An empty table gives an empty result, and with fewer rows
    than shards some stay empty.  Columns of ``docs`` named ``shard`` or ``slot`` are replaced.

    The rows are written once with their source partition and place, so that a task that is run again finds them there.
    """
    docs = docs.drop("shard", "slot")
    number, target, order = free_name(docs, "number"), free_name(docs, "target"), free_name(docs, "order")
    rows = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    # The upper bits number the partition, the lower 33 the row in it.
    part = F.shiftright(F.col(number), 33)
    counts = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").toPandas()
    parts, sent = counts["part"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    total = int(sent.sum())
    shard_sizes = [total // shards + (s < total % shards) for s in range(shards)]
    blocks = [(s, start, min(slots_per_block, size - start)) for s, size in enumerate(shard_sizes)
              for start in range(0, size, slots_per_block)]
    sizes = np.array([b[2] for b in blocks], np.int64)

    @F.pandas_udf("long")
    def deal(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        held, targets = -1, np.empty(0, np.int64)
        for batch in batches:
            numbers = batch.to_numpy(np.int64)
            out = np.empty(len(numbers), np.int64)
            for p in np.unique(numbers >> 33).tolist():
                if p != held:
                    at = int(np.searchsorted(parts, p))
                    own = dealt_counts(at, sent, sizes, seed)
                    held, targets = p, np.random.default_rng([seed, at]).permutation(np.repeat(np.arange(len(own)), own))
                here = numbers >> 33 == p
                out[here] = targets[numbers[here] & ((1 << 33) - 1)]
            yield pd.Series(out)

    places = docs.sparkSession.createDataFrame([(i, s, start) for i, (s, start, _) in enumerate(blocks)],
                                               f"{target} long, shard int, first_slot long")
    dealt = (rows.withColumn(target, deal(F.col(number))).withColumn(order, F.xxhash64(F.lit(seed), number))
             .withColumn("slot", F.row_number().over(Window.partitionBy(target).orderBy(order, number)) - 1))
    return dealt.join(places, target).select(*docs.columns, "shard", (F.col("first_slot") + F.col("slot")).alias("slot"))
