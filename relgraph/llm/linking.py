"""Grouping items that are alike: pairs are found by shared keys, checked, and joined into groups.

Comparing all items that share a key would take the square of a large group of
copies.  Where that is much more than the items themselves, each is compared with a few pivots of its key first;
what those links join needs no further comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.session import stored

#: Pivots of a key, and rounds of comparing with pivots before all pairs left are compared.
PIVOTS, PIVOT_ROUNDS = 8, 1
#: Up to so many pairs for each entry all are compared at once.
PAIRS_PER_ENTRY = 10

#: Whether pairs may be alike, from the columns of either side's entries.
Fits = Callable[[dict[str, np.ndarray], dict[str, np.ndarray]], np.ndarray]
#: Writes an intermediate table of this name and reads it back.
Keep = Callable[[DataFrame, str], DataFrame]


def components(links: DataFrame, keep: Keep = stored) -> DataFrame:
    """Groups (row, grp) of the rows that ``links`` (a, b) join; rows without a link are left out.

    Each round renames every row to the smallest row next to it and keeps the links between different
    names, until there are none.
    """
    edges, names = links.select("a", "b").where("a != b"), []
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        names.append(keep(both.groupBy(F.col("a").alias("row")).agg(F.min("b").alias("low"))
                            .select("row", F.least("row", "low").alias("grp")), "names"))
        low = names[-1]
        edges = keep(edges.join(low.toDF("a", "x"), "a").join(low.toDF("b", "y"), "b")
                       .where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
                       "edges")
        if edges.isEmpty():
            break
    found = names[0]
    for later in names[1:]:
        found = (found.join(later.toDF("grp", "next"), "grp", "left")
                 .select("row", F.coalesce("next", "grp").alias("grp")))
    return found


def candidates(entries: DataFrame, every: bool, fits: Fits, round_no: int) -> DataFrame:
    """Pairs (a, b) of different groups that share a key: all of them, or those with a pivot a.

    Where all are asked for, two rows that also have the same ``before`` (the key a row has before this one) are
    left out, as they meet there.
    """
    columns = [c for c in entries.columns if c not in ("key", "row", "grp")]
    chained = every and "before" in columns

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            old = 0 if held is None else len(held)
            key = rows["key"].to_numpy()
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            start = np.repeat(first, np.diff([*first, len(key)]))
            grp, item = rows["grp"].to_numpy(), rows["row"].to_numpy()
            values = {c: rows[c].to_numpy() for c in columns}
            here, found = np.arange(len(rows)), []
            for step in range(len(rows)):
                # Every row meets the rows before it, or the first ones of its key.
                mate = here - step - 1 if every else start[here] + step
                there = mate >= start[here] if every else mate < here
                here, mate = here[there], mate[there]
                if not len(here) or (not every and step == PIVOTS):
                    break
                open_ = (grp[here] != grp[mate]) & (here >= old)
                if chained:
                    open_ &= values["before"][here] != values["before"][mate]
                one, other = here[open_], mate[open_]
                meet = fits({c: v[one] for c, v in values.items()}, {c: v[other] for c, v in values.items()})
                found.append(np.stack([item[other[meet]], item[one[meet]]], 1))
            pairs = np.concatenate(found or [np.empty((0, 2), np.int64)])
            yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]}).drop_duplicates()
            # The last key may go on in the next batch.
            held = rows.iloc[first[-1]:] if every else rows.iloc[first[-1]:first[-1] + PIVOTS]

    return (entries.repartition("key").sortWithinPartitions("key", F.xxhash64("row", F.lit(round_no)))
            .mapInPandas(pair, "a long, b long").distinct())


def open_pairs(grouped: DataFrame) -> tuple[int, int]:
    """How many pairs of entries share a key but no group, and how many entries such keys have."""
    sizes = grouped.groupBy("key", "grp").agg(F.count(F.lit(1)).cast("double").alias("n"))
    keys = sizes.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"))
    total = keys.where("n * n > squares").agg(F.sum((F.col("n") * F.col("n") - F.col("squares")) / 2), F.sum("n"))
    pairs, held = total.first()
    return int(pairs or 0), int(held or 0)


def link(entries: DataFrame, fits: Fits, verify: Callable[[DataFrame], DataFrame], traits: DataFrame | None = None,
         keep: Keep = stored) -> DataFrame:
    """Groups (row, grp) of all rows in ``entries`` (key, row and what ``fits`` reads).

    Entries may have ``before``, the key that their row has before this one, or a value of its own where there is none;
    ``fits`` must then let a pair pass at the earlier key if it does at the later one.
    ``traits`` may hold what ``fits`` reads of a row whatever the key; it joins the entries only where they are compared.
    ``verify`` gets pairs (a, b) and returns those that are alike.  Ends when every pair that shares a key has been
    verified or is in one group, so groups are those of all links.
    """
    alone = entries.select("row").distinct()
    groups, links, tried = alone.withColumn("grp", F.col("row")), None, None

    def add(pairs: DataFrame) -> None:
        """Verifies pairs and renews the groups."""
        nonlocal groups, links
        found = keep(verify(pairs), "links")
        links = found if links is None else links.unionByName(found)
        groups = keep(alone.join(components(links, keep), "row", "left")
                      .select("row", F.coalesce("grp", "row").alias("grp")), "groups")

    for round_no in range(PIVOT_ROUNDS + 1):
        grouped = keep(entries.join(groups, "row"), "grouped")
        pairs_left, held = open_pairs(grouped)
        if not pairs_left:
            break
        every = round_no == PIVOT_ROUNDS or pairs_left <= PAIRS_PER_ENTRY * held
        pairs = candidates(grouped if traits is None else grouped.join(traits, "row"), every, fits, round_no)
        if tried is not None:
            pairs = pairs.join(tried, (F.least("a", "b") == tried["low"]) & (F.greatest("a", "b") == tried["high"]),
                               "left_anti")
        pairs = keep(pairs, "pairs")
        # One pair of every row first: most others then lie within a group and need no look.
        add(keep(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "first-pairs"))
        apart = keep(pairs.join(groups.toDF("a", "one"), "a").join(groups.toDF("b", "other"), "b")
                     .where("one != other").select("a", "b"), "other-pairs")
        if not apart.isEmpty():
            add(apart)
        done = pairs.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        tried = done if tried is None else tried.unionByName(done)
        if every:
            break
    return groups
