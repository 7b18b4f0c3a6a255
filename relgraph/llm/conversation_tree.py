"""The prefix tree of a conversation corpus: which conversations begin alike, and what sharing those beginnings saves.

Turns become numbers, conversations become rows of numbers, and equal conversations become one row.  The rows are dealt in order over
shards of bounded size.  A shard holds its rows in a ternary search tree, filled from the median outwards so that it stays
balanced, and sums its nodes up from the leaves in one pass.  Only nodes on a shard's first and last row can go on in other
shards.  Sums over both sides of a shard's border count what the two share twice; that is known from the two rows at the border, so merging
is one sum per node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.llm.text import words_of
from relgraph.session import stored

TURNS_PER_SHARD = 200_000
#: Ids of equal conversations that are written in one row.
IDS_PER_ROW = 500
NODE = ("key string, parent_key string, parent_conv_id long, conv_id long, depth long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")
BORDER = "shard long, first array<long>, last array<long>, last_words array<long>"


class Tree:
    """A ternary search tree over rows of turn numbers; node 0 is the empty beginning.

    Every node is one beginning of a conversation.  ``down`` leads to one of its continuations, whose
    ``left`` and ``right`` lead to the others.
    """

    def __init__(self):
        self.turn, self.words, self.parent, self.depth = [-1], [0], [-1], [0]
        self.left, self.right, self.down = [-1], [-1], [-1]

    def add(self, turns: list[int], words: list[int]) -> int:
        """The node of a row of turns, made if need be.  Parents are always made before their children."""
        at = 0
        for turn, n in zip(turns, words, strict=True):
            above, links, held = at, self.down, at
            found = links[held]
            while found >= 0 and self.turn[found] != turn:
                links, held = (self.left if turn < self.turn[found] else self.right), found
                found = links[held]
            if found < 0:
                found = links[held] = len(self.turn)
                for column, value in ((self.turn, turn), (self.words, n), (self.parent, above), (self.depth, self.depth[above] + 1),
                                      (self.left, -1), (self.right, -1), (self.down, -1)):
                    column.append(value)
            at = found
        return at


def median_order(n: int) -> Iterator[int]:
    """0 to n-1, the middle of every stretch before its halves."""
    stretches = [(0, n)]
    for low, high in stretches:
        if low < high:
            middle = (low + high) // 2
            yield middle
            stretches += [(low, middle), (middle + 1, high)]


def beginnings(turns: list[int]) -> list[str]:
    """A name for every beginning of a row of turns, from the empty one to the whole."""
    code, names = hashlib.blake2b(digest_size=16), []
    names.append(code.hexdigest())
    for turn in turns:
        code.update(int(turn).to_bytes(8, "little"))
        names.append(code.hexdigest())
    return names


def summed_nodes(rows: list[tuple[list[int], list[int], int, int, str]]) -> pd.DataFrame:
    """The nodes of one shard's distinct rows (turns, words, conversations, smallest id, digest of ids), in order.

    Nodes that other shards may share carry a key.
    """
    tree, ends = Tree(), {}
    for k in median_order(len(rows)):
        turns, words, n, low, digest = rows[k]
        ends[tree.add(turns, words)] = (n, low, digest)
    size = len(tree.turn)
    n_convs, lowest, children, leaves, saved = [0] * size, [None] * size, [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        n, low, _ = ends.get(node, (0, None, None))
        n_convs[node] += n
        lowest[node] = min((c for c in (low, lowest[node]) if c is not None), default=None)
        leaves[node] += not children[node]
        saved[node] += (n_convs[node] - 1) * tree.words[node]
        above = tree.parent[node]
        if above >= 0:
            n_convs[above] += n_convs[node]
            lowest[above] = lowest[node] if lowest[above] is None else min(lowest[above], lowest[node])
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    keys = [None] * size
    for turns, words, *_ in (rows[0], rows[-1]):
        node, names = tree.add(turns, words), beginnings(turns)
        while node >= 0:
            keys[node] = names[tree.depth[node]]
            node = tree.parent[node]
    up = tree.parent
    return pd.DataFrame({
        "key": keys, "parent_key": [keys[p] if p >= 0 else None for p in up],
        "parent_conv_id": pd.array([lowest[p] if p >= 0 else None for p in up], "Int64"), "conv_id": lowest,
        "depth": tree.depth, "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": [ends[k][2] if k in ends else None for k in range(size)]})


def _build_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of this task's shard, and one row with its first and last conversation."""
    rows, code = [], None
    for batch in batches:
        for turns, words, n, low, ids in batch[["turns", "words", "n", "low", "ids"]].itertuples(index=False, name=None):
            turns = turns.tolist()
            if rows and rows[-1][0] == turns:
                code.update(b",")
                n, low = n + rows[-1][2], rows[-1][3]
                rows.pop()
            else:
                code = hashlib.sha256()
            code.update(ids.encode())
            rows.append((turns, words.tolist(), n, low, code.copy()))
    if rows:
        nodes = summed_nodes([(*row[:4], row[4].hexdigest()) for row in rows])
        for at in range(0, len(nodes), 10_000):
            yield nodes.iloc[at:at + 10_000].assign(shard=None, first=None, last=None, last_words=None)
        border = {"shard": [TaskContext.get().partitionId()], "first": [rows[0][0]], "last": [rows[-1][0]], "last_words": [rows[-1][1]]}
        yield pd.DataFrame({c: [None] for c in nodes.columns} | border)


def _counted_twice(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What sums over both sides of a border count too often or not at all, for every node that the border cuts."""
    for batch in batches:
        for last, words, following in zip(batch["last"], batch["last_words"], batch["next"], strict=True):
            shared = 0
            while shared < min(len(last), len(following)) and last[shared] == following[shared]:
                shared += 1
            names, saved, out = beginnings(last[:shared]), 0, []
            for depth in range(shared, -1, -1):
                # Each side takes its first conversation for free, but one of them shares with the other side.
                saved += int(words[depth - 1]) if depth else 0
                # A conversation that others go on from is a leaf only in its own shard.
                out.append((names[depth], -(depth < shared), -(len(last) == shared), saved))
            yield pd.DataFrame(out, columns=["key", "n_children", "n_leaves", "saved_tokens"])


def turn_rows(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation its turns in order as numbers, and the words of each: conv_id, turns, words.

    ``turns`` has conv_id, turn, role and text.  Equal turns have equal numbers, given out once and written down.
    """
    content = F.struct("role", "text")
    named = turns.withColumn("code", F.sha2(F.to_json(content), 256))
    numbers = stored(named.groupBy("code").agg(F.max(F.size(words_of(F.col("text")))).alias("n"))
                     .select("code", F.monotonically_increasing_id().alias("number"), "n"), "turns")
    said = named.join(numbers, "code")
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    placed = said.select("conv_id", order.alias("place"), "number", F.col("n").cast("long").alias("n"))
    silent = conversations.select("conv_id", *[F.lit(None).cast(t).alias(c) for c, t in placed.dtypes[1:]])
    in_order = F.array_sort(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "number", "n")))).alias("said")
    return (placed.unionByName(silent).where("conv_id is not null").groupBy("conv_id").agg(in_order)
            .select("conv_id", F.col("said.number").alias("turns"), F.col("said.n").alias("words")))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0) to whole conversations.

    ``turns`` has one row per turn: conv_id, turn (its place, nulls first, ties by role and text), role and text, null
    being empty.  ``conversations`` may list further conv_ids, which can be without turns.  Rows without a conv_id are left out, repeated rows are
    repeated turns, an empty table gives an empty result, and other columns are ignored.

    Returns conv_id, the smallest that begins so; depth; parent_conv_id, the parent's conv_id; n_convs, how many begin so; n_children,
    distinct next turns; n_leaves, beginnings below or at this one that nothing follows; saved_tokens, words that
    are kept once instead of once per conversation, here and below; ends_sha256 of the comma-joined ids of conversations that end here.

    A conversation is one row of 16 bytes a turn.  Texts are read only to number turns.  Ids of equal conversations are joined in
    pieces; only hashing them, which has to go in order, takes one task.
    """
    content = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    turns = turns.select(F.col("conv_id").cast("long"), "turn", *content)
    ids = turns.select("conv_id") if conversations is None else conversations.select(F.col("conv_id").cast("long"))
    said = turn_rows(turns, ids.distinct())
    piece = F.floor(F.col("conv_id") / IDS_PER_ROW).alias("piece")
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    alike = stored(said.groupBy("turns", piece).agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("n"),
                                                    F.min("conv_id").alias("low"), joined.alias("ids")), "alike")
    total = alike.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    built = stored(alike.repartitionByRange(total // turns_per_shard + 1, "turns").sortWithinPartitions("turns", "piece")
                   .mapInPandas(_build_shards, f"{NODE}, {BORDER}"), "nodes")

    nodes = built.where("depth is not null")
    borders = (built.where("shard is not null").withColumn("next", F.lead("first").over(Window.orderBy("shard")))
               .where("next is not null").select("last", "last_words", "next"))
    twice = borders.mapInPandas(_counted_twice, "key string, n_children long, n_leaves long, saved_tokens long")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    cut = stored(nodes.where("key is not null").unionByName(twice, allowMissingColumns=True).groupBy("key")
                 .agg(*[F.max(c).alias(c) for c in ("parent_key", "depth", "ends_sha256")], F.min("conv_id").alias("conv_id"),
                      *[F.sum(c).alias(c) for c in sums]), "cut")
    whole = nodes.where("key is null").select(*cut.columns, "parent_conv_id")
    # Only children of nodes that are cut have to look up their parent.
    looked_up = (whole.drop("parent_conv_id").where("parent_key is not null").unionByName(cut)
                 .join(cut.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key", "left"))
    found = whole.where("parent_key is null").unionByName(looked_up)
    return found.select("conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
