"""The property graph: labelled nodes, resolved relationships and the node store.

Nodes are keyed by ``LABEL:number`` because user ids and order ids share digits.
A relationship is kept only when both endpoint ids are nodes, which is an
equi-join per endpoint.  The joins are left-semi joins on the node id, so no
node columns are carried and a duplicated node could never multiply edges.
Spark chooses the join strategy from measured sizes (adaptive execution turns a
join into a broadcast only when the node side is small at run time, and splits
skewed partitions of hub phones), so nothing here forces a broadcast of a
table that grows with the data.

When the nodes are the vertex tables of the very edges being linked, every
non-null endpoint is a node by construction (each vertex table is the set of
endpoints of those edges).  Passing ``nodes=None`` states that, and the
endpoint check becomes a null check: the two joins, each a shuffle of the
largest table of the graph, are skipped with the same result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.functions.numbers import read_integer

USERID, ORDERID, PHONE = "USERID", "ORDERID", "PHONE"
CUSTINFO_TYPE = "USERID_PHONE_CUSTINFO"
ORDER_TYPE = "USERID_ORDERID"
CONTACT_TYPE = "PHONE_PHONE_CONTACT"
CALL_TYPE = "PHONE_PHONE_CALL"
RELATIONSHIP_COLUMNS = [
    ("src", "string"), ("dst", "string"), ("type", "string"), ("create_time", "bigint"),
    ("contact_name", "string"), ("relation", "int"), ("total_cnt", "bigint"), ("month_cnt", "bigint"),
    ("month_call_cnt", "double"), ("month_call_hours", "double"),
]
# Properties each relationship type carries besides its endpoints and type.
TYPE_PROPERTIES = {
    CUSTINFO_TYPE: ["create_time"],
    ORDER_TYPE: ["create_time"],
    CONTACT_TYPE: ["create_time", "contact_name", "relation"],
    CALL_TYPE: ["create_time", "total_cnt", "month_cnt", "month_call_cnt", "month_call_hours"],
}


def node_id(label: str, number) -> F.Column:
    """Node id text ``LABEL:number``; NULL when the key is NULL."""
    return F.concat(F.lit(label + ":"), number.cast("string"))


def label_nodes(keys: DataFrame, label: str) -> DataFrame:
    """Nodes of one label from a one-column key table; NULL keys are dropped."""
    key = F.col(keys.columns[0]).cast("string")
    return (keys.where(key.isNotNull())
            .select(node_id(label, key).alias("id"), F.lit(label).alias("label"), key.alias("number")))


def graph_nodes(userid: DataFrame, orderid: DataFrame, phone: DataFrame) -> DataFrame:
    """One node per non-NULL key of the three vertex tables: id, label, number.

    The vertex tables are already distinct and the labels never overlap, so the
    union needs no further shuffle.
    """
    return (label_nodes(userid, USERID)
            .unionByName(label_nodes(orderid, ORDERID))
            .unionByName(label_nodes(phone, PHONE)))


def edge_graph_nodes(custinfo: DataFrame, order: DataFrame, contact: DataFrame, call: DataFrame) -> DataFrame:
    """``graph_nodes`` of the vertex tables of these edges, built straight from the edges.

    Every endpoint is tagged with its label in one pass over each edge table
    (an ``inline`` of one struct per endpoint) and a single distinct on
    (label, number) replaces the three vertex distincts.
    """
    def tagged(df: DataFrame, ends: list[tuple[str, str]]) -> DataFrame:
        structs = [F.struct(F.lit(label).alias("label"), F.col(c).cast("string").alias("number"))
                   for label, c in ends]
        return df.select(F.inline(F.array(*structs)))

    keys = (tagged(custinfo, [(USERID, "userid"), (PHONE, "phone")])
            .unionByName(tagged(order, [(USERID, "userid"), (ORDERID, "orderid")]))
            .unionByName(tagged(contact, [(PHONE, "phone"), (PHONE, "contact_phone")]))
            .unionByName(tagged(call, [(PHONE, "phone"), (PHONE, "other_mobile")])))
    return (keys.where(F.col("number").isNotNull()).distinct()
            .select(F.concat(F.col("label"), F.lit(":"), F.col("number")).alias("id"), "label", "number"))


def keep_linked(rows: DataFrame, nodes: DataFrame | None) -> DataFrame:
    """Rows whose ``src`` and ``dst`` ids are both node ids (two left-semi joins).

    ``nodes=None`` means the nodes are the vertex tables of the edges behind
    ``rows``; then exactly the rows with both ids non-null are kept.
    """
    if nodes is None:
        return rows.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    ids = nodes.select(F.col("id"))
    return (rows.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .select(*rows.columns))


def custinfo_rows(custinfo: DataFrame, load_time: int) -> DataFrame:
    """Unresolved USERID -> PHONE relationship rows."""
    return custinfo.select(node_id(USERID, F.col("userid")).alias("src"), node_id(PHONE, F.col("phone")).alias("dst"),
                           F.lit(CUSTINFO_TYPE).alias("type"), F.lit(load_time).cast("bigint").alias("create_time"))


def order_rows(order: DataFrame, load_time: int) -> DataFrame:
    """Unresolved USERID -> ORDERID relationship rows."""
    return order.select(node_id(USERID, F.col("userid")).alias("src"), node_id(ORDERID, F.col("orderid")).alias("dst"),
                        F.lit(ORDER_TYPE).alias("type"), F.lit(load_time).cast("bigint").alias("create_time"))


def contact_rows(contact: DataFrame) -> DataFrame:
    """Unresolved owner PHONE -> contact PHONE rows with name, relation and entry time."""
    return contact.select(node_id(PHONE, F.col("phone")).alias("src"),
                          node_id(PHONE, F.col("contact_phone")).alias("dst"), F.lit(CONTACT_TYPE).alias("type"),
                          read_integer("createtime", "bigint").alias("create_time"), "contact_name", "relation")


def call_rows(call: DataFrame, load_time: int) -> DataFrame:
    """Unresolved own PHONE -> other PHONE rows with the four call metrics."""
    return call.select(node_id(PHONE, F.col("phone")).alias("src"), node_id(PHONE, F.col("other_mobile")).alias("dst"),
                       F.lit(CALL_TYPE).alias("type"), F.lit(load_time).cast("bigint").alias("create_time"),
                       "total_cnt", "month_cnt", "month_call_cnt", "month_call_hours")


def link_custinfo(custinfo: DataFrame, nodes: DataFrame | None, load_time: int) -> DataFrame:
    """USERID -> PHONE registration relationships stamped with ``load_time``."""
    return keep_linked(custinfo_rows(custinfo, load_time), nodes)


def link_order(order: DataFrame, nodes: DataFrame | None, load_time: int) -> DataFrame:
    """USERID -> ORDERID order relationships stamped with ``load_time``."""
    return keep_linked(order_rows(order, load_time), nodes)


def link_contact(contact: DataFrame, nodes: DataFrame | None) -> DataFrame:
    """Owner PHONE -> contact PHONE relationships with name, relation and entry time."""
    return keep_linked(contact_rows(contact), nodes)


def link_call(call: DataFrame, nodes: DataFrame | None, load_time: int) -> DataFrame:
    """Own PHONE -> other PHONE relationships with the four call metrics.

    user_id is dropped without re-aggregating, so users sharing a phone give
    parallel relationships.
    """
    return keep_linked(call_rows(call, load_time), nodes)


def _widen(df: DataFrame) -> DataFrame:
    cols = set(df.columns)
    return df.select(*[F.col(c).cast(t).alias(c) if c in cols else F.lit(None).cast(t).alias(c)
                       for c, t in RELATIONSHIP_COLUMNS])


def graph_relationships(custinfo: DataFrame, order: DataFrame, contact: DataFrame, call: DataFrame,
                        nodes: DataFrame | None, load_time: int) -> DataFrame:
    """All four relationship types once each, as one table with every property column.

    The four kinds are unioned before the endpoint checks, so the node table
    is shuffled for two semi-joins in total rather than two per type.
    """
    parts = [custinfo_rows(custinfo, load_time), order_rows(order, load_time), contact_rows(contact),
             call_rows(call, load_time)]
    rows = _widen(parts[0])
    for part in parts[1:]:
        rows = rows.unionByName(_widen(part))
    return keep_linked(rows, nodes)


def _pseudonym(node: F.Column, key: bytes) -> F.Column:
    """The node's label, a colon and the keyed hash (HMAC-SHA-256, in hexadecimal) of its whole id."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = [F.lit(bytearray(byte ^ mask for byte in block)) for mask in (0x36, 0x5C)]
    hashed = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, node.cast("binary")), 256))), 256)
    return F.concat_ws(":", F.substring_index(node, ":", 1), hashed)


def pseudonymous_graph(relationships: DataFrame, key: bytes) -> DataFrame:
    """The same graph with renamed nodes, without names and times, to give to people who may not know whom it shows.

    A node has one pseudonym under one key, in every run.  Numbers are few enough to try them all, so a plain hash would
    hide nothing: whoever has the key can find the numbers.  Spark writes the key's bytes in query plans, so plans and event logs of this job
    must stay as secret as the key.
    """
    if len(key) < 16:
        raise ValueError("the key needs at least 16 bytes, else it can be found by trying")
    return relationships.select(_pseudonym(F.col("src"), key).alias("src"), _pseudonym(F.col("dst"), key).alias("dst"), "type", "relation",
                                "total_cnt", "month_cnt", "month_call_cnt", "month_call_hours")


def relationship_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The relationships that two graphs hold in different number, nulls being equal.

    Returns action (``create`` if the new graph has more of them, ``delete`` if fewer), copies (how many) and the
    relationship's columns.  create_time is the load time but for contacts, so it is compared only there and null
    elsewhere.  Sums of call hours depend on the order of adding: hours count as equal within a relative 1e-9.
    Equal relationships are counted before they are put in order by hours, so copies never meet in one task.
    """
    columns = [c for c, _ in RELATIONSHIP_COLUMNS]
    same = [c for c in columns if c != "month_call_hours"]
    time = F.when(F.col("type") == CONTACT_TYPE, F.col("create_time"))
    rows = old.withColumn("n", F.lit(-1)).unionByName(new.withColumn("n", F.lit(1))).withColumn("create_time", time)
    hours = F.col("month_call_hours")
    in_order = Window.partitionBy(*same).orderBy(hours.asc_nulls_first())
    before = F.lag(hours).over(in_order)
    apart = F.coalesce(hours - before > F.greatest(F.abs(hours), F.abs(before)) * 1e-9, hours.isNotNull())
    counted = (rows.groupBy(*columns).agg(F.sum("n").alias("n"))
               .withColumn("apart", apart.cast("int")).withColumn("step", F.sum("apart").over(in_order))
               .groupBy(*same, "step").agg(F.sum("n").alias("n"), F.max(hours).alias("month_call_hours")))
    return counted.where("n != 0").select(F.when(F.col("n") > 0, "create").otherwise("delete").alias("action"),
                                          F.abs("n").alias("copies"), *columns)


def match_nodes(nodes: DataFrame, label: str, equals: dict[str, str],
                columns: tuple[str, ...] = ("id", "label", "number")) -> DataFrame:
    """Nodes of ``label`` whose properties equal ``equals`` exactly; returns ``columns``."""
    cond = F.col("label") == F.lit(label)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return nodes.where(cond).select(*columns)


def merge_graph_nodes(store: DataFrame, nodes: DataFrame, load_time: int) -> DataFrame:
    """Upserts the current nodes into the stored node table.

    One row per (label, number) of either side: the earliest stored
    create_time, or ``load_time`` for a node the store lacks.  Store nodes the
    current graph no longer has stay.  The merge is one aggregation, so
    duplicates in the store collapse and running it again on its own output
    changes nothing.
    """
    stored = store.select("label", "number", F.col("create_time").cast("bigint"))
    current = nodes.select("label", "number", F.lit(None).cast("bigint").alias("create_time"))
    merged = (stored.unionByName(current).groupBy("label", "number")
              .agg(F.min("create_time").alias("create_time")))
    return merged.select(F.concat_ws(":", "label", "number").alias("id"), "label", "number",
                         F.coalesce("create_time", F.lit(load_time).cast("bigint")).alias("create_time"))


def new_graph_nodes(nodes: DataFrame, store: DataFrame) -> DataFrame:
    """Current nodes whose id the store does not hold."""
    return nodes.join(store.select("id"), "id", "left_anti").select("id", "label", "number")


def stale_store_nodes(store: DataFrame, nodes: DataFrame) -> DataFrame:
    """Stored node ids the current graph lacks, with their copy count and first creation."""
    missing = store.join(nodes.select("id"), "id", "left_anti")
    return (missing.groupBy("id")
            .agg(F.min("label").alias("label"), F.min("number").alias("number"),
                 F.count(F.lit(1)).alias("copies"), F.min("create_time").alias("first_created")))
