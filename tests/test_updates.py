"""Updates of stored tables: any split of the sources ends in the same tables, and a stop never loses one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relgraph.operators import graph as G
from relgraph.plans import jobs as J
from relgraph.session import scratch_path
from relgraph.sources import folders as FO
from relgraph.sources.tables import SOURCES, Sources, read_sources
from tests.compare import bag


def split(sources: Sources, parts: int, seed: int) -> list[Sources]:
    """Deals the rows of every source over ``parts`` deliveries; every call is also in the next one."""
    def part(name: str, i: int):
        df = getattr(sources, name)
        dealt = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(parts))
        return df.where((dealt == i) | (dealt == i - 1) if name == "call_detail" else dealt == i)

    return [Sources(**{spec.name: part(spec.name, i) for spec in SOURCES}) for i in range(parts)]


def tables_of(spark, root: str) -> dict:
    return {name: bag(FO.read_folder(spark, f"{root}/{spec.folder}", spec).collect()) for name, spec in FO.FOLDERS.items()}


@pytest.mark.parametrize("renames", range(5))
def test_a_node_store_survives_a_stop_at_every_step(spark, monkeypatch, renames):
    store = f"{scratch_path(spark, 'store')}/nodes"
    rows = "id string, label string, number string, create_time bigint"
    spark.createDataFrame([("USERID:1", "USERID", "1", 5)], rows).write.parquet(store)
    nodes = spark.createDataFrame([("USERID:2", "USERID", "2")], "id string, label string, number string")
    real, left = FO._rename, [renames]

    def stopping(session, source, target):
        if left[0] == 0:
            raise InterruptedError("stopped for the test")
        left[0] -= 1
        real(session, source, target)

    monkeypatch.setattr(FO, "_rename", stopping)
    try:
        J.merge_node_store(spark, store, nodes, 9)
    except InterruptedError:
        pass
    monkeypatch.setattr(FO, "_rename", real)
    merged = J.merge_node_store(spark, store, nodes, 9).select("number", "create_time").collect()
    assert sorted(map(tuple, merged)) == [("1", 5), ("2", 9)]


def graph_of(sources: Sources):
    edges = J.build_edges(sources)
    rows = G.graph_relationships(*[edges[n] for n in ("edge_custinfo", "edge_order", "edge_contact", "edge_call")], None, 5)
    timed = F.when(F.col("type") == G.CONTACT_TYPE, F.col("create_time"))
    return bag(rows.withColumn("create_time", timed).collect())


def test_equal_hours_and_copies_do_not_count_as_changes(spark):
    def graph(*hours):
        return spark.createDataFrame([("PHONE:1", "PHONE:2", G.CALL_TYPE, t, None, None, 3, 1, 3.0, h)
                                      for t, h in enumerate(hours)], ", ".join(f"{c} {k}" for c, k in G.RELATIONSHIP_COLUMNS))

    old = graph(0.1 + 0.2, 1.0, 1.0, None, None)
    new = graph(0.3, 1.0, None, None, 1.5)
    got = {(r.action, r.copies, r.month_call_hours) for r in G.relationship_changes(old, new).collect()}
    assert got == {("delete", 1, 1.0), ("create", 1, 1.5)}
