"""Writers, readers and whole jobs: round trips, save modes, restarts and reloads."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from relgraph.operators import contacts as K
from relgraph.plans import catalog
from relgraph.plans import jobs as J
from relgraph.session import scratch_path
from relgraph.sources import folders as FO
from relgraph.sources.tables import read_sources, table_path
from tests.compare import bag


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="relgraph-test-")


def test_run_etl_round_trip_and_modes(spark, sf0001):
    out = fresh_dir()
    src = read_sources(spark, sf0001)
    counts = {r.table: r.rows for r in J.run_etl(spark, src, out).collect()}
    for name in ("edge_custinfo", "edge_order", "edge_contact", "edge_call",
                 "vertex_userid", "vertex_orderid", "vertex_phone"):
        expected = getattr(catalog, name)(spark, sf0001)
        spec = FO.FOLDERS[name]
        back = FO.read_folder(spark, f"{out}/{spec.folder}", spec)
        assert counts[name] == expected.count()
        assert bag(back.collect()) == bag(expected.collect()), name
    with pytest.raises(FO.OutputExistsError):
        J.run_etl(spark, src, out)
    again = {r.table: r.rows for r in J.run_etl(spark, src, out, mode="overwrite").collect()}
    assert again == counts


def test_restart_finishes_a_stopped_run(spark, sf0001):
    src = read_sources(spark, sf0001)
    clean = fresh_dir()
    want = {r.table: r.rows for r in J.run_etl(spark, src, clean).collect()}
    stopped = fresh_dir()
    edges = J.build_edges(src)
    pub = FO.Publisher(spark, stopped)
    pub.write(edges["edge_custinfo"], FO.FOLDERS["edge_custinfo"].folder)
    # A table whose write never committed: part files without a _SUCCESS marker.
    (edges["edge_call"].limit(10).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .csv(f"{stopped}/{FO.FOLDERS['edge_call'].folder}"))
    assert not FO.is_complete(spark, f"{stopped}/{FO.FOLDERS['edge_call'].folder}")
    got = {r.table: r.rows for r in J.run_etl(spark, src, stopped, mode="resume").collect()}
    assert got == want
    for name, spec in FO.FOLDERS.items():
        a = FO.read_folder(spark, f"{clean}/{spec.folder}", spec).collect()
        b = FO.read_folder(spark, f"{stopped}/{spec.folder}", spec).collect()
        assert bag(a) == bag(b), name


def test_empty_names_survive_the_round_trip(spark):
    out = fresh_dir()
    df = spark.createDataFrame([("13800000001", "13800000002", 1, "1", "2", "", 0),
                                ("13800000001", "13800000003", 1, None, "2", "王总", 3)],
                               FO.FOLDERS["edge_contact"].ddl)
    FO.write_tables(spark, {"edge_contact": df}, out)
    back = FO.read_edge_table(spark, out, "edge_contact").collect()
    assert bag(back) == bag(df.collect())


def test_load_graph_and_reload(spark, sf0001):
    etl, graph = fresh_dir(), fresh_dir()
    J.run_etl(spark, read_sources(spark, sf0001), etl)
    first = {(r.kind, r.name): r.rows for r in J.load_graph(spark, etl, graph, 7).collect()}
    again = {(r.kind, r.name): r.rows for r in J.reload_graph(spark, etl, graph, 7).collect()}
    assert first == again
    nodes = catalog.graph_nodes(spark, sf0001)
    rels = catalog.graph_relationships(spark, sf0001)
    assert sum(v for (k, _), v in first.items() if k == "node") == nodes.count()
    assert sum(v for (k, _), v in first.items() if k == "relationship") == rels.count()
    starts = spark.read.option("header", True).csv(f"{graph}/relationships/*").select(":START_ID", ":END_ID")
    ids = spark.read.option("header", True).csv(f"{graph}/nodes/*").select(F.col("id:ID").alias("id"))
    assert starts.join(ids, starts[":START_ID"] == ids["id"], "left_anti").count() == 0
    assert starts.join(ids, starts[":END_ID"] == ids["id"], "left_anti").count() == 0


def test_read_edge_tables_reports_no_bad_rows(spark, sf0001):
    rows = catalog.read_edge_tables(spark, sf0001).collect()
    assert len(rows) == 4 and all(r.bad_rows == 0 for r in rows)


def test_validate_sources_counts_add_up(spark, sf0001):
    rows = catalog.validate_sources(spark, sf0001).collect()
    by = {r.table: r for r in rows}
    assert all(r.rows_accepted + r.rows_rejected == r.rows_in for r in rows)
    assert by["register_info"].rows_accepted == catalog.edge_custinfo(spark, sf0001).count()


def test_generators_closed_form(spark):
    out = fresh_dir()
    counts = {r.table: r.rows for r in J.write_source_tables(spark, out, 100, 1000, 10, 100, 50, 1, 0).collect()}
    assert counts == {"registerInfo": 100, "loanOrder": 1000, "contactInfo": 10000, "callDetail": 500}
    # Alike rows take little room: less than a fifth of their characters.
    calls = next(Path(out).glob("*call*"))
    text = sum(len(line[0]) + 1 for line in spark.read.text(str(calls)).collect())
    assert sum(f.stat().st_size for f in calls.glob("part-*")) < text / 5
    again = {r.table: r.rows for r in J.write_source_tables(spark, out, 100, 1000, 10, 100, 50, 1, 0).collect()}
    assert again == counts
    src = read_sources(spark, out, fmt="csv")
    edges = J.build_edges(src)
    assert edges["edge_custinfo"].count() == 100
    assert edges["edge_contact"].select("contact_phone").distinct().count() == 199
    assert edges["edge_contact"].where("relation != 0").count() == 0
    orders = {r.userid: r["count"] for r in edges["edge_order"].groupBy("userid").count().collect()}
    assert orders[1] == 9 and orders[101] == 1 and all(orders[u] == 10 for u in range(2, 101))
    amounts = [float(r.amount) for r in src.loan_order.collect()]
    assert all(0 <= a < 10000 for a in amounts)


def test_node_store_is_replaced_as_a_whole(spark, sf0001):
    store = f"{scratch_path(spark, 'store-test')}/nodes"
    spark.read.parquet(table_path(sf0001, "node_store")).write.parquet(store)
    nodes = catalog.graph_nodes(spark, sf0001)
    merged = {tuple(r) for r in J.merge_node_store(spark, store, nodes, 5).collect()}
    assert merged == {tuple(r) for r in spark.read.parquet(store).collect()}
    assert merged == {tuple(r) for r in J.merge_node_store(spark, store, nodes, 9).collect()}


def test_quarantined_rows_are_written_with_their_reasons(spark, odd):
    path = scratch_path(spark, "quarantine-test")
    rejected = K.quarantine_contacts(catalog.contact_info(spark, odd))
    assert J.quarantine(rejected, path).count() == rejected.count() > 0
    assert spark.read.parquet(path).where("reason is null").isEmpty()
