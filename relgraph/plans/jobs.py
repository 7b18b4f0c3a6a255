"""Whole batch jobs: the edge and vertex build, the graph load, source checks and generation.

The build writes the four edge tables first and derives the vertex tables
from the written edge folders, so the vertices never recompute the call
aggregation and a lost executor only recomputes from the written files.
Every table is published whole (see ``relgraph.sources.folders``), which also
makes a restart after a stop safe: complete tables are kept, and missing or
unfinished ones are built again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.functions.phones import is_mobile
from relgraph.operators import calls as C
from relgraph.operators import contacts as K
from relgraph.operators import edges as E
from relgraph.operators import graph as G
from relgraph.sources import folders as FO
from relgraph.sources import synthetic as SY
from relgraph.sources.graph_export import export_graph, read_export_counts
from relgraph.sources.tables import CSV_EXPORT_NAMES, Sources

MODES = ("errorifexists", "overwrite", "resume")


def build_edges(sources: Sources) -> dict[str, DataFrame]:
    """The four edge tables of the sources, by query name."""
    return {
        "edge_custinfo": E.edge_custinfo(sources.register_info),
        "edge_order": E.edge_order(sources.loan_order),
        "edge_contact": K.edge_contact(sources.contact_info),
        "edge_call": C.edge_call(sources.call_detail),
    }


def build_vertices(edges: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three vertex tables derived from edge tables, by query name."""
    return {
        "vertex_userid": E.vertex_userid(edges["edge_custinfo"], edges["edge_order"]),
        "vertex_orderid": E.vertex_orderid(edges["edge_order"]),
        "vertex_phone": E.vertex_phone(edges["edge_custinfo"], edges["edge_contact"], edges["edge_call"]),
    }


def run_etl(spark: SparkSession, sources: Sources, output_root: str, mode: str = "errorifexists") -> DataFrame:
    """Builds and writes all seven tables under ``output_root``; returns (table, rows).

    ``mode``: ``errorifexists`` fails before writing anything if an output
    exists; ``overwrite`` replaces every table; ``resume`` keeps tables whose
    write completed and builds the others, which finishes a run that stopped
    part-way with the same result as one clean run.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    specs = FO.EDGE_FOLDERS + FO.VERTEX_FOLDERS
    root = output_root.rstrip("/")
    if mode == "errorifexists":
        FO.check_absent(spark, root, [s.folder for s in specs])
    pub = FO.Publisher(spark, root)

    def needed(spec: FO.FolderSpec) -> bool:
        return mode != "resume" or not FO.is_complete(spark, f"{root}/{spec.folder}")

    edges = build_edges(sources)
    pub.write_all([(edges[spec.name].select(*[c for c, _ in spec.columns]), spec.folder)
                   for spec in FO.EDGE_FOLDERS if needed(spec)])
    written = {spec.name: FO.read_edge_table(spark, root, spec.name) for spec in FO.EDGE_FOLDERS}
    vertices = build_vertices(written)
    pub.write_all([(vertices[spec.name], spec.folder) for spec in FO.VERTEX_FOLDERS if needed(spec)])
    return FO.read_back_counts(spark, root, specs, [spec.name for spec in specs])


def read_graph_inputs(spark: SparkSession, etl_root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Edge tables and graph nodes read back from the folders ``run_etl`` wrote."""
    edges = {spec.name: FO.read_edge_table(spark, etl_root, spec.name) for spec in FO.EDGE_FOLDERS}
    # Empty contact names are written as empty fields and read back as empty text.
    edges["edge_contact"] = edges["edge_contact"].withColumn(
        "contact_name", F.coalesce(F.col("contact_name"), F.lit("")))
    vertex = {spec.name: FO.read_folder(spark, f"{etl_root.rstrip('/')}/{spec.folder}", spec)
              for spec in FO.VERTEX_FOLDERS}
    nodes = G.graph_nodes(vertex["vertex_userid"], vertex["vertex_orderid"], vertex["vertex_phone"])
    return edges, nodes


def load_graph(spark: SparkSession, etl_root: str, graph_root: str, load_time: int | None = None) -> DataFrame:
    """Builds the property graph from the written tables and writes bulk-import files.

    One load time, read from the clock once unless given, stamps the whole
    run.  Returns (kind, name, rows) per node label and relationship type.
    """
    stamp = int(time.time()) if load_time is None else load_time
    edges, nodes = read_graph_inputs(spark, etl_root)
    relationships = G.graph_relationships(edges["edge_custinfo"], edges["edge_order"], edges["edge_contact"],
                                          edges["edge_call"], nodes, stamp)
    return export_graph(spark, nodes, relationships, graph_root)


def reload_graph(spark: SparkSession, etl_root: str, graph_root: str, load_time: int | None = None,
                 times: int = 2) -> DataFrame:
    """Runs the graph load ``times`` times into one destination; returns the counts found there."""
    for _ in range(times):
        load_graph(spark, etl_root, graph_root, load_time)
    return read_export_counts(spark, graph_root)


def quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Writes rejected rows with their reasons to a new Parquet folder and returns what it holds."""
    rejected.write.mode("errorifexists").parquet(path)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(path)


def merge_node_store(spark: SparkSession, store: str, nodes: DataFrame, load_time: int) -> DataFrame:
    """Replaces the Parquet node store at ``store`` by its merge with ``nodes``; returns the new store.

    The merge is written in full beside the store and then takes its place, so
    a stop before that leaves the old store as it was, and the next merge finishes an exchange that
    was stopped in between.  The old store is kept under ``_staging``.
    """
    root, _, folder = store.rstrip("/").rpartition("/")
    publisher = FO.Publisher(spark, root)
    merged = G.merge_graph_nodes(spark.read.parquet(store), nodes, load_time)
    return spark.read.schema(merged.schema).parquet(publisher.write_parquet(merged, folder))


def validate_sources(spark: SparkSession, sources: Sources, quarantine_root: str) -> DataFrame:
    """Counts accepted and rejected rows per source and writes rejected rows with a reason.

    A registration is accepted when it yields a registration edge, every order
    is accepted, an address-book row when it yields a contact edge and a call
    when its other number passes the call-edge filter.  Rejected rows go to
    Parquet folders under ``quarantine_root``.
    """
    root = quarantine_root.rstrip("/")
    reg_reason = (F.when(F.col("mobile").isNull(), "missing_mobile")
                  .when(~is_mobile("mobile"), "not_mobile"))
    rejected = {
        "register_info": sources.register_info.withColumn("reason", reg_reason).where(F.col("reason").isNotNull()),
        "loan_order": sources.loan_order.withColumn("reason", F.lit(None).cast("string")).where(F.lit(False)),
        "contact_info": K.quarantine_contacts(sources.contact_info),
        "call_detail": C.quarantine_calls(sources.call_detail),
    }
    totals = {
        "register_info": sources.register_info,
        "loan_order": sources.loan_order,
        "contact_info": sources.contact_info,
        "call_detail": sources.call_detail,
    }
    rows = []
    for name, bad in rejected.items():
        path = f"{root}/{name}"
        n_bad = quarantine(bad, path).count()
        n_in = totals[name].count()
        rows.append((name, n_in, n_in - n_bad, n_bad))
    return spark.createDataFrame(rows, "table string, rows_in bigint, rows_accepted bigint, rows_rejected bigint")


def write_source_tables(spark: SparkSession, output_root: str, users: int, orders: int, callers: int,
                        per_user: int = 100, per_caller: int = 1000, seed: int = 42,
                        now: int | None = None) -> DataFrame:
    """Generates the four synthetic sources and writes them as headed UTF-8 CSV folders, compressed with gzip.

    Generated rows are much alike and shrink to a small part; Spark reads them like plain text.  A rerun replaces the folders instead of appending.  Returns (table, rows).
    """
    stamp = int(time.time()) if now is None else now
    tables = {
        CSV_EXPORT_NAMES["register_info"]: SY.gen_register_info(spark, users, stamp),
        CSV_EXPORT_NAMES["loan_order"]: SY.gen_loan_order(spark, orders, seed, stamp),
        CSV_EXPORT_NAMES["contact_info"]: SY.gen_contact_info(spark, users, per_user, stamp),
        CSV_EXPORT_NAMES["call_detail"]: SY.gen_call_detail(spark, callers, per_caller, seed),
    }
    finals = FO.Publisher(spark, output_root).write_all([(df, name) for name, df in tables.items()], header=True,
                                                      compression="gzip")
    rows = [(name, spark.read.option("header", True).csv(final).count()) for name, final in zip(tables, finals)]
    return spark.createDataFrame(rows, "table string, rows bigint")
