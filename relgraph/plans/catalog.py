"""Ready-made queries over a folder of source tables.

Each function takes a SparkSession and a folder ``root`` holding the source
tables as ``<name>.parquet`` (register_info, loan_order, contact_info,
call_detail and node_store) and returns one result DataFrame.  They are thin
compositions of the operators; the operators themselves take DataFrames and
can be used on any storage.
"""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.operators import call_patterns as CP
from relgraph.operators import calls as C
from relgraph.operators import contacts as K
from relgraph.operators import coordination as CO
from relgraph.operators import drift as D
from relgraph.operators import edges as E
from relgraph.operators import graph as G
from relgraph.operators import graph_algorithms as A
from relgraph.operators import insights as I
from relgraph.operators import people as P
from relgraph.operators import point_in_time as PT
from relgraph.operators import relation_model as R
from relgraph.operators import sketches as S
from relgraph.operators import triangles as TR
from relgraph.plans import jobs as J
from relgraph.plans import views as V
from relgraph.session import scratch_path, stored
from relgraph.sources import folders as FO
from relgraph.sources import graph_export as X
from relgraph.sources import synthetic as SY
from relgraph.sources import tables as T

# The load time stamped on relationships and new store nodes by the catalog
# queries: 2025-01-01 00:00:00 UTC, after every source record, fixed so that
# the catalog's results repeat exactly.  Jobs in ``relgraph.plans.jobs`` read
# the clock once per run instead.
CATALOG_LOAD_TIME = 1735689600
# The catalog's graph nodes are the vertex tables of its own edges, so the
# relationship builders need only drop null endpoints (see
# ``relgraph.operators.graph``) instead of joining the node table twice.
OWN_NODES = None
# The node looked up by ``match_nodes``.
MATCH_LABEL = "PHONE"
MATCH_NUMBER = "17100001111"
# The moment from which the catalog forecasts repeat borrowing: 2024-10-01 in China.
FORECAST_CUTOFF = 1727712000
# The year whose orders later months are compared with.
BASE_YEAR = 2023


def register_info(spark: SparkSession, root: str) -> DataFrame:
    return T.scan_register_info(spark, T.table_path(root, "register_info"))


def loan_order(spark: SparkSession, root: str) -> DataFrame:
    return T.scan_loan_order(spark, T.table_path(root, "loan_order"))


def contact_info(spark: SparkSession, root: str) -> DataFrame:
    return T.scan_contact_info(spark, T.table_path(root, "contact_info"))


def call_detail(spark: SparkSession, root: str) -> DataFrame:
    return T.scan_call_detail(spark, T.table_path(root, "call_detail"))


def node_store(spark: SparkSession, root: str) -> DataFrame:
    return T.scan_node_store(spark, T.table_path(root, "node_store"))


# Scans ----------------------------------------------------------------------

scan_register_info = register_info
scan_loan_order = loan_order
scan_contact_info = contact_info
scan_call_detail = call_detail


# Filters and column transforms ------------------------------------------------

def filter_valid_mobile(spark: SparkSession, root: str) -> DataFrame:
    return C.filter_valid_mobile(register_info(spark, root), "mobile")


def filter_service_prefix(spark: SparkSession, root: str) -> DataFrame:
    return C.filter_service_prefix(call_detail(spark, root), "other_mobile")


def filter_phone_list(spark: SparkSession, root: str) -> DataFrame:
    return K.filter_phone_list(contact_info(spark, root))


def filter_contact_phone(spark: SparkSession, root: str) -> DataFrame:
    return K.filter_contact_phone(contact_info(spark, root))


def filter_required_keys(spark: SparkSession, root: str) -> DataFrame:
    return K.filter_required_keys(contact_info(spark, root))


def filter_self_contacts(spark: SparkSession, root: str) -> DataFrame:
    return K.filter_self_contacts(contact_info(spark, root))


def normalize_owner_phones(spark: SparkSession, root: str) -> DataFrame:
    return K.normalize_owner_phones(contact_info(spark, root))


def normalize_contact_phone(spark: SparkSession, root: str) -> DataFrame:
    return K.normalize_contact_phone(contact_info(spark, root))


def cast_user_id(spark: SparkSession, root: str) -> DataFrame:
    return K.cast_user_id(contact_info(spark, root))


def clean_contact_name(spark: SparkSession, root: str) -> DataFrame:
    return K.clean_contact_name(contact_info(spark, root))


def default_contact_name(spark: SparkSession, root: str) -> DataFrame:
    return K.default_contact_name(contact_info(spark, root))


def classify_relation(spark: SparkSession, root: str) -> DataFrame:
    return K.classify_relation(contact_info(spark, root))


def explode_owner_phones(spark: SparkSession, root: str) -> DataFrame:
    return K.explode_owner_phones(contact_info(spark, root))


def call_yearmonth(spark: SparkSession, root: str) -> DataFrame:
    return C.call_yearmonth(call_detail(spark, root))


def dedup_calls(spark: SparkSession, root: str) -> DataFrame:
    return C.dedup_calls(call_detail(spark, root))


def calls_by_month(spark: SparkSession, root: str) -> DataFrame:
    return C.calls_by_month(call_detail(spark, root))


def call_pair_stats(spark: SparkSession, root: str) -> DataFrame:
    return C.call_pair_stats(C.calls_by_month(call_detail(spark, root)))


def quarantine_contacts(spark: SparkSession, root: str) -> DataFrame:
    return J.quarantine(K.quarantine_contacts(contact_info(spark, root)), scratch_path(spark, "quarantine-contacts"))


def quarantine_calls(spark: SparkSession, root: str) -> DataFrame:
    return J.quarantine(C.quarantine_calls(call_detail(spark, root)), scratch_path(spark, "quarantine-calls"))


def monthly_call_volume(spark: SparkSession, root: str) -> DataFrame:
    return C.monthly_call_volume(call_detail(spark, root))


def user_call_months(spark: SparkSession, root: str) -> DataFrame:
    return C.user_call_months(call_detail(spark, root))


# Edges and vertices -----------------------------------------------------------

def edge_custinfo(spark: SparkSession, root: str) -> DataFrame:
    return E.edge_custinfo(register_info(spark, root))


def edge_order(spark: SparkSession, root: str) -> DataFrame:
    return E.edge_order(loan_order(spark, root))


def edge_contact(spark: SparkSession, root: str) -> DataFrame:
    return K.edge_contact(contact_info(spark, root))


def edge_call(spark: SparkSession, root: str) -> DataFrame:
    return C.edge_call(call_detail(spark, root))


def call_units(spark: SparkSession, root: str) -> DataFrame:
    # One row per distinct valid call with total_cnt 1, for queries that only
    # sum total_cnt over groups of whole caller pairs.
    return C.call_units(call_detail(spark, root))


def call_links(spark: SparkSession, root: str) -> DataFrame:
    # Endpoints of the call edges with repeats, for queries that deduplicate
    # them anyway and read no call metric.
    return C.call_links(call_detail(spark, root))


def vertex_userid(spark: SparkSession, root: str) -> DataFrame:
    return E.vertex_userid(edge_custinfo(spark, root), edge_order(spark, root))


def vertex_orderid(spark: SparkSession, root: str) -> DataFrame:
    return E.vertex_orderid(edge_order(spark, root))


def vertex_phone(spark: SparkSession, root: str) -> DataFrame:
    return E.vertex_phone(edge_custinfo(spark, root), edge_contact(spark, root), call_links(spark, root))


# Graph ------------------------------------------------------------------------

def graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    return G.edge_graph_nodes(edge_custinfo(spark, root), edge_order(spark, root), edge_contact(spark, root),
                              call_links(spark, root))


def link_custinfo(spark: SparkSession, root: str) -> DataFrame:
    return G.link_custinfo(edge_custinfo(spark, root), OWN_NODES, CATALOG_LOAD_TIME)


def link_order(spark: SparkSession, root: str) -> DataFrame:
    return G.link_order(edge_order(spark, root), OWN_NODES, CATALOG_LOAD_TIME)


def link_contact(spark: SparkSession, root: str) -> DataFrame:
    return G.link_contact(edge_contact(spark, root), OWN_NODES)


def link_call(spark: SparkSession, root: str) -> DataFrame:
    return G.link_call(edge_call(spark, root), OWN_NODES, CATALOG_LOAD_TIME)


def graph_relationships(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_relationships(edge_custinfo(spark, root), edge_order(spark, root),
                                 edge_contact(spark, root), edge_call(spark, root),
                                 OWN_NODES, CATALOG_LOAD_TIME)


def match_nodes(spark: SparkSession, root: str) -> DataFrame:
    return G.match_nodes(graph_nodes(spark, root), MATCH_LABEL, {"number": MATCH_NUMBER})


def merge_graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    # The given table is only read; the store that is replaced is a copy of it.
    store = f"{scratch_path(spark, 'store')}/nodes"
    node_store(spark, root).write.parquet(store)
    return J.merge_node_store(spark, store, graph_nodes(spark, root), CATALOG_LOAD_TIME)


def new_graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    return G.new_graph_nodes(graph_nodes(spark, root), node_store(spark, root))


def stale_store_nodes(spark: SparkSession, root: str) -> DataFrame:
    return G.stale_store_nodes(node_store(spark, root), graph_nodes(spark, root))


# Reports ----------------------------------------------------------------------

def orders_without_registration(spark: SparkSession, root: str) -> DataFrame:
    return I.orders_without_registration(loan_order(spark, root), register_info(spark, root))


def users_multiple_mobiles(spark: SparkSession, root: str) -> DataFrame:
    return I.users_multiple_mobiles(edge_custinfo(spark, root))


def phone_degree(spark: SparkSession, root: str) -> DataFrame:
    return I.edge_phone_degree(edge_custinfo(spark, root), edge_contact(spark, root), call_links(spark, root))


def phone_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return I.phone_first_seen(register_info(spark, root), edge_contact(spark, root), call_detail(spark, root))


def shared_phone_users(spark: SparkSession, root: str) -> DataFrame:
    return I.shared_phone_users(edge_custinfo(spark, root), edge_contact(spark, root), call_links(spark, root))


def user_relation_profile(spark: SparkSession, root: str) -> DataFrame:
    return I.user_relation_profile(edge_contact(spark, root))


def broker_exposed_orders(spark: SparkSession, root: str) -> DataFrame:
    return I.broker_exposed_orders(loan_order(spark, root), edge_contact(spark, root))


def user_loan_features(spark: SparkSession, root: str) -> DataFrame:
    # The graph users with repeats: the feature aggregation removes them, so
    # the vertex table's own distinct (one more shuffle) is not needed.
    users = edge_custinfo(spark, root).select("userid").unionByName(edge_order(spark, root).select("userid"))
    return I.user_loan_features(users, loan_order(spark, root), edge_custinfo(spark, root),
                                edge_contact(spark, root), call_units(spark, root))


def city_loan_summary(spark: SparkSession, root: str) -> DataFrame:
    return I.city_loan_summary(register_info(spark, root), loan_order(spark, root))


def top_called_numbers(spark: SparkSession, root: str) -> DataFrame:
    return I.top_called_numbers(call_units(spark, root))


def mutual_contacts(spark: SparkSession, root: str) -> DataFrame:
    return I.mutual_contacts(edge_contact(spark, root))


def contact_call_overlap(spark: SparkSession, root: str) -> DataFrame:
    return I.contact_call_overlap(call_links(spark, root), edge_contact(spark, root))


def users_sharing_contacts(spark: SparkSession, root: str) -> DataFrame:
    return I.users_sharing_contacts(edge_contact(spark, root))


# Accounts, numbers and credit risk ----------------------------------------------

def person_accounts(spark: SparkSession, root: str) -> DataFrame:
    return P.person_accounts(register_info(spark, root), loan_order(spark, root), call_detail(spark, root),
                             edge_custinfo(spark, root))


def phone_directory(spark: SparkSession, root: str) -> DataFrame:
    return P.phone_directory(edge_contact(spark, root))


def contact_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return P.contact_name_variants(edge_contact(spark, root))


def order_contact_exposure(spark: SparkSession, root: str) -> DataFrame:
    return P.order_contact_exposure(loan_order(spark, root), edge_contact(spark, root), edge_custinfo(spark, root))


def order_features_at_request(spark: SparkSession, root: str) -> DataFrame:
    return PT.order_features_at_request(loan_order(spark, root), edge_contact(spark, root), call_detail(spark, root))


def repeat_borrower_forecast(spark: SparkSession, root: str) -> DataFrame:
    return PT.repeat_borrower_forecast(loan_order(spark, root), edge_contact(spark, root), call_detail(spark, root),
                                       FORECAST_CUTOFF)


# Graph algorithms -------------------------------------------------------------

def user_phone_components(spark: SparkSession, root: str) -> DataFrame:
    return A.user_phone_components(graph_nodes(spark, root), graph_relationships(spark, root))


def call_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return A.call_pagerank(call_links(spark, root))


def hops_to_broker(spark: SparkSession, root: str) -> DataFrame:
    return A.hops_to_broker(edge_contact(spark, root), call_links(spark, root))


def phone_k_core(spark: SparkSession, root: str) -> DataFrame:
    return A.phone_k_core(edge_contact(spark, root), call_links(spark, root))


def phone_clustering(spark: SparkSession, root: str) -> DataFrame:
    return TR.phone_clustering(edge_contact(spark, root), call_links(spark, root))


def label_propagation_communities(spark: SparkSession, root: str) -> DataFrame:
    return A.label_propagation_communities(edge_contact(spark, root), call_links(spark, root))


def broker_ring_summary(spark: SparkSession, root: str) -> DataFrame:
    # Cleaned once for the communities, the users and the broker numbers.
    contact = stored(edge_contact(spark, root).select("user_id", "phone", "contact_phone", "relation").distinct(), "contacts")
    calls = stored(call_links(spark, root).distinct(), "calls")
    communities = A.label_propagation_communities(contact, calls)
    links = I.user_phone_links(edge_custinfo(spark, root), contact, calls)
    brokers = A.broker_phones(contact).select(F.col("node").alias("phone"))
    return I.ring_summary(communities, links, brokers, loan_order(spark, root))


def phone_embedding(spark: SparkSession, root: str) -> DataFrame:
    return A.phone_embedding(edge_contact(spark, root), call_links(spark, root))


# Sketches ---------------------------------------------------------------------

def approx_distinct_contacts(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_distinct_contacts(edge_contact(spark, root))


def approx_call_seconds_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_call_seconds_quantiles(call_detail(spark, root))


def approx_heavy_callees(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_heavy_callees(call_detail(spark, root))


def overlapping_calls(spark: SparkSession, root: str) -> DataFrame:
    return CP.overlapping_calls(call_detail(spark, root))


def user_call_network(spark: SparkSession, root: str) -> DataFrame:
    return CP.user_call_network(register_info(spark, root), call_detail(spark, root))


def coordinated_orders(spark: SparkSession, root: str) -> DataFrame:
    return CO.coordinated_orders(loan_order(spark, root), edge_custinfo(spark, root), edge_contact(spark, root),
                                 C.call_links(call_detail(spark, root)))


@cache
def pseudonym_key() -> bytes:
    """The secret in the environment variable ``PSEUDONYM_KEY``; where it is unset, one drawn at random for this process."""
    return os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)


def pseudonymous_graph(spark: SparkSession, root: str) -> DataFrame:
    return G.pseudonymous_graph(graph_relationships(spark, root), pseudonym_key())


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    return D.feature_drift(loan_order(spark, root), edge_contact(spark, root), call_detail(spark, root), BASE_YEAR)


# Writers, readers and whole jobs ----------------------------------------------
# Each writes into a new folder under the session's shared checkpoint folder
# and returns the counts the job reports.

def sources(spark: SparkSession, root: str) -> T.Sources:
    return T.read_sources(spark, root)


def edge_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return J.build_edges(sources(spark, root))


def write_edge_tables(spark: SparkSession, root: str) -> DataFrame:
    return FO.write_edge_tables(spark, edge_tables(spark, root), scratch_path(spark, "edges"))


def write_vertex_tables(spark: SparkSession, root: str) -> DataFrame:
    vertices = J.build_vertices(edge_tables(spark, root))
    return FO.write_vertex_tables(spark, vertices, scratch_path(spark, "vertices"))


def run_etl(spark: SparkSession, root: str) -> DataFrame:
    return J.run_etl(spark, sources(spark, root), scratch_path(spark, "etl"))


def read_vertex_tables(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "etl")
    J.run_etl(spark, sources(spark, root), out)
    return FO.read_vertex_tables(spark, out)


def read_edge_tables(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "etl")
    J.run_etl(spark, sources(spark, root), out)
    return FO.read_edge_tables(spark, out)


def register_views(spark: SparkSession, root: str) -> DataFrame:
    return V.register_views(spark, sources(spark, root))


def export_graph(spark: SparkSession, root: str) -> DataFrame:
    return X.export_graph(spark, graph_nodes(spark, root), graph_relationships(spark, root),
                          scratch_path(spark, "graph"))


def load_graph(spark: SparkSession, root: str) -> DataFrame:
    etl = scratch_path(spark, "etl")
    J.run_etl(spark, sources(spark, root), etl)
    return J.load_graph(spark, etl, scratch_path(spark, "graph"), CATALOG_LOAD_TIME)


def reload_graph_idempotent(spark: SparkSession, root: str) -> DataFrame:
    etl = scratch_path(spark, "etl")
    J.run_etl(spark, sources(spark, root), etl)
    return J.reload_graph(spark, etl, scratch_path(spark, "graph"), CATALOG_LOAD_TIME)


def validate_sources(spark: SparkSession, root: str) -> DataFrame:
    return J.validate_sources(spark, sources(spark, root), scratch_path(spark, "quarantine"))


# Generated sources --------------------------------------------------------------
# Sizes come from the given tables; the seed and clock are fixed so results repeat.

GENERATOR_SEED = 42


def _count(df: DataFrame) -> int:
    return df.count()


def gen_register_info(spark: SparkSession, root: str) -> DataFrame:
    return SY.gen_register_info(spark, _count(register_info(spark, root)), CATALOG_LOAD_TIME)


def gen_loan_order(spark: SparkSession, root: str) -> DataFrame:
    return SY.gen_loan_order(spark, _count(loan_order(spark, root)), GENERATOR_SEED, CATALOG_LOAD_TIME)


def gen_contact_info(spark: SparkSession, root: str) -> DataFrame:
    return SY.gen_contact_info(spark, _count(register_info(spark, root)), 100, CATALOG_LOAD_TIME)


def gen_call_detail(spark: SparkSession, root: str) -> DataFrame:
    callers = _count(call_detail(spark, root).select("user_id").distinct())
    return SY.gen_call_detail(spark, callers, 1000, GENERATOR_SEED)


def write_source_tables(spark: SparkSession, root: str) -> DataFrame:
    users = _count(register_info(spark, root))
    orders = _count(loan_order(spark, root))
    callers = _count(call_detail(spark, root).select("user_id").distinct())
    return J.write_source_tables(spark, scratch_path(spark, "generated"), users, orders, callers,
                                 seed=GENERATOR_SEED, now=CATALOG_LOAD_TIME)


def relation_name_classifier(spark: SparkSession, root: str) -> DataFrame:
    return R.relation_name_classifier(edge_contact(spark, root))
