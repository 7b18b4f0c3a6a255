"""Hand-made rows with known results for every rule and quirk of the edge build.

Phone numbers here are made up for the tests.  A, B and C are ordinary
mobiles and S is a number with the service prefix 10.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relgraph.operators import calls as C
from relgraph.operators import contacts as K
from relgraph.operators import edges as E
from relgraph.operators import graph as G
from relgraph.plans import catalog
from relgraph.sources.tables import CALL_DETAIL, CONTACT_INFO, LOAN_ORDER, REGISTER_INFO
from tests.compare import bag

A, B, CC, S = "13800000001", "13800000002", "13800000003", "10000000001"
T0 = "1500000000"


def frame(spark, spec, rows):
    cols = spec.names
    full = [tuple(r) + (None,) * (len(cols) - len(r)) for r in rows]
    return spark.createDataFrame(full, spec.ddl)


@pytest.fixture(scope="module")
def registrations(spark):
    rows = [(1, 1, A), (2, 1, A), (3, 2, B), (4, 3, "NULL"), (5, 4, None), (6, 5, "+86" + CC), (7, 6, S),
            (8, 8, A), (9, 9, A + "\n"), (10, 10, "１３８００００００１")]
    return frame(spark, REGISTER_INFO, rows)


def test_registration_edges(registrations):
    got = sorted(tuple(r) for r in E.edge_custinfo(registrations).collect())
    assert got == sorted([(1, A), (1, A), (2, B), (6, S), (8, A)])


def test_order_edges_keep_every_row(spark):
    orders = frame(spark, LOAN_ORDER, [(100, 1), (101, 1), (102, 3), (103, None)])
    got = sorted(E.edge_order(orders).collect(), key=lambda r: r.orderid)
    assert [(r.userid, r.orderid) for r in got] == [(1, 100), (1, 101), (3, 102), (None, 103)]


CONTACT_CASES = [
    # (userid, phones, contact_phone, expected edges as (phone, contact_phone, user_id))
    ("1", A, B, [(A, B, 1)]),
    ("1", A, B, [(A, B, 1)]),
    ("1", "+86 138 0000 0001", "+86" + CC, [(A, CC, 1)]),
    ("2", f"{B},{CC}", A, [(B, A, 2), (CC, A, 2)]),
    ("2", f",{B},", CC, [(B, CC, 2)]),
    ("2", f"{B},{CC}", CC, [(B, CC, 2)]),
    ("1", "138-0000-0001", B, []),
    ("1", A, "138-0000-0002", []),
    ("1", f"{A},123", B, []),
    ("1", f" ,{A}", B, []),
    ("1", A, S, []),
    ("1", A, "+86" + S, [(A, S, 1)]),
    ("1", f"{S},{A}", B, []),
    ("1", f"{A},{S}", B, [(A, B, 1), (S, B, 1)]),
    ("n/a", A, B, []),
    ("007", A, B, [(A, B, 7)]),
    ("1", None, B, []),
    ("1", A, None, []),
    ("7.9", A, B, [(A, B, 7)]),
    (" 7", A, B, []),
    ("1", f"{A}，{B}", CC, []),
    ("1", A, A, []),
]


def test_contact_edges(spark):
    rows = [(u, p, "x", c, T0, T0) for u, p, c, _ in CONTACT_CASES]
    got = sorted((r.phone, r.contact_phone, r.user_id) for r in K.edge_contact(frame(spark, CONTACT_INFO, rows)).collect())
    want = sorted(e for *_, edges in CONTACT_CASES for e in edges)
    assert got == want


def test_quarantine_and_edges_partition_the_input(spark):
    rows = [(u, p, "x", c, T0, T0) for u, p, c, _ in CONTACT_CASES]
    df = frame(spark, CONTACT_INFO, rows)
    reasons = [r.reason for r in K.quarantine_contacts(df).collect()]
    yielding = sum(1 for *_, edges in CONTACT_CASES if edges)
    assert len(reasons) + yielding == len(CONTACT_CASES)
    assert reasons.count("self_only") == 1
    assert "missing_phones" in reasons and "bad_userid" in reasons and "service_prefix" in reasons


NAME_CASES = [
    (None, "", 0), ("亲爱的", "亲爱的", 1), ("小宝贝", "小宝贝", 1), ("老爸", "老爸", 1), ("妈妈的同事", "妈妈的同事", 1),
    ("老婆", "老婆", 1), ("老爷子", "老爷子", 1), ("丈母娘", "丈母娘", 1), ("老婆的同学", "老婆的同学", 5),
    ("老婆的朋友", "老婆的朋友", 6), ("二舅", "二舅", 2), ("奶茶店", "奶茶店", 2), ("老三", "老三", 2),
    ("小姐", "小姐", 2), ("一哥", "哥", 2), ("王哥", "王哥", 0), ("老哥", "老哥", 6), ("王小姐", "王小姐", 3),
    ("老板娘", "老板娘", 3), ("王总", "王总", 3), ("总部", "总部", 0), ("贷款王经理", "贷款王经理", 3),
    ("李老师", "李老师", 4), ("张三(同学)", "张三", 0), ("张三（同学）", "张三同学", 5), ("老王贷款", "老王贷款", 6),
    ("信用卡提额", "信用卡提额", 7), ("POS机", "POS机", 7), ("pos机", "pos机", 0), ("中介小王", "中介小王", 7),
    ("房产中介", "房产中介", 0), ("房贷", "房贷", 0), ("房贷款", "房贷款", 7), ("养卡", "养卡", 7), ("代办", "代办", 7),
    ("Tom O'Neil", "TomONeil", 0), ("《李，四》", "李四", 0), ("😀", "", 0), ("a(b(c)d)e", "ade", 0),
    ("【老王】", "【老王】", 0), ("18511110999同志", "18511110999同志", 0), ("王\t小姐", "王小姐", 3),
    ("(备注\n)王总", "备注王总", 3), ("김철수", "", 0), ("すずき", "すずき", 0), ("Café", "Caf", 0),
]


@pytest.mark.parametrize("raw,clean,relation", NAME_CASES)
def test_name_cleaning_and_relation(spark, raw, clean, relation):
    df = frame(spark, CONTACT_INFO, [("1", A, raw, B, T0, T0)])
    row = K.classify_relation(df).first()
    assert (row.clean_name, row.relation) == (clean, relation)


def test_cleaning_is_idempotent(spark):
    df = frame(spark, CONTACT_INFO, [("1", A, raw, B, T0, T0) for raw, _, _ in NAME_CASES])
    once = K.clean_contact_name(df)
    twice = K.clean_contact_name(once.withColumn("contact_name", F.col("clean_name")))
    assert twice.where(~F.col("clean_name").eqNullSafe(F.col("contact_name"))).count() == 0


CALLS = [
    (1, A, B, "2018-01-05 10:00:00", "1800", "1"),
    (1, A, B, "2018-01-05 10:00:00", "1800", "0"),
    (1, A, B, "2018-01-20 09:00:00", "1800", "1"),
    (1, A, B, "2018-03-01 08:00:00", "3600", "0"),
    (1, A, CC, "2018-01-05 10:00:00", "90", "0"),
    (1, A, CC, "2018-01-05 10:00:00", "90.0", "0"),
    (1, A, CC, "unknown", "n/a", "0"),
    (1, A, A, "2018-02-01 00:00:00", None, "0"),
    (2, "bad", B, "2018/02/01", "360", "1"),
    (1, A, S, "2018-01-05 10:00:00", "60", "0"),
    (1, A, "+86" + B, "2018-01-05 10:00:00", "60", "0"),
    (1, A, None, "2018-01-05 10:00:00", "60", "0"),
    (3, None, B, "2018-04-01 00:00:00", " 30 ", None),
    (3, None, B, "2018-04-01 00:00:00", " 30 ", None),
]


def calls_frame(spark):
    return frame(spark, CALL_DETAIL, [(u, p, o, "x", s, sec, t) for u, p, o, s, sec, t in CALLS])


def test_call_edges(spark):
    got = {(r.user_id, r.phone, r.other_mobile): (r.total_cnt, r.month_cnt, r.month_call_cnt,
                                                   None if r.month_call_hours is None else round(r.month_call_hours, 6))
           for r in C.edge_call(calls_frame(spark)).collect()}
    assert got == {
        (1, A, B): (3, 2, 1.5, 2.0),
        (1, A, CC): (3, 2, 1.5, 0.05),
        (1, A, A): (1, 1, 1.0, None),
        (2, "bad", B): (1, 1, 1.0, 0.1),
        (3, None, B): (1, 1, 1.0, round(30 / 3600, 6)),
    }


def test_dedup_prefers_lowest_call_type(spark):
    kept = C.dedup_calls(calls_frame(spark)).where(
        (F.col("other_mobile") == B) & (F.col("call_start") == "2018-01-05 10:00:00")).collect()
    assert [r.call_type for r in kept] == ["0"]


def test_yearmonth(spark):
    rows = [(1, A, B, "x", s) for s in ["2023-02-01 10:00:00", "2023/02/01", "2023-02-01T10:00:00+08:00",
                                        "unknown", "", None, "2023-13-01", "99"]]
    got = [r.yearmonth for r in C.call_yearmonth(frame(spark, CALL_DETAIL, rows)).collect()]
    assert got == [202302, 202302, 202302, None, None, None, 202313, 99]


def test_vertices_and_graph(spark, registrations):
    contacts = frame(spark, CONTACT_INFO, [(u, p, "x", c, T0, T0) for u, p, c, _ in CONTACT_CASES[:6]])
    cust = E.edge_custinfo(registrations)
    order = E.edge_order(frame(spark, LOAN_ORDER, [(100, 1), (101, 1), (102, 3), (103, None)]))
    contact = K.edge_contact(contacts)
    call = C.edge_call(calls_frame(spark))
    users = sorted((r.userid for r in E.vertex_userid(cust, order).collect()), key=lambda x: (x is None, x))
    assert users == [1, 2, 3, 6, 8, None]
    phones = {r.phone for r in E.vertex_phone(cust, contact, call).collect()}
    assert phones == {A, B, CC, S, "bad", None}
    nodes = G.graph_nodes(E.vertex_userid(cust, order), E.vertex_orderid(order), E.vertex_phone(cust, contact, call))
    assert nodes.count() == 5 + 4 + 5
    assert nodes.select("id").distinct().count() == nodes.count()
    rels = G.graph_relationships(cust, order, contact, call, nodes, 123)
    counts = {r.type: r["count"] for r in rels.groupBy("type").count().collect()}
    assert counts == {G.CUSTINFO_TYPE: 5, G.ORDER_TYPE: 3, G.CONTACT_TYPE: 7, G.CALL_TYPE: 4}
    ids = {r.id for r in nodes.collect()}
    assert all(r.src in ids and r.dst in ids for r in rels.collect())
    own = G.graph_relationships(cust, order, contact, call, None, 123)
    assert sorted(map(tuple, own.collect()), key=repr) == sorted(map(tuple, rels.collect()), key=repr)


def test_links_drop_edges_whose_nodes_are_withheld(spark, registrations):
    cust = E.edge_custinfo(registrations)
    nodes = spark.createDataFrame([("USERID:1", "USERID", "1"), (f"PHONE:{A}", "PHONE", A)], "id string, label string, number string")
    got = G.link_custinfo(cust, nodes, 5).collect()
    assert [(r.src, r.dst, r.create_time) for r in got] == [("USERID:1", f"PHONE:{A}", 5)] * 2


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_own_nodes_check_equals_the_node_joins(spark, request, folder):
    root = request.getfixturevalue(folder)
    parts = [catalog.edge_custinfo(spark, root), catalog.edge_order(spark, root),
             catalog.edge_contact(spark, root), catalog.edge_call(spark, root)]
    joined = G.graph_relationships(*parts, catalog.graph_nodes(spark, root), 7)
    own = G.graph_relationships(*parts, None, 7)
    assert bag(own.collect()) == bag(joined.collect())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_edge_phone_degree_equals_degree_over_vertex_table(spark, request, folder):
    from relgraph.operators import insights as I

    root = request.getfixturevalue(folder)
    cust, contact, call = (catalog.edge_custinfo(spark, root), catalog.edge_contact(spark, root),
                           catalog.edge_call(spark, root))
    general = I.phone_degree(E.vertex_phone(cust, contact, call), contact, call)
    assert bag(I.edge_phone_degree(cust, contact, call).collect()) == bag(general.collect())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_call_links_hold_exactly_the_call_edge_keys(spark, request, folder):
    root = request.getfixturevalue(folder)
    keys = catalog.edge_call(spark, root).select("user_id", "phone", "other_mobile")
    assert bag(catalog.call_links(spark, root).distinct().collect()) == bag(keys.collect())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_call_units_sum_to_the_call_edge_counts(spark, request, folder):
    root = request.getfixturevalue(folder)
    keys = ["user_id", "phone", "other_mobile"]
    summed = catalog.call_units(spark, root).groupBy(*keys).agg(F.sum("total_cnt").alias("total_cnt"))
    edges = catalog.edge_call(spark, root).select(*keys, "total_cnt")
    assert bag(summed.collect()) == bag(edges.collect())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_edge_graph_nodes_equal_nodes_of_the_vertex_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    cust, order, contact = (catalog.edge_custinfo(spark, root), catalog.edge_order(spark, root),
                            catalog.edge_contact(spark, root))
    call = catalog.edge_call(spark, root)
    general = G.graph_nodes(E.vertex_userid(cust, order), E.vertex_orderid(order), E.vertex_phone(cust, contact, call))
    assert bag(G.edge_graph_nodes(cust, order, contact, call).collect()) == bag(general.collect())
