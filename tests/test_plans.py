"""Physical plans: no Python on the data path, narrow contact edges, pushed-down filters."""

from __future__ import annotations

import pytest

from relgraph.operators import contacts as K
from relgraph.operators import edges as E
from relgraph.plans import catalog
from relgraph.sources import tables as T


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ROW_LEVEL = {
    "edge_custinfo": (T.REGISTER_INFO, E.edge_custinfo),
    "edge_order": (T.LOAN_ORDER, E.edge_order),
    "edge_contact": (T.CONTACT_INFO, K.edge_contact),
    "filter_phone_list": (T.CONTACT_INFO, K.filter_phone_list),
    "clean_contact_name": (T.CONTACT_INFO, K.clean_contact_name),
    "classify_relation": (T.CONTACT_INFO, K.classify_relation),
    "quarantine_contacts": (T.CONTACT_INFO, K.quarantine_contacts),
}


@pytest.mark.parametrize("name", sorted(ROW_LEVEL))
def test_row_level_builds_do_not_shuffle(spark, sf0001, name):
    spec, operator = ROW_LEVEL[name]
    text = plan_text(operator(T.read_source(spark, T.table_path(sf0001, spec.name), spec)))
    assert "Exchange" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("name", ["edge_call", "vertex_phone", "graph_relationships", "user_loan_features",
                                  "phone_degree", "users_sharing_contacts", "monthly_call_volume"])
def test_no_python_on_the_data_path(spark, sf0001, name):
    text = plan_text(getattr(catalog, name)(spark, sf0001))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_call_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(catalog.edge_call(spark, sf0001))
    assert "PushedFilters: [IsNotNull(other_mobile), Not(StringStartsWith(other_mobile,10))]" in text
    assert "ReadSchema: struct<user_id:bigint,people_id:string,other_mobile:string,call_start:string," \
           "call_seconds:string>" in text


def test_own_graph_relationships_join_nothing(spark, sf0001):
    text = plan_text(catalog.graph_relationships(spark, sf0001))
    assert "Join" not in text
