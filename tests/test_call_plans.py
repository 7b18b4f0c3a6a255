"""Calls are not sorted where a file is read, so that the memory of a task does not follow the size of the file."""

from __future__ import annotations

from relgraph.operators import calls as C
from relgraph.operators import insights as I
from relgraph.sources.tables import CALL_DETAIL, REGISTER_INFO


def plan_of(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def test_repeated_calls_are_sorted_after_the_shuffle(spark):
    plan = plan_of(C.dedup_calls(spark.createDataFrame([], CALL_DETAIL.ddl)))
    assert plan.count("Exchange") == 1
    before = plan.split("Exchange")[1]
    assert "Sort" not in before and "Window" not in before


def test_first_sightings_are_not_sorted(spark):
    contact = spark.createDataFrame([], "phone string, contact_phone string, createtime string")
    plan = plan_of(I.phone_first_seen(spark.createDataFrame([], REGISTER_INFO.ddl), contact,
                                      spark.createDataFrame([], CALL_DETAIL.ddl)))
    assert "HashAggregate" in plan and "Sort" not in plan
