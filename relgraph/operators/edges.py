"""Registration and order edges, and the vertex tables derived from all edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.functions.phones import is_mobile


def edge_custinfo(register_info: DataFrame) -> DataFrame:
    """Registration edges (userid, phone) for rows whose raw mobile is exactly a mobile.

    Nothing is cleaned first; repeated registrations stay and a NULL user id
    passes through.
    """
    return (register_info.where(is_mobile("mobile"))
            .select(F.col("user_id").alias("userid"), F.col("mobile").alias("phone")))


def edge_order(loan_order: DataFrame) -> DataFrame:
    """Order edges (userid, orderid), one per loan order, with no filter."""
    return loan_order.select(F.col("user_id").alias("userid"), F.col("id").alias("orderid"))


def vertex_userid(custinfo: DataFrame, order: DataFrame) -> DataFrame:
    """Distinct users of the registration and order edges, one NULL row included if any."""
    return custinfo.select("userid").unionByName(order.select("userid")).distinct()


def vertex_orderid(order: DataFrame) -> DataFrame:
    """Distinct order ids of the order edges."""
    return order.select("orderid").distinct()


def vertex_phone(custinfo: DataFrame, contact: DataFrame, call: DataFrame) -> DataFrame:
    """Distinct phone texts at any end of registration, contact and call edges.

    Each edge table contributes both endpoint columns through one ``explode``,
    so every table is scanned once; the distinct aggregates partially before
    its single shuffle.
    """
    def ends(df: DataFrame, a: str, b: str) -> DataFrame:
        return df.select(F.explode(F.array(F.col(a), F.col(b))).alias("phone"))

    return (custinfo.select("phone")
            .unionByName(ends(contact, "phone", "contact_phone"))
            .unionByName(ends(call, "phone", "other_mobile"))
            .distinct())
