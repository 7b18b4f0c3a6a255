"""Orders that users who know each other placed within a day of one another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.functions.numbers import read_amount, read_integer
from relgraph.operators.graph_algorithms import connected_components
from relgraph.session import cut_lineage

DAY = 86_400


def acquainted(custinfo: DataFrame, contact: DataFrame, call_links: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct pairs (one, other), one < other, of ``users`` (userid) of whom one lists or calls a number of the other."""
    named = (contact.select(F.col("user_id").alias("userid"), F.col("contact_phone").alias("phone"))
             .unionByName(call_links.select(F.col("user_id").alias("userid"), F.col("other_mobile").alias("phone"))))
    own = custinfo.select("userid", "phone").join(users, "userid", "left_semi").distinct()
    named = named.join(users, "userid", "left_semi").join(own, "phone", "left_semi").distinct()
    pairs = named.withColumnRenamed("userid", "asking").join(own, "phone").where("asking != userid")
    return pairs.select(F.least("asking", "userid").alias("one"), F.greatest("asking", "userid").alias("other")).distinct()


def coordinated_orders(loan_order: DataFrame, custinfo: DataFrame, contact: DataFrame, call_links: DataFrame) -> DataFrame:
    """Per order in a group: orderid, userid, group_id (the group's smallest orderid), orders, users, amount.

    Two orders are linked if their users know each other and their times are at most a day apart; links chain into groups.
    Of each two users, the orders of the one with fewer look for those of the other on the day itself and the days next to it.  So an
    acquaintance of very many users costs what those order, not all own orders once for each of them.
    """
    orders = cut_lineage(loan_order.select(F.col("id").alias("orderid"), F.col("user_id").alias("userid"), read_integer("create_at").alias("t"),
                                           read_amount("amount", 18).alias("amount"))
                         .where("orderid is not null and userid is not null and t is not null").distinct())
    # Orders of one user in one second have the same links.
    moments = cut_lineage(orders.groupBy("userid", "t").agg(F.min("orderid").alias("id")).withColumn("day", F.floor(F.col("t") / DAY)))
    busy = moments.groupBy("userid").agg(F.count(F.lit(1)).alias("n"))
    known = (acquainted(custinfo, contact, call_links, busy.select("userid"))
             .join(busy.toDF("one", "n_one"), "one").join(busy.toDF("other", "n_other"), "other"))
    fewer = F.col("n_one") <= F.col("n_other")
    known = known.select(F.when(fewer, F.col("one")).otherwise(F.col("other")).alias("userid"),
                         F.when(fewer, F.col("other")).otherwise(F.col("one")).alias("mate"))
    near_days = F.explode(F.array(*[F.col("day") + k for k in (-1, 0, 1)])).alias("day")
    asking = known.join(moments, "userid").select("mate", F.col("id").alias("a"), F.col("t").alias("since"), near_days)
    links = cut_lineage(asking.join(moments.select(F.col("userid").alias("mate"), "day", F.col("id").alias("b"), "t"), ["mate", "day"])
                        .where(F.abs(F.col("t") - F.col("since")) <= DAY).select("a", "b"))
    groups = connected_components(links.select(F.explode(F.array("a", "b")).alias("id")), links)
    grouped = cut_lineage(orders.join(moments, ["userid", "t"]).join(groups.select("id", F.col("component").alias("group_id")), "id")
                          .select("orderid", "userid", "group_id", "amount"))
    # Per user first, so that users are counted without gathering them.
    totals = (grouped.groupBy("group_id", "userid").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
              .groupBy("group_id").agg(F.sum("n").alias("orders"), F.count(F.lit(1)).alias("users"),
                                       F.sum("amount").cast("decimal(20,2)").alias("amount")))
    return grouped.select("orderid", "userid", "group_id").join(totals, "group_id").select(
        "orderid", "userid", "group_id", "orders", "users", "amount")
