"""How far the orders of a month differ from those that a risk model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.functions.numbers import read_integer
from relgraph.operators.point_in_time import DAY, features_at
from relgraph.session import cut_lineage

FEATURES = ["prior_orders", "prior_amount", "days_since_prior", "contacts", "broker_contacts", "calls_90d", "called_90d"]
CHINA_OFFSET = 8 * 3_600
#: The last second of the year 9999 in China.
LAST_SECOND = 253_402_271_999


def _class(value: F.Column) -> F.Column:
    """-1 for null, 0 below 1, and then the number of binary digits: 1 up to 2, 2 up to 4, 3 up to 8, and so on."""
    return F.when(value.isNull(), -1).when(value < 1, 0).otherwise(F.length(F.bin(F.floor(value).cast("bigint"))))


def feature_drift(loan_order: DataFrame, contact: DataFrame, calls: DataFrame, learned_from: int) -> DataFrame:
    """Population stability index of every later month against the year ``learned_from``: yearmonth, feature, orders, psi.

    Features are those known just before each order.  Their values fall into classes that double in width, so all that is compared is
    a table of counts whose size depends on the number of months alone.  Half an order is added to every class, so none is empty.
    """
    t = F.col("t")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor((t + CHINA_OFFSET) / DAY).cast("int"))
    orders = (loan_order.select("user_id", read_integer("create_at").alias("t")).where(t.between(0, LAST_SECOND))
              .where("user_id is not null").withColumn("yearmonth", F.year(day) * 100 + F.month(day))
              .where(F.col("yearmonth") > learned_from * 100).groupBy("user_id", "t", "yearmonth").agg(F.count(F.lit(1)).alias("n")))
    known = orders.join(features_at(orders.select("user_id", "t"), loan_order, contact, calls), ["user_id", "t"])
    classes = F.array(*[F.struct(F.lit(c).alias("feature"), _class(F.col(c)).alias("class")) for c in FEATURES])
    # The year counts as month 0.
    month = F.when(F.col("yearmonth") > learned_from * 100 + 12, F.col("yearmonth")).otherwise(0)
    counts = cut_lineage(known.select(month.alias("yearmonth"), "n", F.inline(classes)).groupBy("yearmonth", "feature", "class")
                         .agg(F.sum("n").alias("n")))
    later = counts.where("yearmonth > 0").withColumn("base", F.lit(0).cast("bigint"))
    base = counts.where("yearmonth = 0").select("feature", "class", F.lit(0).cast("bigint").alias("n"), F.col("n").alias("base"))
    both = later.unionByName(later.select("yearmonth", "feature").distinct().join(base, "feature"))
    per_class = both.groupBy("yearmonth", "feature", "class").agg(F.sum("n").alias("n"), F.sum("base").alias("base"))
    listed = (per_class.groupBy("yearmonth", "feature")
              .agg(F.sum("n").alias("orders"), F.sum("base").alias("base"), F.array_sort(F.collect_list(F.struct("class", "n", "base"))).alias("classes")))

    def term(c: F.Column) -> F.Column:
        half = F.size("classes") * 0.5
        a, b = (c["n"] + 0.5) / (F.col("orders") + half), (c["base"] + 0.5) / (F.col("base") + half)
        return (a - b) * F.ln(a / b)

    psi = F.aggregate("classes", F.lit(0.0), lambda total, c: total + term(c))
    return listed.select("yearmonth", "feature", "orders", psi.alias("psi"))
