"""What the times of calls tell: phones that are in several calls at once, and which user a number led to at the time.

Both need rows in order of time.  A phone can have a tenth of all calls, so its rows are put in order hour by hour (or day by day),
and a small table of hours carries over what was true before each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.functions.numbers import china_seconds, read_decimal_number, read_integer
from relgraph.functions.phones import is_mobile
from relgraph.operators.calls import distinct_valid_calls
from relgraph.session import cut_lineage

HOUR, DAY = 3_600, 86_400


def dated_calls(calls: DataFrame) -> DataFrame:
    """Distinct valid calls with a readable start: user_id, people_id, other_mobile, t (epoch seconds), seconds."""
    return (distinct_valid_calls(calls)
            .select("user_id", "people_id", "other_mobile", china_seconds("call_start").alias("t"),
                    read_decimal_number("call_seconds").alias("seconds"))
            .where("t is not null"))


def overlapping_calls(calls: DataFrame) -> DataFrame:
    """Per user and own phone: calls, how many of them overlap another, the most at one moment, and the seconds of overlap.

    Calls are summed up to moments at which some start or end.  A call that starts while another runs overlaps it; one that starts
    alone does so only if the next moment doesn't end it.  So moments are all that is put in order, never pairs of calls.
    """
    lasting = dated_calls(calls).where(is_mobile("people_id") & (F.col("seconds") > 0))
    start, end = F.col("t").cast("double"), F.col("t") + F.col("seconds")
    turns = F.array(F.struct(start.alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                    F.struct(end.alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    key = ["user_id", "phone"]
    moments = cut_lineage(lasting.select("user_id", F.col("people_id").alias("phone"), F.inline(turns)).groupBy(*key, "at")
                          .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
                          .withColumn("hour", F.floor(F.col("at") / HOUR)))
    change = F.sum(F.col("starts") - F.col("ends"))
    by_hour = Window.partitionBy(*key).orderBy("hour")
    hours = (moments.groupBy(*key, "hour").agg(change.alias("change"), F.min(F.struct("at", "ends")).alias("first"))
             .select(F.struct(*key, "hour").alias("place"), F.lead("first").over(by_hour).alias("later"),
                     F.coalesce(F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    in_hour = Window.partitionBy(*key, "hour").orderBy("at")
    placed = (moments.withColumn("running", change.over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("next", F.lead(F.struct("at", "ends")).over(in_hour)).withColumn("place", F.struct(*key, "hour")))
    # Structs with a null user are equal to each other.
    running, following = F.col("before") + F.col("running"), F.coalesce("next", "later")
    known = placed.join(hours, "place").select(*key, "at", "starts", running.alias("running"), following.alias("next"))
    joined_later = (F.col("running") == 1) & (F.col("starts") == 1) & (F.col("next.ends") == 0)
    several = F.col("running") >= 2
    return known.groupBy(*key).agg(
        F.sum("starts").alias("calls"), F.sum(F.when(several | joined_later, F.col("starts")).otherwise(0)).alias("overlapping"),
        F.greatest(F.max("running"), F.lit(1)).alias("most_at_once"),
        F.sum(F.when(several, F.col("next.at") - F.col("at")).otherwise(0.0)).alias("overlap_seconds"))


def number_holders(register_info: DataFrame) -> DataFrame:
    """Who took over a number when: phone, t, holder.  Of registrations in one second the one with the largest id counts."""
    return (register_info.where(is_mobile("mobile"))
            .select(F.col("mobile").alias("phone"), read_integer("cre_dt").alias("t"), "id", "user_id")
            .where("t is not null and user_id is not null").groupBy("phone", "t")
            .agg(F.max(F.struct("id", "user_id"))["user_id"].alias("holder")))


def user_call_network(register_info: DataFrame, calls: DataFrame) -> DataFrame:
    """Calls between users: user_id, callee (who held the number when the call started), calls, call_time, last_call.

    Calls to numbers that nobody ever registered are dropped first.  The others meet the registrations of their day in order of
    time, and the last holder of earlier days from a table of days.
    """
    holders = cut_lineage(number_holders(register_info))
    made = (dated_calls(calls).withColumnRenamed("other_mobile", "phone").join(holders, "phone", "left_semi")
            .select("phone", "t", "user_id", "seconds", F.lit(None).cast("bigint").alias("holder"), F.lit(True).alias("is_call")))
    taken = holders.select("phone", "t", F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("double").alias("seconds"),
                           "holder", F.lit(False).alias("is_call"))
    events = cut_lineage(made.unionByName(taken).withColumn("day", F.floor(F.col("t") / DAY)))
    earlier = Window.partitionBy("phone").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy("phone", "day").agg(F.max(F.when(~F.col("is_call"), F.struct("t", "holder")))["holder"].alias("latest"))
            .select("phone", "day", F.last("latest", ignorenulls=True).over(earlier).alias("before")))
    # A range takes in registrations of the same second.
    so_far = Window.partitionBy("phone", "day").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = (events.withColumn("today", F.last("holder", ignorenulls=True).over(so_far)).where("is_call")
               .join(days, ["phone", "day"]).withColumn("callee", F.coalesce("today", "before")))
    return (reached.where(F.col("callee").isNotNull() & ~F.col("callee").eqNullSafe(F.col("user_id"))).groupBy("user_id", "callee")
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("seconds").alias("call_time"), F.max("t").alias("last_call")))
