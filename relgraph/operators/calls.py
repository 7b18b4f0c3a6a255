"""Call-log operators: the call-edge filter, deduplication and the two roll-ups.

The call edge needs three aggregations over shrinking key sets: the exact
repeat key, the caller pair and month, and the caller pair.  Each one is a
plain ``groupBy`` so Spark aggregates partially before every shuffle; after
the first shuffle the data is already reduced to distinct calls, and the later
ones move at most one row per pair and month from each partition.  A hot caller
pair therefore never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.functions.numbers import read_decimal_number, year_month
from relgraph.functions.phones import has_service_prefix, is_mobile

CALL_COLUMNS = ["user_id", "people_id", "other_mobile", "other_address", "call_start", "call_seconds",
                "call_type", "call_address", "address", "reciprocal_in"]
# Rows equal in these five raw values are one call.
CALL_KEY = ["user_id", "people_id", "other_mobile", "call_start", "call_seconds"]
PAIR_KEY = ["user_id", "people_id", "other_mobile"]
CALL_EDGE_COLUMNS = ["user_id", "phone", "other_mobile", "total_cnt", "month_cnt", "month_call_cnt",
                     "month_call_hours"]


def filter_valid_mobile(df: DataFrame, column: str = "mobile") -> DataFrame:
    """Keeps rows whose raw ``column`` is exactly a mobile, without cleaning it first."""
    return df.where(is_mobile(column))


def filter_service_prefix(df: DataFrame, column: str = "other_mobile") -> DataFrame:
    """Drops rows whose raw ``column`` starts with 10; NULL values are dropped too."""
    return df.where(~has_service_prefix(column))


def valid_calls(calls: DataFrame) -> DataFrame:
    """Calls whose raw other number is a mobile outside the service prefix."""
    return calls.where(is_mobile("other_mobile") & ~has_service_prefix("other_mobile"))


def call_yearmonth(calls: DataFrame) -> DataFrame:
    """Adds ``yearmonth``, the integer month read from characters of ``call_start``."""
    return calls.withColumn("yearmonth", year_month("call_start"))


def dedup_calls(calls: DataFrame) -> DataFrame:
    """One row per repeated call, preferring the lowest ``call_type`` (NULL first).

    Ties on ``call_type`` are broken by the remaining columns so the result is
    repeatable.  Calls are shuffled by key before they are sorted, so a task sorts
    one shuffle partition and not all it reads of a large file.
    """
    others = [c for c in calls.columns if c not in CALL_KEY and c != "call_type"]
    order = [F.col("call_type").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in others]
    w = Window.partitionBy(*CALL_KEY).orderBy(*order)
    return (calls.repartition(*CALL_KEY).withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def distinct_valid_calls(calls: DataFrame) -> DataFrame:
    """The distinct calls the call edge counts: the five key columns of valid calls.

    The edge metrics read only the key columns, so a distinct on them gives the
    same result as keeping the lowest call type, without sorting.
    """
    return valid_calls(calls).select(*CALL_KEY).distinct()


def calls_by_month(calls: DataFrame) -> DataFrame:
    """Per caller pair and month: ``cnt`` distinct valid calls and ``call_time`` seconds.

    A NULL people_id or month forms its own group; ``call_time`` is NULL when no
    duration reads as a number.
    """
    return monthly_totals(distinct_valid_calls(calls))


def monthly_totals(distinct_calls: DataFrame) -> DataFrame:
    """``calls_by_month`` of calls that are valid and distinct already."""
    return (distinct_calls
            .select(*PAIR_KEY, year_month("call_start").alias("yearmonth"),
                    read_decimal_number("call_seconds").alias("seconds"))
            .groupBy(*PAIR_KEY, "yearmonth")
            .agg(F.count(F.lit(1)).alias("cnt"), F.sum("seconds").alias("call_time")))


def call_pair_stats(monthly: DataFrame) -> DataFrame:
    """Rolls monthly rows up per caller pair.

    total_cnt sums the calls, month_cnt counts monthly rows (the NULL month
    counts as one), month_call_cnt is their ratio and month_call_hours is the
    total of seconds over 3600, not divided by months.
    """
    return (monthly.groupBy(*PAIR_KEY)
            .agg(F.sum("cnt").alias("total_cnt"),
                 F.count(F.lit(1)).alias("month_cnt"),
                 (F.sum("call_time") / F.lit(3600.0)).alias("month_call_hours"))
            .select(*PAIR_KEY, "total_cnt", "month_cnt",
                    (F.col("total_cnt") / F.col("month_cnt")).cast("double").alias("month_call_cnt"),
                    "month_call_hours"))


def edge_call(calls: DataFrame) -> DataFrame:
    """Call edges per (user_id, phone, other_mobile) with the four call metrics.

    ``phone`` is the raw people_id: NULL, junk and self-calls stay.
    """
    stats = call_pair_stats(calls_by_month(calls))
    return stats.select("user_id", F.col("people_id").alias("phone"), "other_mobile", "total_cnt",
                        "month_cnt", "month_call_cnt", "month_call_hours")


def user_call_months(calls: DataFrame) -> DataFrame:
    """Per calling user: how many distinct calls, over how many active months.

    calls counts distinct valid calls; dated_calls those whose start gives a
    month; months the distinct months; first_month and last_month bound them;
    calls_per_month is dated_calls over months (NULL without a month).  Built
    on the pair-and-month roll-up, so a user with a tenth of all calls is
    still aggregated partially in every task.
    """
    per_month = (calls_by_month(calls).where(F.col("user_id").isNotNull())
                 .groupBy("user_id", "yearmonth").agg(F.sum("cnt").alias("cnt")))
    dated = F.col("yearmonth").isNotNull()
    out = (per_month.groupBy("user_id")
           .agg(F.sum("cnt").cast("bigint").alias("calls"),
                F.coalesce(F.sum(F.when(dated, F.col("cnt"))), F.lit(0)).cast("bigint").alias("dated_calls"),
                F.count("yearmonth").alias("months"),
                F.min("yearmonth").alias("first_month"), F.max("yearmonth").alias("last_month")))
    return out.withColumn("calls_per_month", F.when(F.col("months") > 0,
                                                    F.col("dated_calls") / F.col("months")).cast("double"))


def call_units(calls: DataFrame) -> DataFrame:
    """One row per distinct valid call: user_id, phone, other_mobile and total_cnt = 1.

    ``edge_call``'s total_cnt counts the distinct calls of a caller pair, so
    summing total_cnt here over any grouping of (user_id, phone, other_mobile)
    gives the same sums as over the call edges, after one deduplication
    instead of three aggregations.
    """
    return (distinct_valid_calls(calls)
            .select("user_id", F.col("people_id").alias("phone"), "other_mobile",
                    F.lit(1).cast("bigint").alias("total_cnt")))


def call_links(calls: DataFrame) -> DataFrame:
    """(user_id, phone, other_mobile) of every valid call, repeats kept.

    Its distinct rows are exactly the keys of ``edge_call``: every valid call
    lands in the edge of its caller pair, whatever its month or duration.
    Queries that need only who calls whom and deduplicate anyway read this
    instead, skipping the three aggregations of the call metrics.
    """
    return valid_calls(calls).select("user_id", F.col("people_id").alias("phone"), "other_mobile")


def quarantine_calls(calls: DataFrame) -> DataFrame:
    """Call records the call-edge filter drops, with reason missing, not_mobile or service_prefix."""
    reason = (F.when(F.col("other_mobile").isNull(), "missing")
              .when(~is_mobile("other_mobile"), "not_mobile")
              .when(has_service_prefix("other_mobile"), "service_prefix"))
    return calls.select(*CALL_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def monthly_call_volume(calls: DataFrame) -> DataFrame:
    """Per month (one NULL month included): calls, distinct callers, caller pairs and hours.

    Built from the monthly pair roll-up, so the last shuffle moves one row per
    pair and month.
    """
    monthly = calls_by_month(calls)
    # Monthly rows are unique per pair and month, so counting them counts pairs.
    return (monthly.groupBy("yearmonth")
            .agg(F.sum("cnt").alias("calls"),
                 F.countDistinct("user_id").alias("callers"),
                 F.count(F.lit(1)).alias("pairs"),
                 (F.sum("call_time") / F.lit(3600.0)).alias("hours"))
            .select("yearmonth", F.col("calls").cast("bigint"), "callers", "pairs", "hours"))
