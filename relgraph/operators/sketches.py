"""Bounded-memory estimates: distinct contacts, duration quantiles and heavy callees.

Each estimate is a mergeable sketch aggregated by Spark: every partition
builds partial sketches of fixed size and the shuffle moves only those, so
memory per group stays bounded however many rows a user or number has.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.functions.numbers import read_decimal_number
from relgraph.operators.calls import distinct_valid_calls

# log2 of the HyperLogLog register count.  2^14 registers give a relative
# standard error near 0.8%; small sets are held exactly in the sketch's list
# mode, so counts up to a few hundred come out exact.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: the returned value's rank is within
# n / QUANTILE_ACCURACY of the exact rank.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Counters kept by the frequent-items sketch.  Its count error is below
# 3.5 / HEAVY_ITEMS_TRACKED of all calls.
HEAVY_ITEMS_TRACKED = 8192


def approx_distinct_contacts(contact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct contact numbers per owner, from a HyperLogLog sketch per user."""
    return (contact.groupBy("user_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("contact_phone", lg_k)).cast("double")
                 .alias("approx_contacts")))


def approx_call_seconds_quantiles(calls: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of readable call durations per user.

    Durations come from the calls the call edge keeps (valid other number,
    repeats merged); unreadable ones are left out.
    """
    durations = (distinct_valid_calls(calls)
                 .select("user_id", read_decimal_number("call_seconds").alias("seconds"))
                 .where(F.col("seconds").isNotNull()))
    q = F.percentile_approx("seconds", list(QUANTILES), accuracy)
    return (durations.groupBy("user_id").agg(q.alias("q"))
            .select("user_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_heavy_callees(calls: DataFrame, share: float = 0.01,
                         items_tracked: int = HEAVY_ITEMS_TRACKED) -> DataFrame:
    """Other numbers that receive at least ``share`` of all kept calls.

    One pass of a frequent-items sketch over the kept calls: every number at
    or above the share is reported, none below half of it, and each count is
    within 3.5 / ``items_tracked`` of the call total.  The total itself is one
    count, taken in the same aggregation.
    """
    kept = distinct_valid_calls(calls).select("other_mobile")
    error = 3.5 / items_tracked
    top_k = max(1, math.ceil(1.0 / (share - error)))
    summary = kept.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(other_mobile, {top_k}, {items_tracked})").alias("top"))
    items = summary.select("total", F.explode("top").alias("item"))
    # Reported when the estimate clears the share less the error bound, so no
    # number at the share is missed and none under half of it can pass.
    threshold = F.col("total") * F.lit(share - error)
    return (items.where(F.col("item.count") >= threshold)
            .select(F.col("item.item").alias("other_mobile"), F.col("item.count").cast("bigint").alias("approx_calls")))
