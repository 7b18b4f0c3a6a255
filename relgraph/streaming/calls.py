"""Call edges and monthly call volume kept up to date from a stream of call records.

The stream drops repeated calls with Structured Streaming's deduplication,
whose state (call keys seen) lives in the query's checkpoint, so a copy that
arrives batches later, or after a restart, is still recognised.  Only first
occurrences reach ``foreachBatch``.

The maintained tables are merge-on-read, so a micro-batch costs work in
proportion to its own records, not to the history:

* each batch appends its (caller pair, month) partial totals as its own
  folder ``deltas/batch=<id>``;
* every ``compact_every`` batches the newest base and the deltas after it
  are summed into a new base ``base/upto=<id>``;
* a reader sums the newest complete base and the complete deltas after it,
  and derives the call edges and the monthly volume from those totals.

Every folder is written under a fresh staging path and renamed into place
once complete, and a batch replayed after a failure finds its delta already
published and skips it, so results are exactly once.  Months are plain keys
of the totals, so a record 200 days late simply revises its month.

By default every call key is remembered, so no late record is lost or counted
twice.  With a ``late_limit`` the state is bounded by an event-time watermark on
the parsed start time instead: a key is forgotten once the newest start seen is more
than that past it, and a record that late is dropped.  That suits only sources with a
known lateness and sane clocks.  Starts that no known layout reads carry a NULL
event time; they are never late and their keys are kept.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relgraph.functions.numbers import call_start_time, read_decimal_number, year_month
from relgraph.operators.calls import CALL_KEY, PAIR_KEY, valid_calls
from relgraph.session import dealt
from relgraph.sources import folders as FO
from relgraph.sources.tables import CALL_DETAIL

# How far behind the newest start a record may arrive and still be counted; None: any.
LATE_LIMIT = None
MONTHLY_SCHEMA = ("user_id bigint, people_id string, other_mobile string, yearmonth int, "
                  "cnt bigint, call_time double, timed bigint")


def call_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Call records arriving as Parquet files in ``source_dir``, bound to the call schema."""
    reader = spark.readStream.schema(CALL_DETAIL.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


# Batches between compactions of the appended deltas into a new base.
COMPACT_EVERY = 10
MONTHLY_KEY = [*PAIR_KEY, "yearmonth"]


def _published(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Ids of complete ``<prefix>=<id>`` subfolders of ``folder``, ascending."""
    fs, jpath = FO._fs(spark, folder)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        m = re.fullmatch(prefix + r"=(\d+)", status.getPath().getName())
        if m and FO.is_complete(spark, status.getPath().toString()):
            out.append(int(m.group(1)))
    return sorted(out)


def _sum_totals(parts: list[DataFrame]) -> DataFrame:
    """Adds (pair, month) totals from several folders into one row per key.

    Rows are dealt out by caller pair, so that a roll-up to pairs needs no other shuffle.
    """
    rows = reduce(DataFrame.unionByName, parts)
    return (dealt(rows, rows.count(), *PAIR_KEY).groupBy(*MONTHLY_KEY)
            .agg(F.sum("cnt").alias("cnt"), F.sum("call_time").alias("call_time"), F.sum("timed").alias("timed")))


def _totals_folders(spark: SparkSession, table_dir: str, upto: int | None = None) -> list[str]:
    """The newest complete base and the complete deltas after it (up to batch ``upto``)."""
    root = table_dir.rstrip("/")
    bases = [b for b in _published(spark, f"{root}/base", "upto") if upto is None or b <= upto]
    base = bases[-1] if bases else -1
    deltas = [d for d in _published(spark, f"{root}/deltas", "batch") if d > base and (upto is None or d <= upto)]
    return ([f"{root}/base/upto={base}"] if bases else []) + [f"{root}/deltas/batch={d}" for d in deltas]


def read_monthly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current (pair, month) totals: the newest base plus the deltas appended after it."""
    folders = _totals_folders(spark, table_dir)
    if not folders:
        return spark.createDataFrame([], MONTHLY_SCHEMA)
    return _sum_totals([spark.read.schema(MONTHLY_SCHEMA).parquet(f) for f in folders])


def pair_stats(monthly: DataFrame) -> DataFrame:
    """Call edges from (pair, month) totals."""
    return (monthly.groupBy(*PAIR_KEY)
            .agg(F.sum("cnt").alias("total_cnt"), F.count(F.lit(1)).alias("month_cnt"),
                 F.sum("call_time").alias("call_time"))
            .select("user_id", F.col("people_id").alias("phone"), "other_mobile", "total_cnt", "month_cnt",
                    (F.col("total_cnt") / F.col("month_cnt")).cast("double").alias("month_call_cnt"),
                    (F.col("call_time") / F.lit(3600.0)).alias("month_call_hours")))


def month_volume(monthly: DataFrame) -> DataFrame:
    """Monthly volume from (pair, month) totals."""
    return (monthly.groupBy("yearmonth")
            .agg(F.sum("cnt").cast("bigint").alias("calls"), F.countDistinct("user_id").alias("callers"),
                 F.count(F.lit(1)).alias("pairs"), (F.sum("call_time") / F.lit(3600.0)).alias("hours")))


def _publish(spark: SparkSession, df: DataFrame, root: str, final: str) -> None:
    # A fresh staging folder per attempt: a replayed batch never touches
    # files another attempt wrote.
    staging = f"{root}/_staging/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    FO._rename(spark, staging, final)


def _fold_batch(spark: SparkSession, table_dir: str, batch: DataFrame, batch_id: int,
                compact_every: int = COMPACT_EVERY) -> None:
    root = table_dir.rstrip("/")
    target = f"{root}/deltas/batch={batch_id}"
    if not FO.is_complete(spark, target):
        delta = (batch.select(*PAIR_KEY, year_month("call_start").alias("yearmonth"),
                              read_decimal_number("call_seconds").alias("seconds"))
                 .groupBy(*MONTHLY_KEY)
                 .agg(F.count(F.lit(1)).alias("cnt"), F.sum("seconds").alias("call_time"),
                      F.count("seconds").alias("timed")))
        _publish(spark, delta, root, target)
    base = f"{root}/base/upto={batch_id}"
    if (batch_id + 1) % compact_every == 0 and not FO.is_complete(spark, base):
        folders = _totals_folders(spark, root, upto=batch_id)
        _publish(spark, _sum_totals([spark.read.schema(MONTHLY_SCHEMA).parquet(f) for f in folders]), root, base)


def first_calls(calls: DataFrame, late_limit: str | None = LATE_LIMIT) -> DataFrame:
    """The first copy of every valid call in a call stream; ``late_limit`` bounds the state.

    The event time is a function of ``call_start``, which is part of the call
    key, so adding it to the deduplication key changes nothing but lets the
    watermark expire old keys.  ``late_limit=None`` keeps every key forever,
    which is exact for records arriving in any order, at the price of state
    that grows with the whole history.
    """
    valid = valid_calls(calls).select(*CALL_KEY)
    if late_limit is None:
        return valid.dropDuplicates(CALL_KEY)
    timed = (valid.withColumn("event_time", call_start_time("call_start"))
             .withWatermark("event_time", late_limit))
    return timed.dropDuplicates([*CALL_KEY, "event_time"]).select(*CALL_KEY)


def maintain_call_tables(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True,
                         late_limit: str | None = LATE_LIMIT, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Starts the stream that keeps call edges and monthly volume under ``table_dir``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running.  Restarting with the same ``checkpoint_dir``
    resumes where it stopped, without losing or double-counting calls.
    """
    calls = call_stream(spark, source_dir, files_per_batch)
    firsts = first_calls(calls, late_limit)
    writer = (firsts.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: _fold_batch(spark, table_dir, df, batch_id, compact_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_maintained(spark: SparkSession, table_dir: str, part: str) -> DataFrame:
    """The current ``edges`` (call edges), ``months`` (monthly volume) or ``monthly`` (pair, month) totals."""
    monthly = read_monthly(spark, table_dir)
    if part == "monthly":
        return monthly
    if part == "edges":
        return pair_stats(monthly)
    if part == "months":
        return month_volume(monthly)
    raise ValueError(f"unknown part {part}")


def stream_edge_call(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str,
                     files_per_batch: int | None = None,
                     late_limit: str | None = LATE_LIMIT) -> DataFrame:
    """Runs the call stream over every available file and returns the maintained call edges."""
    query = maintain_call_tables(spark, source_dir, checkpoint_dir, table_dir, files_per_batch,
                                 late_limit=late_limit)
    query.awaitTermination()
    return read_maintained(spark, table_dir, "edges")


def stream_monthly_calls(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str,
                         files_per_batch: int | None = None,
                         late_limit: str | None = LATE_LIMIT) -> DataFrame:
    """Runs the call stream over every available file and returns the maintained monthly volume."""
    query = maintain_call_tables(spark, source_dir, checkpoint_dir, table_dir, files_per_batch,
                                 late_limit=late_limit)
    query.awaitTermination()
    return read_maintained(spark, table_dir, "months")
