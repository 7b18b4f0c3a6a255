"""Deduplication state of the call stream: repeats across batches, late rows and the late limit."""

from __future__ import annotations

import tempfile

from relgraph import session
from relgraph.sources.tables import CALL_DETAIL
from relgraph.streaming import calls as SC

A, B = "13800000001", "13900000002"


def call(user, start, seconds="60"):
    return (user, A, B, "x", start, seconds, "0", "x", "x", "x")


def write_batch(spark, folder, rows, n):
    spark.createDataFrame(rows, CALL_DETAIL.ddl).coalesce(1).write.parquet(f"{folder}/b{n}")


def run_batches(spark, batches, late_limit):
    """Feeds each list of rows as its own micro-batch and returns the first calls emitted."""
    source = tempfile.mkdtemp(prefix="relgraph-src-")
    out = tempfile.mkdtemp(prefix="relgraph-out-")
    ckpt = tempfile.mkdtemp(prefix="relgraph-ckpt-")
    reader = spark.readStream.schema(CALL_DETAIL.ddl).option("recursiveFileLookup", True)
    firsts = SC.first_calls(reader.parquet(source), late_limit)
    query = (firsts.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
             .outputMode("append").start())
    try:
        for n, rows in enumerate(batches):
            write_batch(spark, source, rows, n)
            query.processAllAvailable()
    finally:
        query.stop()
    return sorted((r.user_id, r.call_start) for r in spark.read.parquet(out).collect())


def test_repeats_in_later_batches_count_once(spark):
    got = run_batches(spark, [[call(1, "2024-05-01 10:00:00"), call(2, None)],
                              [call(1, "2024-05-01 10:00:00"), call(2, None), call(3, "unknown")],
                              [call(3, "unknown")]], SC.LATE_LIMIT)
    assert got == [(1, "2024-05-01 10:00:00"), (2, None), (3, "unknown")]


def test_rows_within_the_limit_are_kept_and_later_ones_dropped(spark):
    got = run_batches(spark, [[call(1, "2024-12-01 00:00:00")],
                              [call(2, "2024-06-01 00:00:00")],
                              [call(3, "2023-06-01 00:00:00")]], "200 days")
    # 183 days behind the newest start is kept; 549 days behind is past the limit.
    assert got == [(1, "2024-12-01 00:00:00"), (2, "2024-06-01 00:00:00")]


def test_unbounded_state_keeps_every_row(spark):
    got = run_batches(spark, [[call(1, "2024-12-01 00:00:00")],
                              [call(3, "2023-06-01 00:00:00")]], None)
    assert got == [(1, "2024-12-01 00:00:00"), (3, "2023-06-01 00:00:00")]


def test_appended_deltas_and_compacted_bases_equal_the_batch_build(spark):
    from relgraph.operators import calls as C
    from relgraph.sources import folders as FO

    # Made-up call records: repeats across batches, a missing own number,
    # unreadable durations and a late month.
    batches = [
        [call(1, "2024-05-01 10:00:00"), call(1, "2024-05-02 10:00:00", "x")],
        [call(1, "2024-05-01 10:00:00"), call(2, "2024-06-01 09:00:00", "30")],
        [call(2, "2024-01-15 09:00:00", "45"), call(3, "unknown", "7")],
        [call(3, "unknown", "7"), call(1, "2024-06-03 11:00:00", "15")],
        [(4, None, B, "x", "2024-06-04 11:00:00", "5", "1", "x", "x", "x")],
    ]
    source = tempfile.mkdtemp(prefix="relgraph-src-")
    for n, rows in enumerate(batches):
        write_batch(spark, source, rows, n)
    fs, _ = FO._fs(spark, source)
    for n in range(len(batches)):
        for status in fs.listStatus(FO._fs(spark, f"{source}/b{n}")[1]):
            fs.setTimes(status.getPath(), 1_700_000_000_000 + 1000 * n, -1)
    table = tempfile.mkdtemp(prefix="relgraph-table-")
    ckpt = tempfile.mkdtemp(prefix="relgraph-ckpt-")
    query = SC.maintain_call_tables(spark, f"{source}/b*", ckpt, table, files_per_batch=1, compact_every=2)
    query.awaitTermination()
    # Spark may add a batch without data to move the watermark; it appends an empty delta.
    deltas = SC._published(spark, f"{table}/deltas", "batch")
    assert deltas == list(range(len(deltas))) and len(deltas) >= len(batches)
    assert SC._published(spark, f"{table}/base", "upto") == [b for b in deltas if b % 2 == 1]
    everything = spark.createDataFrame([r for rows in batches for r in rows], CALL_DETAIL.ddl)
    got = sorted(map(tuple, SC.read_maintained(spark, table, "edges").collect()), key=repr)
    assert got == sorted(map(tuple, C.edge_call(everything).collect()), key=repr)
    months = sorted(map(tuple, SC.read_maintained(spark, table, "months").collect()), key=repr)
    assert months == sorted(map(tuple, C.monthly_call_volume(everything).collect()), key=repr)


def test_totals_of_more_rows_are_summed_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_TASK", 10)
    part = spark.range(500).selectExpr("id % 50 user_id", "'13900000000' people_id", "'13811112222' other_mobile", "202301 yearmonth",
                                       "1L cnt", "2D call_time", "1L timed")
    summed = SC._sum_totals([part, part])
    assert summed.rdd.getNumPartitions() == 100
    assert summed.groupBy("cnt", "call_time", "timed").count().collect() == [(20, 40.0, 20, 50)]
