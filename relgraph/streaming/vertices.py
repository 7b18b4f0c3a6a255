"""Phone vertices emitted once, in the batch that first reveals them.

Registrations, address-book entries and call records arrive on three
streams.  Each row is turned into the phones its edges would reveal, the
streams are unioned and Structured Streaming's deduplication (its state, the
phones seen so far, kept in the checkpoint) lets only first sightings through
to an append-only file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relgraph.operators.calls import valid_calls
from relgraph.operators.contacts import edge_contact
from relgraph.operators.edges import edge_custinfo
from relgraph.sources.tables import CALL_DETAIL, CONTACT_INFO, REGISTER_INFO, TableSpec


def _stream(spark: SparkSession, source_dir: str, spec: TableSpec, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(spec.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def revealed_phones(register_info: DataFrame, contact_info: DataFrame, call_detail: DataFrame) -> DataFrame:
    """Phones at the ends of the edges each source row yields, one row per end."""
    reg = edge_custinfo(register_info).select("phone")
    con = edge_contact(contact_info).select(F.explode(F.array("phone", "contact_phone")).alias("phone"))
    cal = valid_calls(call_detail).select(F.explode(F.array("people_id", "other_mobile")).alias("phone"))
    return reg.unionByName(con).unionByName(cal)


def emit_phone_vertices(spark: SparkSession, register_dir: str, contact_dir: str, call_dir: str,
                        checkpoint_dir: str, output_dir: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Starts the stream that appends each newly seen phone to ``output_dir``."""
    phones = revealed_phones(_stream(spark, register_dir, REGISTER_INFO, files_per_batch),
                             _stream(spark, contact_dir, CONTACT_INFO, files_per_batch),
                             _stream(spark, call_dir, CALL_DETAIL, files_per_batch))
    firsts = phones.dropDuplicates(["phone"])
    writer = (firsts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", output_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_vertex_phone(spark: SparkSession, register_dir: str, contact_dir: str, call_dir: str,
                        checkpoint_dir: str, output_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Runs the three streams over every available file and returns the emitted phones."""
    emit_phone_vertices(spark, register_dir, contact_dir, call_dir, checkpoint_dir, output_dir,
                        files_per_batch).awaitTermination()
    return spark.read.schema("phone string").parquet(output_dir)
