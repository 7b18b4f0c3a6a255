"""Contact edges appended as address-book entries arrive.

Each entry yields its edges on its own (the build is a filter, a projection
and an explode), so the stream needs no state: the file sink's commit log and
the query checkpoint make every batch land exactly once, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from relgraph.operators.contacts import edge_contact
from relgraph.sources.folders import FOLDERS
from relgraph.sources.tables import CONTACT_INFO


def contact_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Address-book entries arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(CONTACT_INFO.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def append_contact_edges(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Starts the stream that appends contact edges to Parquet files in ``output_dir``."""
    edges = edge_contact(contact_stream(spark, source_dir, files_per_batch))
    writer = (edges.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", output_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_contact_edges(spark: SparkSession, output_dir: str) -> DataFrame:
    """The appended contact edges; only files the sink committed are read."""
    return spark.read.schema(FOLDERS["edge_contact"].ddl).parquet(output_dir)


def stream_edge_contact(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Runs the contact stream over every available file and returns the appended edges."""
    append_contact_edges(spark, source_dir, checkpoint_dir, output_dir, files_per_batch).awaitTermination()
    return read_contact_edges(spark, output_dir)
