"""SQL access: the sources and the derived edge tables under fixed view names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relgraph.plans.jobs import build_edges
from relgraph.sources.tables import Sources

SOURCE_VIEWS = ("register_info", "loan_order", "contact_info", "call_detail")
EDGE_VIEWS = ("edge_custinfo", "edge_order", "edge_contact", "edge_call")


def register_views(spark: SparkSession, sources: Sources) -> DataFrame:
    """Registers the four sources and four edge tables as temporary views.

    Source names keep meaning the sources; the edges get their own names.
    Returns (view, rows) with each view's row count as SQL sees it.
    """
    tables = {name: getattr(sources, name) for name in SOURCE_VIEWS}
    tables.update(build_edges(sources))
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    counts = [(name, spark.sql(f"SELECT count(*) AS n FROM {name}").first()["n"])
              for name in SOURCE_VIEWS + EDGE_VIEWS]
    return spark.createDataFrame(counts, "view string, rows bigint")
