"""CSV folders give back exactly the rows that were written."""

from __future__ import annotations

import pytest

from relgraph.session import scratch_path
from relgraph.sources import folders as FO
from tests.compare import bag

# Values made up to look like layout: padding, line breaks, quotes, marks.
AWKWARD = ["a\r\nb", " 138 ", "138", r"\N", r"\\N", "", None, 'say "hi"', ",", "\\", "x\ry", "\n", "\t", '"', "a\\", '\\"']


@pytest.mark.parametrize("name", ["edge_call", "edge_contact", "edge_custinfo", "vertex_phone"])
def test_folders_keep_every_row_and_value(spark, name):
    spec = FO.FOLDERS[name]
    texts = [AWKWARD[i % len(AWKWARD)] for i in range(1000)]
    row = lambda i: tuple(texts[(i + k) % 1000] if t == "string" else (None if i % 7 == 0 else i if t != "double" else i / 4)
                          for k, (_, t) in enumerate(spec.columns))
    df = spark.createDataFrame([row(i) for i in range(1000)], spec.ddl).coalesce(2)
    root = scratch_path(spark, "awkward")
    counts = FO.write_tables(spark, {name: df}, root)
    back = FO.read_folder(spark, f"{root}/{spec.folder}", spec)
    assert bag(back.collect()) == bag(df.collect())
    assert back.count() == 1000 == counts.first()["rows"]
