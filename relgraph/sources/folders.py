"""Headerless CSV folders for edge and vertex tables, published whole.

A table is written into a staging folder under the output root and then
renamed into place, so readers never see half of a table: a folder at the
final path always holds a complete table with Spark's ``_SUCCESS`` marker.
A folder that is replaced is moved into the run's staging area rather than
deleted, so nothing outside this run's own files is ever removed.

Putting tables in place takes several renames.  They are written down before the
first of them, and whoever writes under the same root next carries out what a
stopped run left undone, so no table is lost or half replaced for good.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Field written for SQL NULL, so that an empty string survives a round trip.
NULL_MARK = r"\N"
# Text that is the mark, or the mark after further backslashes, is written with one backslash more.
MARK_LIKE = r"^\\+N$"
# Quoted fields keep white space and line breaks of any kind; rows always end in a line feed.
EXACT_TEXT = {"encoding": "UTF-8", "lineSep": "\n", "escape": '"', "quote": '"',
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CORRUPT = "_corrupt_record"


@dataclass(frozen=True)
class FolderSpec:
    """A headerless CSV table: its folder under the root and its fields in order."""

    name: str
    folder: str
    columns: tuple[tuple[str, str], ...]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


EDGE_FOLDERS = (
    FolderSpec("edge_custinfo", "edge/edge_userid_phone_custinfo", (("userid", "bigint"), ("phone", "string"))),
    FolderSpec("edge_order", "edge/edge_userid_orderid_loan", (("userid", "bigint"), ("orderid", "bigint"))),
    FolderSpec("edge_contact", "edge/edge_phone_phone_contact", (
        ("phone", "string"), ("contact_phone", "string"), ("user_id", "bigint"), ("createtime", "string"),
        ("lastmodifytime", "string"), ("contact_name", "string"), ("relation", "int"))),
    FolderSpec("edge_call", "edge/edge_phone_phone_call", (
        ("user_id", "bigint"), ("phone", "string"), ("other_mobile", "string"), ("total_cnt", "bigint"),
        ("month_cnt", "bigint"), ("month_call_cnt", "double"), ("month_call_hours", "double"))),
)
VERTEX_FOLDERS = (
    FolderSpec("vertex_userid", "vertex/userid", (("userid", "bigint"),)),
    FolderSpec("vertex_orderid", "vertex/orderid", (("orderid", "bigint"),)),
    FolderSpec("vertex_phone", "vertex/phone", (("phone", "string"),)),
)
FOLDERS = {spec.name: spec for spec in EDGE_FOLDERS + VERTEX_FOLDERS}


def _texts(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if f.dataType.simpleString() == "string"]


def guard_marks(df: DataFrame) -> DataFrame:
    """Text equal to the null mark made distinguishable from it."""
    return df.withColumns({c: F.when(F.col(c).rlike(MARK_LIKE), F.concat(F.lit("\\"), c)).otherwise(F.col(c))
                           for c in _texts(df)})


def unguard_marks(df: DataFrame) -> DataFrame:
    """Undoes ``guard_marks`` after reading."""
    return df.withColumns({c: F.when(F.col(c).rlike(MARK_LIKE), F.substr(c, F.lit(2))).otherwise(F.col(c))
                           for c in _texts(df) if c != CORRUPT})


class OutputExistsError(FileExistsError):
    """An output folder exists and the save mode does not allow replacing it."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write committed (it has ``_SUCCESS``)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes ``path`` recursively; only for a folder the caller made in this run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    if not fs.exists(jdst.getParent()):
        fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def _listing(root: str) -> str:
    return f"{root.rstrip('/')}/_staging/moves"


def was_moved(spark: SparkSession, root: str, name: str) -> bool:
    """Whether the moves of this name were written down, and so are or will be carried out."""
    return any(exists(spark, f"{_listing(root)}/{name}.{state}") for state in ("open", "done"))


def move_together(spark: SparkSession, root: str, moves: list[tuple[str, str]], name: str | None = None) -> None:
    """Carries out all ``moves`` (from, to), even if this run stops half-way.

    The list becomes valid by one rename; before that nothing has moved, after it ``finish_moves`` can do the rest.
    """
    path = f"{_listing(root)}/{name or uuid.uuid4().hex}"
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    fs, jpath = _fs(spark, draft)
    out = fs.create(jpath, False)
    out.write(bytearray(json.dumps(moves).encode()))
    out.close()
    _rename(spark, draft, f"{path}.open")
    _carry_out(spark, path)


def _carry_out(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, f"{path}.open")
    stream = fs.open(jpath)
    text = bytes(stream.readAllBytes()).decode()
    stream.close()
    for source, target in json.loads(text):
        # What was moved before a stop is no longer at its source.
        if exists(spark, source) and not exists(spark, target):
            _rename(spark, source, target)
    _rename(spark, f"{path}.open", f"{path}.done")


def finish_moves(spark: SparkSession, root: str) -> None:
    """Carries out the moves under ``root`` that a stopped run wrote down but did not finish."""
    fs, jpath = _fs(spark, _listing(root))
    if fs.exists(jpath):
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.endswith(".open"):
                _carry_out(spark, f"{_listing(root)}/{name.removesuffix('.open')}")


class Publisher:
    """Writes tables under ``root`` through one staging folder per run.

    Only one run at a time may write under a root.  A new one first finishes what a stopped one had begun to put in place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_dir = f"{self.root}/_staging/run-{uuid.uuid4().hex}"
        finish_moves(spark, self.root)

    def final_path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def staged_path(self, folder: str) -> str:
        return f"{self.run_dir}/new/{folder}"

    def stage(self, df: DataFrame, folder: str, header: bool = False, null_mark: str = NULL_MARK,
              compression: str = "none") -> str:
        """Writes ``df`` as CSV to the staging folder of this run."""
        if null_mark == NULL_MARK:
            df = guard_marks(df)
        staged = self.staged_path(folder)
        (df.write.mode("errorifexists").options(**EXACT_TEXT).option("header", header).option("nullValue", null_mark)
         .csv(staged, compression=compression))
        return staged

    def write(self, df: DataFrame, folder: str, header: bool = False, null_mark: str = NULL_MARK,
              compression: str = "none") -> str:
        """Writes ``df`` as CSV to a staging folder and moves it to ``folder`` when complete.

        An existing folder at the destination is moved into this run's
        staging area first.
        """
        self.stage(df, folder, header, null_mark, compression)
        return self._publish(folder)

    def write_parquet(self, df: DataFrame, folder: str) -> str:
        """Like ``write``, as Parquet."""
        df.write.mode("errorifexists").parquet(self.staged_path(folder))
        return self._publish(folder)

    def replacing(self, folder: str) -> list[tuple[str, str]]:
        """The moves that put the staged ``folder`` in the place of the published one."""
        final = self.final_path(folder)
        away = [(final, f"{self.run_dir}/replaced/{folder}")] if exists(self.spark, final) else []
        return [*away, (self.staged_path(folder), final)]

    def adding(self, folder: str) -> list[tuple[str, str]]:
        """The moves that add the part files of the staged ``folder`` to the published one.

        Part files carry the id of the job that wrote them, so names never meet.
        """
        staged = self.staged_path(folder)
        fs, jpath = _fs(self.spark, staged)
        base = fs.makeQualified(jpath).toString()
        files, moves = fs.listFiles(jpath, True), []
        while files.hasNext():
            found = files.next().getPath()
            if found.getName().startswith("part-"):
                inner = found.toString().removeprefix(base).lstrip("/")
                moves.append((f"{staged}/{inner}", f"{self.final_path(folder)}/{inner}"))
        return moves

    def _publish(self, folder: str) -> str:
        move_together(self.spark, self.root, self.replacing(folder))
        return self.final_path(folder)

    def stage_all(self, parts: list[tuple[DataFrame, str]]) -> None:
        """Stages several independent tables at once, one Spark job each."""
        with ThreadPoolExecutor(max_workers=len(parts)) as pool:
            for future in [pool.submit(self.stage, df, folder) for df, folder in parts]:
                future.result()

    def write_all(self, parts: list[tuple[DataFrame, str]], header: bool = False,
                  null_mark: str = NULL_MARK, compression: str = "none") -> list[str]:
        """Writes several independent tables at once, one Spark job each.

        The jobs are submitted together, so a small table runs in the slots a
        large one leaves idle instead of waiting behind it.  Each table is
        still staged and moved into place on its own.
        """
        if not parts:
            return []
        with ThreadPoolExecutor(max_workers=len(parts)) as pool:
            futures = [pool.submit(self.write, df, folder, header, null_mark, compression) for df, folder in parts]
            return [f.result() for f in futures]


def check_absent(spark: SparkSession, root: str, folders: list[str]) -> None:
    """Raises ``OutputExistsError`` if any of ``folders`` exists under ``root``."""
    present = [f for f in folders if exists(spark, f"{root.rstrip('/')}/{f}")]
    if present:
        raise OutputExistsError(f"outputs exist under {root}: {present}; pass mode='overwrite' to replace")


def read_folder(spark: SparkSession, path: str, spec: FolderSpec, keep_corrupt: bool = False) -> DataFrame:
    """Reads a headerless CSV folder by field position with the spec's types.

    Every data part file is read; Spark skips ``_SUCCESS`` and hidden checksum
    files.  ``NULL_MARK`` fields become NULL and empty fields stay empty
    strings.  With ``keep_corrupt``, a ``_corrupt_record`` column holds the raw
    line of rows whose field count or types do not fit.
    """
    ddl = spec.ddl + (f", {CORRUPT} string" if keep_corrupt else "")
    reader = (spark.read.schema(ddl).option("header", False).option("nullValue", NULL_MARK)
              .options(**EXACT_TEXT).option("emptyValue", "").option("multiLine", True).option("mode", "PERMISSIVE"))
    if keep_corrupt:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
    return unguard_marks(reader.csv(path))


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, mode: str = "errorifexists",
                 publisher: Publisher | None = None) -> DataFrame:
    """Writes named edge or vertex tables to their folders; returns (table, rows).

    ``mode`` is ``errorifexists`` (fail before writing if any folder exists)
    or ``overwrite``.  Row counts are read back from the published folders.
    """
    specs = [FOLDERS[name] for name in tables]
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError(f"unknown mode {mode}")
    if mode == "errorifexists":
        check_absent(spark, root, [s.folder for s in specs])
    pub = publisher or Publisher(spark, root)
    pub.write_all([(tables[spec.name].select(*[c for c, _ in spec.columns]), spec.folder) for spec in specs])
    return folder_counts(spark, root, specs)


def read_back_counts(spark: SparkSession, root: str, specs, names: list[str]) -> DataFrame:
    """(table, rows) read back from the published folders of ``specs``, labelled by ``names``.

    The per-folder counts are one union, so all folders are counted by a
    single Spark job.
    """
    parts = [read_folder(spark, f"{root.rstrip('/')}/{spec.folder}", spec)
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for spec, name in zip(specs, names)]
    rows = {r["table"]: r["rows"] for r in reduce(DataFrame.unionByName, parts).collect()}
    return spark.createDataFrame([(name, rows[name]) for name in names], "table string, rows bigint")


def folder_counts(spark: SparkSession, root: str, specs) -> DataFrame:
    """One row per folder: table = folder name, rows = rows read back."""
    return read_back_counts(spark, root, specs, [spec.folder.split("/")[-1] for spec in specs])


def write_edge_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                      mode: str = "errorifexists") -> DataFrame:
    """Writes edge_custinfo, edge_order, edge_contact and edge_call under ``root``/edge."""
    return write_tables(spark, tables, root, mode)


def write_vertex_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                        mode: str = "errorifexists") -> DataFrame:
    """Writes vertex_userid, vertex_orderid and vertex_phone under ``root``/vertex."""
    return write_tables(spark, tables, root, mode)


def read_vertex_tables(spark: SparkSession, root: str) -> DataFrame:
    """All three vertex folders as (label, number), numbers as decimal text."""
    from relgraph.operators.graph import ORDERID, PHONE, USERID

    labels = {"vertex_userid": USERID, "vertex_orderid": ORDERID, "vertex_phone": PHONE}
    out = None
    for spec in VERTEX_FOLDERS:
        df = read_folder(spark, f"{root.rstrip('/')}/{spec.folder}", spec)
        part = df.select(F.lit(labels[spec.name]).alias("label"), F.col(df.columns[0]).cast("string").alias("number"))
        out = part if out is None else out.unionByName(part)
    return out


def read_edge_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One edge folder read back by position with its query's types."""
    spec = FOLDERS[name]
    return read_folder(spark, f"{root.rstrip('/')}/{spec.folder}", spec)


def read_edge_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per edge folder: rows read and rows whose fields do not fit the types."""
    rows = []
    for spec in EDGE_FOLDERS:
        df = read_folder(spark, f"{root.rstrip('/')}/{spec.folder}", spec, keep_corrupt=True).cache()
        stats = df.agg(F.count(F.lit(1)).alias("n"), F.count(CORRUPT).alias("bad")).first()
        df.unpersist()
        rows.append((spec.folder.split("/")[-1], stats["n"], stats["bad"]))
    return spark.createDataFrame(rows, "table string, rows bigint, bad_rows bigint")
