"""Source tables: column contracts and readers that bind columns by name.

Every reader returns the contract's columns in the contract's order, whatever
order or extra columns the stored table has.  Parquet is the default storage;
headed CSV, the format the lending platform exports, is read as text and cast
to the contract types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableSpec:
    """Ordered (name, type) columns; ``optional`` columns may be absent at the source."""

    name: str
    columns: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


REGISTER_INFO = TableSpec("register_info", (
    ("id", "bigint"), ("user_id", "bigint"), ("mobile", "string"), ("city", "string"),
    ("province", "string"), ("cre_dt", "string"), ("updated_at", "string"),
), optional=("province",))
LOAN_ORDER = TableSpec("loan_order", (
    ("id", "bigint"), ("user_id", "bigint"), ("amount", "string"),
    ("create_at", "string"), ("update_at", "string"),
))
CONTACT_INFO = TableSpec("contact_info", (
    ("userid", "string"), ("phones", "string"), ("contact_name", "string"),
    ("contact_phone", "string"), ("createtime", "string"), ("lastmodifytime", "string"),
))
CALL_DETAIL = TableSpec("call_detail", (
    ("user_id", "bigint"), ("people_id", "string"), ("other_mobile", "string"),
    ("other_address", "string"), ("call_start", "string"), ("call_seconds", "string"),
    ("call_type", "string"), ("call_address", "string"), ("address", "string"),
    ("reciprocal_in", "string"),
))
NODE_STORE = TableSpec("node_store", (
    ("id", "string"), ("label", "string"), ("number", "string"), ("create_time", "bigint"),
))

SOURCES = (REGISTER_INFO, LOAN_ORDER, CONTACT_INFO, CALL_DETAIL)
# File names the platform's CSV export uses for each source table.
CSV_EXPORT_NAMES = {
    "register_info": "registerInfo",
    "loan_order": "loanOrder",
    "contact_info": "contactInfo",
    "call_detail": "callDetail",
}


class MissingColumnsError(ValueError):
    """A source lacks columns its contract requires."""


def bind(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the contract's columns by name, in order, cast to their types.

    Optional columns that are absent become typed NULLs; extra columns are
    dropped.  Numbers stored as text are read with ``try_cast`` so junk gives
    NULL instead of failing the job.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in spec.names if c.lower() not in present and c not in spec.optional]
    if missing:
        raise MissingColumnsError(f"{spec.name} lacks columns {missing}; has {df.columns}")
    types = dict(df.dtypes)
    out = []
    for name, typ in spec.columns:
        source = present.get(name.lower())
        if source is None:
            out.append(F.lit(None).cast(typ).alias(name))
        elif types[source] == typ:
            out.append(F.col(source).alias(name))
        else:
            out.append(F.col(source).try_cast(typ).alias(name))
    return df.select(*out)


def read_source(spark: SparkSession, path: str, spec: TableSpec, fmt: str = "parquet") -> DataFrame:
    """Read one source table from ``path`` and bind it to ``spec``.

    ``fmt`` is ``parquet`` or ``csv``.  CSV is read with its header, every field
    as text and no schema inference, keeping comma lists, quotes and UTF-8 names.
    """
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("multiLine", True)
               .option("encoding", "UTF-8").option("escape", '"').csv(path))
    else:
        raw = spark.read.format(fmt).load(path)
    return bind(raw, spec)


def table_path(root: str, name: str) -> str:
    """Location of a Parquet table named ``name`` under a folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_register_info(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Registrations by column name, with or without the optional province column."""
    return read_source(spark, path, REGISTER_INFO, fmt)


def scan_loan_order(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Loan orders by column name; amount stays text."""
    return read_source(spark, path, LOAN_ORDER, fmt)


def scan_contact_info(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Address-book entries by column name; phone lists and names are kept whole."""
    return read_source(spark, path, CONTACT_INFO, fmt)


def scan_call_detail(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Call records by column name, untrimmed."""
    return read_source(spark, path, CALL_DETAIL, fmt)


def scan_node_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Nodes stored by an earlier graph load."""
    return read_source(spark, path, NODE_STORE, fmt)


@dataclass(frozen=True)
class Sources:
    """The four source tables of one build."""

    register_info: DataFrame
    loan_order: DataFrame
    contact_info: DataFrame
    call_detail: DataFrame


def read_sources(spark: SparkSession, root: str, fmt: str = "parquet") -> Sources:
    """All four sources from ``root``: ``<name>.parquet`` or, for CSV, the export names."""
    def path(spec: TableSpec) -> str:
        if fmt == "csv":
            return f"{root.rstrip('/')}/{CSV_EXPORT_NAMES[spec.name]}"
        return table_path(root, spec.name)

    return Sources(
        register_info=read_source(spark, path(REGISTER_INFO), REGISTER_INFO, fmt),
        loan_order=read_source(spark, path(LOAN_ORDER), LOAN_ORDER, fmt),
        contact_info=read_source(spark, path(CONTACT_INFO), CONTACT_INFO, fmt),
        call_detail=read_source(spark, path(CALL_DETAIL), CALL_DETAIL, fmt),
    )
