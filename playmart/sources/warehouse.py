"""The warehouse on disk: plain Parquet tables in one folder for each load.

Layout under a warehouse root (any Hadoop-compatible URI)::

    <root>/<number>-<batch>/whole/<table>/    the table as this load leaves it
    <root>/<number>-<batch>/more/<table>/     rows that this load adds to the table
    <root>/<number>-<batch>/_SUCCESS          written last; the load counts from then on

Each table folder is an ordinary Parquet table that any job can open by its path.
A table consists of its last whole folder and all later additions.  Readers
ignore a load without its success file, so all tables of a load change together
and a stopped load leaves nothing to be read.  Data is never changed in place.
Loads come one after another: run one job at a time that writes to a root.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from playmart import schemas
from playmart.sources.storage import glob_paths, remove_folder, write_text_file

COUNTS = StructType(
    [StructField("table_name", StringType()), StructField("row_count", LongType())]
)


def write_table(
    df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None
) -> int:
    """Write ``df`` as Parquet to ``path`` and return its row count.

    The count is an observed metric of the write, so the data is not scanned again.
    """
    rows = Observation(f"rows_{uuid.uuid4().hex}")
    writer = df.observe(rows, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(rows.get.get("rows", 0))


def counts_frame(spark: SparkSession, rows: Mapping[str, int]) -> DataFrame:
    """(table_name, row_count) rows in warehouse table order."""
    ordered = [(t, int(rows[t])) for t in schemas.TABLE_NAMES if t in rows]
    return spark.createDataFrame(ordered, COUNTS)


def _in_table_order(name: str, df: DataFrame) -> DataFrame:
    """``df`` with the declared column order of a warehouse table; others as given."""
    schema = schemas.WAREHOUSE.get(name)
    return df.select(*schema.names) if schema is not None else df


def _tail(path: str, parts: int, drop: int = 0) -> str:
    """The last ``parts`` names of a path, without the ``drop`` last of them."""
    names = path.split("/")
    return "/".join(names[len(names) - parts : len(names) - drop])


class Warehouse:
    """The tables under a root, and new loads into them.

    ``base`` names Parquet tables of an earlier warehouse by their paths.  Loads
    build on them; they are read, never written.
    """

    def __init__(self, spark: SparkSession, root, base: Mapping[str, str] | None = None) -> None:
        self.spark = spark
        self.root = os.fspath(root).rstrip("/")
        self.base = dict(base or {})
        # Table folders that this object has written, with the time of each.
        self._made: dict[str, float] = {}

    # -- reading -----------------------------------------------------------
    def folders(self) -> dict[str, list[str]]:
        """The data folders of every table, oldest first."""
        complete = {_tail(path, 2, 1) for path in glob_paths(self.spark, f"{self.root}/*/_SUCCESS")}
        found = {name: [path] for name, path in self.base.items()}
        for path in sorted(glob_paths(self.spark, f"{self.root}/*/{{whole,more}}/*")):
            load, kind, name = _tail(path, 3).split("/")
            if load in complete:
                found[name] = [*(found.get(name, []) if kind == "more" else []), path]
        return found

    def exists(self) -> bool:
        """Whether the root holds all five tables."""
        return set(schemas.TABLE_NAMES) <= set(self.folders())

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        schema = schemas.WAREHOUSE.get(name)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def table(self, name: str) -> DataFrame:
        """One table, read with its declared schema."""
        paths = self.folders().get(name)
        if not paths:
            raise FileNotFoundError(f"warehouse {self.root} has no table {name}")
        return self._read(name, paths)

    def table_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Table ``name``, or an empty frame of ``schema`` if nothing was written yet."""
        paths = self.folders().get(name)
        return self._read(name, paths) if paths else self.spark.createDataFrame([], schema)

    def tables(self) -> dict[str, DataFrame]:
        """All five tables as the same load left them."""
        found = self.folders()
        missing = [name for name in schemas.TABLE_NAMES if name not in found]
        if missing:
            raise FileNotFoundError(f"warehouse {self.root} has no {', '.join(missing)}")
        return {name: self._read(name, found[name]) for name in schemas.TABLE_NAMES}

    def row_counts(self) -> dict[str, int]:
        """Rows of each of the five tables, counted from the files' footers."""
        return {name: df.count() for name, df in self.tables().items()}

    def highest(self, name: str, column: str) -> int:
        """The highest value of a column whose values grow from load to load; 0 without any."""
        for path in reversed(self.folders().get(name, [])):
            value = self._read(name, [path]).agg(F.max(column)).first()[0]
            if value is not None:
                return int(value)
        return 0

    # -- loading -----------------------------------------------------------
    @staticmethod
    def _key(batch: str) -> str:
        return hashlib.sha256(batch.encode()).hexdigest()[:24]

    def has(self, batch: str) -> bool:
        """Whether a batch is loaded and some of its data still in use.

        A full refresh replaces all data, so earlier batches can be loaded again.
        """
        used = (_tail(path, 3, 2) for paths in self.folders().values() for path in paths)
        return any(load.endswith(f"-{self._key(batch)}") for load in used)

    def _place(self, batch: str) -> str:
        """Where to load a batch: the folder of its stopped load, or a new one.

        Tables that the stopped load finished are kept.  If it left part of a
        table, or if another load came after it, all is written anew.
        """
        loads = sorted(_tail(path, 1) for path in glob_paths(self.spark, f"{self.root}/*-*"))
        last = loads[-1] if loads else "0-"
        folder = f"{self.root}/{last}"
        if last.endswith(f"-{self._key(batch)}") and not glob_paths(self.spark, f"{folder}/_SUCCESS"):
            begun = {_tail(path, 3, 1) for path in glob_paths(self.spark, f"{folder}/*/*/[^_.]*")}
            if begun <= self._finished(folder):
                return folder
        return f"{self.root}/{int(last.split('-')[0]) + 1:012d}-{self._key(batch)}"

    def _finished(self, folder: str) -> set[str]:
        """The tables of a load, as whole/<table> or more/<table>, that are written to the end."""
        return {_tail(path, 3, 1) for path in glob_paths(self.spark, f"{folder}/*/*/_SUCCESS")}

    def load(
        self,
        batch: str,
        whole: Mapping[str, DataFrame] | None = None,
        more: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, int] | None:
        """Replace the tables in ``whole`` and add to those in ``more``, all at once.

        Returns the rows written for each table, or None, without any change, if
        ``batch`` is loaded already.  The tables are written at the same time, so
        small ones do not wait for large ones.
        """
        if self.has(batch):
            return None
        folder = self._place(batch)
        finished = self._finished(folder)
        parts = {f"whole/{name}": df for name, df in (whole or {}).items()}
        parts |= {f"more/{name}": df for name, df in (more or {}).items()}

        def write(part: str) -> int:
            path = f"{folder}/{part}"
            if part in finished:
                return self.spark.read.parquet(path).count()
            self._made[path] = time.time()
            schema = schemas.WAREHOUSE.get(_tail(part, 1))
            df = parts[part]
            return write_table(df.select(*schema.names) if schema is not None else df, path, "append")

        with ThreadPoolExecutor(max_workers=len(parts)) as pool:
            rows = dict(zip((_tail(part, 1) for part in parts), pool.map(write, parts), strict=True))
        write_text_file(self.spark, f"{folder}/_SUCCESS", "")
        return rows

    def stored(self, name: str) -> list[str]:
        """All data folders kept for a table, in use or not."""
        return glob_paths(self.spark, f"{self.root}/*/*/{name}")

    def remove_replaced(self, keep_seconds: float = 0) -> list[str]:
        """Delete table folders that this object wrote and no table uses any more.

        Folders younger than ``keep_seconds`` stay, for readers that opened the
        tables before.  Folders that others wrote are never touched.
        """
        used = {_tail(path, 3) for paths in self.folders().values() for path in paths}
        oldest = time.time() - keep_seconds
        gone = [path for path, made in self._made.items() if _tail(path, 3) not in used and made <= oldest]
        for path in gone:
            remove_folder(self.spark, path)
            del self._made[path]
        return gone


def load_warehouse(spark: SparkSession, root) -> dict[str, DataFrame]:
    """The five tables of the live build under ``root``."""
    return Warehouse(spark, root).tables()


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose each table to SQL under its own name (session-scoped temp views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def publish_views(wh: Warehouse, database: str) -> None:
    """Let SQL find the live tables as ``database``.<name>; call it again after a new build.

    Each name is a view over the table's data folders with the declared columns.
    Replacing a view is one step in the catalog, so a query finds the old table
    or the new one.
    """
    wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    found = wh.folders()
    for name in schemas.TABLE_NAMES:
        columns = ", ".join(f"`{c}`" for c in schemas.WAREHOUSE[name].names)
        parts = [f"SELECT {columns} FROM parquet.`{path}`" for path in found[name]]
        wh.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {' UNION ALL '.join(parts)}")


# -- declared tables -------------------------------------------------------

COLUMN_DEFINITIONS = StructType(
    [
        StructField("table_name", StringType()),
        StructField("position", IntegerType()),
        StructField("column_name", StringType()),
        StructField("data_type", StringType()),
        StructField("not_null", BooleanType()),
    ]
)


def _ddl(name: str) -> str:
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schemas.WAREHOUSE[name]
    )
    return cols


def schema_mismatches(name: str, stored: StructType) -> list[str]:
    """Differences between a stored table's schema and the declared one (empty if none)."""
    declared = schemas.WAREHOUSE[name]
    found = {f.name: f.dataType for f in stored}
    problems = []
    for field in declared:
        if field.name not in found:
            problems.append(f"{name}.{field.name} is missing")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{name}.{field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def create_warehouse_tables(
    spark: SparkSession, location, database: str | None = None
) -> DataFrame:
    """Declare the five typed tables over ``location``/<table>, only where absent.

    Each is a Parquet data-source table in the session catalog.  Running it
    again leaves existing tables and their data as they are.  Returns one row
    per column with its declared type and whether the schema requires it to be
    non-null (Parquet tables cannot enforce that; the audits check it).
    """
    location = os.fspath(location).rstrip("/")
    prefix = f"`{database}`." if database else ""
    if database:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}/_catalog/{database}.db'"
        )
    for name in schemas.TABLE_NAMES:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {prefix}`{name}` ({_ddl(name)}) "
            f"USING parquet LOCATION '{location}/{name}'"
        )
    rows = []
    for name in schemas.TABLE_NAMES:
        required = schemas.not_null_columns(name)
        declared = spark.table(f"{prefix}`{name}`").schema
        for pos, field in enumerate(declared, start=1):
            rows.append(
                (name, pos, field.name, field.dataType.simpleString(), field.name in required)
            )
    return spark.createDataFrame(rows, COLUMN_DEFINITIONS)
