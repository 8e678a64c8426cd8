"""Prepare the warehouse tables for a database that enforces the declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas
from playmart.sources.storage import shared_dir
from playmart.sources.warehouse import write_table

# Up to so many rejected rows or repeated keys are sent to every task.
SENT_ROWS = 1_000_000


def broken_rule(table: str) -> Column:
    """The first declared rule that a row breaks by itself, as 'column: rule', or null."""
    key = schemas.PRIMARY_KEYS[table]
    checks = [(F.col(c).isNull(), f"{c}: not_null") for c in (key, *schemas.NOT_NULL[table])]
    checks += [(F.length(c) > n, f"{c}: max_length_{n}") for t, c, n in schemas.MAX_LENGTHS if t == table]
    checks += [
        (~F.col(c).between(schemas.INT32_MIN, schemas.INT32_MAX), f"{c}: int32_range")
        for t, c in schemas.INT32_COLUMNS
        if t == table
    ]
    return F.coalesce(*[F.when(broken, F.lit(rule)) for broken, rule in checks])


def _rejected_by_others(name: str, stored: DataFrame, split: Mapping[str, DataFrame]) -> DataFrame:
    """(_row, _rule): rows that break no rule by themselves, but refer to no accepted row or repeat a key."""
    shared_dir(stored.sparkSession)
    key = schemas.PRIMARY_KEYS[name]
    good = stored.where("broken_rule is null")
    rejected = stored.sparkSession.createDataFrame([], "_row bigint, _rule string")
    for _, column, other, other_key in (f for f in schemas.FOREIGN_KEYS if f[0] == name):
        accepted = split[other].where("accepted").select(F.col(other_key).alias("_key"))
        lost = good.select("_row", column).join(accepted, F.col(column) == F.col("_key"), "left_anti")
        rejected = rejected.unionAll(lost.select("_row", F.lit(f"{column}: foreign_key")))
    # The rule named first counts for a row that breaks several.
    order = F.array_position(F.array(*[F.lit(f"{f[1]}: foreign_key") for f in schemas.FOREIGN_KEYS]), F.col("_rule"))
    rejected = _sent_if_few(rejected.groupBy("_row").agg(F.min_by("_rule", order).alias("_rule")))
    good = good.select("_row", key).join(rejected, "_row", "left_anti")
    repeated = good.groupBy(key).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    surplus = good.join(_sent_if_few(repeated), key).where("_row <> _first")
    return _sent_if_few(rejected.unionAll(surplus.select("_row", F.lit(f"{key}: primary_key"))))


def _sent_if_few(found: DataFrame) -> DataFrame:
    """The same rows, sent to every task if they are few, so that the table they are looked up for stays in place."""
    found = found.checkpoint()
    return F.broadcast(found) if found.count() <= SENT_ROWS else found


def split_for_database(tables: Mapping[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Write each table under ``out``, split into accepted and rejected rows; return them.

    ``<out>/<table>/accepted=true`` loads without an error, in the order of the
    tables: keys are present and unique, limits are kept, and references lead to
    accepted rows.  ``accepted=false`` holds all other rows with the ``broken_rule``
    of each.  Of acceptable rows with one key a single one is accepted.

    Rows are first stored with a number, so that one of several equal rows can be
    told from the rest without sorting a key's rows in one task.  References and
    repeated keys are then checked on numbers and keys alone.
    """
    split: dict[str, DataFrame] = {}
    for name in schemas.TABLE_NAMES:
        rows = tables[name]
        numbered = rows.withColumn("broken_rule", broken_rule(name)).withColumn("_row", F.monotonically_increasing_id())
        write_table(numbered, f"{out}/_numbered/{name}")
        stored = rows.sparkSession.read.schema(numbered.schema).parquet(f"{out}/_numbered/{name}")
        done = (
            stored.join(_rejected_by_others(name, stored, split), "_row", "left")
            .withColumn("broken_rule", F.coalesce("broken_rule", "_rule"))
            .select(*rows.columns, "broken_rule", F.col("broken_rule").isNull().alias("accepted"))
        )
        write_table(done, f"{out}/{name}", partition_by=["accepted"])
        schema = T.StructType([*rows.schema.fields, T.StructField("broken_rule", T.StringType()), T.StructField("accepted", T.BooleanType())])
        split[name] = rows.sparkSession.read.schema(schema).parquet(f"{out}/{name}")
    return split


def split_counts(split: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rows_accepted, rows_rejected) of the tables that ``split_for_database`` returns."""
    return reduce(
        DataFrame.unionByName,
        [
            df.agg(F.count_if("accepted").alias("rows_accepted"), F.count_if(~F.col("accepted")).alias("rows_rejected"))
            .select(F.lit(name).alias("table_name"), "rows_accepted", "rows_rejected")
            for name, df in split.items()
        ],
    )
