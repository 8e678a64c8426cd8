"""What a new warehouse build changes against an older one."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.keys import split_by_copies

# Columns that every build assigns anew.
ASSIGNED = {"songplay_id"}


def count_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row of two tables with equal columns, and its copies in each (_old, _new).

    Only rows with very many copies are collapsed before the shuffle: collapsing all
    would keep all rows of a task in memory.
    """
    columns = old.columns
    rows = old.withColumn("_side", F.lit(0)).unionAll(new.withColumn("_side", F.lit(1)))
    few, many = split_by_copies(rows, columns)
    copies = [F.count_if(F.col("_side") == n).alias(side) for n, side in enumerate(("_old", "_new"))]
    return few.repartition(*columns).groupBy(*columns).agg(*copies).unionAll(many.groupBy(*columns).agg(*copies))


def compare_builds(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Rows that both builds have, and rows that only one has, for each warehouse table.

    Rows are the same if all columns but the play ids are equal; null equals null.
    Repeated rows count: of three copies in one build and one in the other, one is the
    same and two are extra.  The differing rows go to ``<out>/<table>`` with ``build``
    (``old`` or ``new``) and ``copies``, the number of extra copies.

    Both builds are counted together, and the totals are observed while the differing
    rows are written.
    """

    def compare(name: str) -> tuple[str, int, int, int]:
        columns = [c for c in schemas.WAREHOUSE[name].names if c not in ASSIGNED]
        counted = count_rows(old[name].select(*columns), new[name].select(*columns))
        extra = F.col("_new") - F.col("_old")
        totals = Observation()
        (
            counted.observe(
                totals,
                F.sum(F.least("_old", "_new")).alias("same"),
                F.sum(F.greatest(-extra, F.lit(0))).alias("old"),
                F.sum(F.greatest(extra, F.lit(0))).alias("new"),
            )
            .where("_old <> _new")
            .select(*columns, F.when(extra > 0, "new").otherwise("old").alias("build"), F.abs(extra).alias("copies"))
            .write.parquet(f"{out}/{name}")
        )
        return name, *(int(totals.get.get(part) or 0) for part in ("same", "old", "new"))

    with ThreadPoolExecutor(max_workers=len(schemas.TABLE_NAMES)) as pool:
        rows = list(pool.map(compare, schemas.TABLE_NAMES))
    return old["songplays"].sparkSession.createDataFrame(
        rows, "table_name string, rows_same bigint, rows_only_old bigint, rows_only_new bigint"
    )
