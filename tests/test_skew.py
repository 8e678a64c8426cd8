"""A hot song does not land whole on one task when the catalog cannot be broadcast."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans import star

SMALL_CLUSTER = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    "spark.sql.shuffle.partitions": "16",
}


@contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _hot_song(spark):
    """(plays, log, catalog) of which half of the plays are one song."""
    # Made-up plays: half of them are one song.
    n = 400_000
    ids = spark.range(n)
    other = F.concat(F.lit("s"), (F.col("id") % 5000).cast("string"))
    song = F.when(F.col("id") % 2 == 0, F.lit("hit")).otherwise(other)
    set_here = ("song", "artist", "page", "ts", "userId")
    log = ids.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.ACTIVITY_LOG if f.name not in set_here],
        song.alias("song"), F.lit("band").alias("artist"), F.lit("NextSong").alias("page"),
        (F.col("id") * 1000).alias("ts"), (F.col("id") % 97).cast("string").alias("userId"),
    ).select(*schemas.ACTIVITY_LOG.names)
    titles = spark.range(5000).select(F.concat(F.lit("s"), F.col("id").cast("string")).alias("title"))
    titles = titles.union(spark.createDataFrame([("hit",)], "title string"))
    catalog = titles.select(
        F.concat(F.lit("SO"), F.col("title")).alias("song_id"), "title", F.lit("AR1").alias("artist_id"),
        F.lit("band").alias("artist_name"),
        *[
            F.lit(None).cast(f.dataType).alias(f.name)
            for f in schemas.SONG_CATALOG
            if f.name not in ("song_id", "title", "artist_id", "artist_name")
        ],
    ).select(*schemas.SONG_CATALOG.names)
    return n, log, catalog


def test_catalog_match_splits_a_hot_song(spark):
    n, log, catalog = _hot_song(spark)
    with settings(spark, SMALL_CLUSTER):
        matched = star.match_catalog(star.filter_plays(log), catalog)
        rows = matched.count()
        joined = star.match_catalog(star.filter_plays(log), catalog)
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    assert rows == n
    assert "SortMergeJoin(skew=true)" in plan


def test_plays_are_not_sorted_to_match_a_large_catalog(spark, monkeypatch):
    monkeypatch.setattr(star, "SORTED_RECORDS", 1000)
    n, log, catalog = _hot_song(spark)
    with settings(spark, SMALL_CLUSTER):
        joined = star.match_catalog(star.filter_plays(log), catalog)
        rows = len(joined.collect())
        plan = joined._jdf.queryExecution().executedPlan().toString()
    assert rows == n
    assert "ShuffledHashJoin(skew=true)" in plan and "Sort [" not in plan
