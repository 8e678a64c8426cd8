"""An archive of the activity log, split by day, that holds each event once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from playmart import schemas
from playmart.functions.columns import millis_to_timestamp, utc_date
from playmart.operators.keys import shuffle_partitions
from playmart.sources.storage import read_if_exists

# Events that a task compares with each other, about; a busier day is cut into parts.
TASK_EVENTS = 1 << 18
ARCHIVE = StructType([*schemas.ACTIVITY_LOG, StructField("event_day", DateType())])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The events archived under ``path``; none if nothing was archived yet.

    A filter on ``event_day`` reads only the folders of those days.
    """
    stored = read_if_exists(spark, path, ARCHIVE)
    return spark.createDataFrame([], ARCHIVE) if stored is None else stored


def new_events(delivered: DataFrame, stored: DataFrame, counts: DataFrame) -> DataFrame:
    """The events of ``delivered`` that ``stored`` lacks, once each, with each day in few tasks.

    ``counts`` has the delivered rows per ``event_day``.  Every row travels once: equal
    events meet in the task that also writes their day, or their part of a busy day.
    """
    total = counts.agg(F.sum("delivered")).first()[0] or 0
    busy = counts.where(F.col("delivered") > TASK_EVENTS).select(
        F.col("event_day").alias("_day"), F.ceil(F.col("delivered") / TASK_EVENTS).alias("_parts")
    )
    events = stored.withColumn("_stored", F.lit(1)).unionByName(delivered.withColumn("_stored", F.lit(0)))
    cut = events.join(F.broadcast(busy), F.col("event_day").eqNullSafe(F.col("_day")), "left")
    part = F.pmod(F.xxhash64(*ARCHIVE.names), F.coalesce("_parts", F.lit(1)))
    place, tasks = ("event_day", "_part"), -(-total // TASK_EVENTS)
    more = (tasks,) if tasks > shuffle_partitions(events) else ()
    met = cut.select(*events.columns, part.alias("_part")).repartition(*more, *place)
    known = met.groupBy(*ARCHIVE.names, "_part").agg(F.max("_stored").alias("_stored"))
    return known.where("_stored = 0").select(*ARCHIVE.names)


def archive_events(log: DataFrame, path: str) -> DataFrame:
    """Add the events of ``log`` that the archive lacks; count both kinds per day.

    Rows equal in every column are one event that was delivered again.  The day is
    the UTC date of the event, so a late event joins its own day, and events
    without a time share a folder.  Only the days that the delivery spans are
    compared with the archive.  A run that stopped half-way can simply be repeated.

    Returns (event_day, event_count, repeat_count) for the days of the delivery:
    the events that the archive now holds, and the delivered rows left out.
    """
    spark = log.sparkSession
    columns = schemas.ACTIVITY_LOG.names
    delivered = log.select(*columns, utc_date(millis_to_timestamp("ts")).alias("event_day"))
    first, last = delivered.agg(F.min("event_day"), F.max("event_day")).first()
    spanned = F.col("event_day").isNull() | F.col("event_day").between(F.lit(first), F.lit(last))

    def per_day(events: DataFrame, name: str) -> DataFrame:
        return events.groupBy("event_day").agg(F.count(F.lit(1)).alias(name))

    stored = read_archive(spark, path).where(spanned)
    before = per_day(stored, "before").checkpoint()
    counts = per_day(delivered, "delivered").checkpoint()
    new_events(delivered, stored, counts).write.mode("append").partitionBy("event_day").parquet(path)
    after = per_day(read_archive(spark, path).where(spanned), "event_count")
    for known in (after, before):
        same_day = counts["event_day"].eqNullSafe(known["event_day"])
        counts = counts.join(known, same_day, "left").drop(known["event_day"])
    added = F.col("event_count") - F.coalesce("before", F.lit(0))
    return counts.select("event_day", "event_count", (F.col("delivered") - added).alias("repeat_count"))
