"""Structured Streaming jobs over the activity log.

The log is read as a stream of Parquet files from a folder (in file order, so
in arrival order when files are named by arrival).  Each query keeps its
progress in a checkpoint folder; restarted with the same checkpoint it resumes
after the last committed micro-batch.

Sinks are tables in a ``Warehouse``.  Every micro-batch is a load of its own,
named after the checkpoint and the batch; a batch that is replayed after a stop
finds itself loaded and writes nothing, so no row is lost or counted twice, and
readers never see a half-written batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from playmart import schemas
from playmart.functions.columns import MICROS_PER_DAY, millis_to_timestamp, utc_date
from playmart.operators.keys import shuffle_partitions
from playmart.plans.incremental import load_facts
from playmart.plans.star import fact_rows, filter_plays
from playmart.sources.storage import is_folder
from playmart.sources.warehouse import Warehouse

# Columns of the stream update logs.
DAILY_UPDATES = StructType(
    [
        StructField("day_start", TimestampType()),
        StructField("song", StringType()),
        StructField("artist", StringType()),
        StructField("play_count", LongType()),
    ]
)
HOURLY_UPDATES = StructType(
    [
        StructField("hour_start", TimestampType()),
        StructField("hour_end", TimestampType()),
        StructField("play_count", LongType()),
    ]
)


def read_log_stream(
    spark: SparkSession, folder, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The activity log as a stream of the Parquet files in ``folder``.

    ``folder`` may also be a single file.  ``file_glob`` selects files by name (for example ``activity_log*.parquet``);
    ``files_per_batch`` caps how many new files one micro-batch takes.
    """
    folder = str(folder).rstrip("/")
    if not is_folder(spark, folder):
        # Streams read folders: take this file alone from the one that holds it.
        folder, file_glob = folder.rsplit("/", 1)
    reader = spark.readStream.schema(schemas.ACTIVITY_LOG).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(folder)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def _writer(df: DataFrame, checkpoint: str, name: str, trigger_once: bool):
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if trigger_once else writer


# -- play facts ---------------------------------------------------------------


def partitioned_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog's match columns, hash-partitioned on (title, artist_name) and cached.

    With the static side already partitioned like the join needs (the
    session's shuffle partition count), each micro-batch shuffles only its
    own plays instead of the whole catalog again.
    """
    matchable = catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()).select(
        "title", "artist_name", "song_id", "artist_id"
    )
    return matchable.repartition(shuffle_partitions(catalog), "title", "artist_name").persist(
        StorageLevel.MEMORY_AND_DISK
    )


def start_songplays_stream(
    log_stream: DataFrame,
    catalog: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    *,
    available_now: bool = True,
    cache_catalog: bool = False,
) -> StreamingQuery:
    """Append play facts to ``wh``'s songplays table as events arrive.

    Each play is matched against the static catalog (a stream-static inner
    join; a name pair repeated in the catalog repeats the play).  Nothing is
    dropped for lateness: the fact has no event-time state.  For a catalog
    too large to broadcast, ``cache_catalog`` keeps it partitioned on the
    join keys (see ``partitioned_catalog``).
    """
    facts = fact_rows(log_stream, partitioned_catalog(catalog) if cache_catalog else catalog)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_facts(wh, batch, f"songplays:{checkpoint}:{batch_id}", batch.count())

    query = _writer(facts, checkpoint, "songplays_stream", available_now).foreachBatch(write_batch).start()
    return _run(query) if available_now else query


# -- latest value per key -----------------------------------------------------------


def latest_rows(wh: Warehouse, table: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The rows of an update log that no later load has replaced, one for each key.

    The load's number is in the path of the file, so a stream that begins anew
    with another checkpoint still comes after the updates of the earlier one.
    """
    updates = wh.table_or_empty(table, schema)
    load = F.lit(0).cast("bigint")
    if table in wh.folders():
        load = F.regexp_extract("_metadata.file_path", r"/(\d{12})-[0-9a-f]{24}/", 1).cast("bigint")
    return _latest(updates.withColumn("_load", load), schema, keys)


def _latest(updates: DataFrame, schema: StructType, keys: list[str]) -> DataFrame:
    values = [name for name in schema.names if name not in keys]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "_load").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{name}").alias(name) for name in values])


def _append_updates(
    wh: Warehouse, table: str, schema: StructType, keys: list[str], compact_every: int | None, checkpoint: str
):
    """Write each micro-batch to an update log; every so often as one table with the latest rows."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"{table}:{checkpoint}:{batch_id}"
        if not compact_every or batch_id == 0 or batch_id % compact_every:
            wh.load(name, more={table: batch})
            return
        known = latest_rows(wh, table, schema, keys).withColumn("_load", F.lit(0))
        both = known.unionByName(batch.withColumn("_load", F.lit(1)))
        wh.load(name, whole={table: _latest(both, schema, keys)})

    return write_batch


def day_start(ts_ms: Column | str) -> Column:
    """UTC midnight of an epoch-millisecond instant, as a timestamp; null stays null."""
    micros = F.unix_micros(millis_to_timestamp(ts_ms))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_DAY)))


def start_daily_play_counts_stream(
    log_stream: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    *,
    allowed_lateness_days: int = 10,
    available_now: bool = True,
    compact_every: int | None = 100,
) -> StreamingQuery:
    """Keep plays per (UTC day, song, artist) current in ``wh``.

    A streaming aggregation in update mode: each micro-batch emits the new
    totals of the groups it touched, appended to the update log table
    ``daily_play_count_updates``; ``daily_play_counts(wh)`` resolves it
    (latest total per group), and it is compacted every ``compact_every``
    micro-batches.  The watermark is set on the play's UTC day, one day wider
    than ``allowed_lateness_days``, so a play up to that late still counts in
    its own day, while state of days older than the watermark is dropped.  A
    play with a null ``ts`` forms the null day.
    """
    plays = filter_plays(log_stream).select(
        day_start("ts").alias("day_start"), "song", "artist"
    )
    counts = (
        plays.withWatermark("day_start", f"{allowed_lateness_days + 1} days")
        .groupBy("day_start", "song", "artist")
        .agg(F.count(F.lit(1)).alias("play_count"))
    )
    writer = _writer(counts, checkpoint, "daily_play_counts", available_now).outputMode("update")
    sink = _append_updates(
        wh, "daily_play_count_updates", DAILY_UPDATES, ["day_start", "song", "artist"], compact_every, checkpoint
    )
    query = writer.foreachBatch(sink).start()
    return _run(query) if available_now else query


def daily_play_counts(wh: Warehouse) -> DataFrame:
    """The current per-day, per-track play counts kept by the stream."""
    latest = latest_rows(wh, "daily_play_count_updates", DAILY_UPDATES, ["day_start", "song", "artist"])
    return latest.select(utc_date("day_start").alias("play_day"), "song", "artist", "play_count")


def start_user_levels_stream(
    log_stream: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    *,
    available_now: bool = True,
    compact_every: int | None = 100,
) -> StreamingQuery:
    """Keep the users dimension current with each user's latest play.

    A streaming ``max_by`` per userId ordered like the batch dimension: highest
    (ts, sessionId, itemInSession), then highest attributes, null lowest.  A
    late row older than the user's latest play does not win.  State is one
    row per user, the size of the dimension itself.  Updated users go to the
    update log table ``user_level_updates``, resolved by ``user_levels(wh)``.
    """
    plays = filter_plays(log_stream)
    attrs = F.struct(
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )
    order = F.struct("ts", "sessionId", "itemInSession", "firstName", "lastName", "gender", "level")
    latest = plays.groupBy(F.col("userId").alias("user_id")).agg(F.max_by(attrs, order).alias("u"))
    updates = latest.select("user_id", "u.*")
    writer = _writer(updates, checkpoint, "user_levels", available_now).outputMode("update")
    sink = _append_updates(wh, "user_level_updates", schemas.USERS, ["user_id"], compact_every, checkpoint)
    query = writer.foreachBatch(sink).start()
    return _run(query) if available_now else query


def user_levels(wh: Warehouse) -> DataFrame:
    """The users dimension as kept by the stream."""
    return latest_rows(wh, "user_level_updates", schemas.USERS, ["user_id"])


def start_hourly_plays_stream(
    log_stream: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    *,
    lateness: str = "1 hour",
    available_now: bool = True,
    compact_every: int | None = 100,
) -> StreamingQuery:
    """Keep plays per UTC hour current; events later than the watermark are dropped.

    A tumbling one-hour window with a watermark of ``lateness``: events older
    than the watermark are discarded and the state of finished hours goes.
    Every micro-batch emits the new totals of the hours it touched, the newest
    included, to the update log ``hourly_play_updates``, which ``hourly_plays``
    resolves.
    """
    plays = filter_plays(log_stream).select(millis_to_timestamp("ts").alias("start_time"))
    hourly = (
        plays.withWatermark("start_time", lateness)
        .groupBy(F.window("start_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("play_count"))
        .select(
            F.col("window.start").alias("hour_start"),
            F.col("window.end").alias("hour_end"),
            "play_count",
        )
    )
    writer = _writer(hourly, checkpoint, "hourly_plays", available_now).outputMode("update")
    sink = _append_updates(
        wh, "hourly_play_updates", HOURLY_UPDATES, ["hour_start", "hour_end"], compact_every, checkpoint
    )
    query = writer.foreachBatch(sink).start()
    return _run(query) if available_now else query


def hourly_plays(wh: Warehouse) -> DataFrame:
    """The current plays per hour kept by the stream."""
    return latest_rows(wh, "hourly_play_updates", HOURLY_UPDATES, ["hour_start", "hour_end"])
