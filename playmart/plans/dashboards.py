"""Report bundles: chart data with images, printed leaderboards, smoke checks.

Each bundle returns one long DataFrame so a caller can store or inspect all
its parts together.  Aggregates are computed on Spark.  Every chart accounts for
all plays of its aggregate: the ones with few labels have a bar for each, those
over users and artists a bar for each doubling of the number of plays.
"""

from __future__ import annotations

import html
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.columns import day_name, user_label, weekday_position
from playmart.operators.ranking import most_first
from playmart.plans import leaderboards, quality, reports, wide
from playmart.plans.star import raw_plays
from playmart.sources.storage import write_text_file
from playmart.sources.warehouse import write_table

# Charts over labels that grow with the data, drawn as distributions.
DISTRIBUTIONS = {"user_activity": "users", "artist_popularity": "artists"}

# Chart name -> (title, label column of its aggregate).
CHARTS = {
    "top_tracks": ("Most played tracks", "track"),
    "daily_plays": ("Plays per day", "play_day"),
    "user_activity": ("Plays per user", "user"),
    "plays_by_level": ("Plays per subscription level", "level"),
    "plays_by_weekday": ("Plays per weekday", "weekday"),
    "artist_popularity": ("Plays per artist", "artist"),
}


def load_plays(
    tables: Mapping[str, DataFrame] | None, log: DataFrame | None, source: str = "auto"
) -> DataFrame:
    """Plays for reporting: the wide warehouse table, or raw plays of the log.

    ``source`` is ``parquet`` (warehouse), ``json``/``log`` (activity log) or
    ``auto``: the warehouse when ``tables`` is given, otherwise the log.
    """
    use_warehouse = source == "parquet" or (source == "auto" and tables is not None)
    if use_warehouse:
        if tables is None:
            raise ValueError("no warehouse tables to load plays from")
        return wide.wide_plays(
            tables["songplays"], tables["users"], tables["songs"], tables["artists"], tables["time_table"]
        )
    if log is None:
        raise ValueError("no activity log to load plays from")
    return raw_plays(log)


def chart_aggregates(
    tables: Mapping[str, DataFrame] | None, log: DataFrame | None, out_dir: str
) -> dict[str, DataFrame]:
    """The six aggregates behind the charts, from the warehouse when given, else the log.

    Those from the warehouse are counted together, as joining the plays to the
    dimensions is most of the work, and kept under ``out_dir``.
    """
    if tables is not None:
        plays = load_plays(tables, None)
        expressions = {
            "top_tracks": F.col("track"),
            "daily_plays": F.col("play_day"),
            "user_activity": user_label("first_name", "last_name"),
            "plays_by_level": F.col("level"),
            "plays_by_weekday": day_name("start_time"),
            "artist_popularity": F.col("name"),
        }
        path = f"{out_dir}/_counts"
        write_table(reports.counts_by_all_labels(plays, expressions), path)
        counts = plays.sparkSession.read.schema("chart string, label string, play_count bigint").parquet(path)
        order = {"daily_plays": [F.col("label").cast("date")], "plays_by_weekday": [weekday_position("label")]}
        found = {
            name: counts.where(F.col("chart") == name)
            .orderBy(*order.get(name, most_first("play_count", "label")))
            .select(F.col("label").alias(CHARTS[name][1]), "play_count")
            for name in CHARTS
        }
        return found | {"top_tracks": found["top_tracks"].limit(10)}
    return {
        "top_tracks": reports.top_tracks_raw(log),
        "daily_plays": reports.plays_per_day_raw(log),
        "user_activity": reports.plays_per_user_raw(log),
        "plays_by_level": reports.plays_per_level_raw(log),
        "plays_by_weekday": reports.plays_per_weekday_raw(log),
        "artist_popularity": reports.plays_per_artist_raw(log),
    }


def bar_chart_svg(title: str, bars: list[tuple[str, int]]) -> str:
    """A horizontal bar chart as a standalone SVG document."""
    label_w = 20 + 8 * max((len(label) for label, _ in bars), default=0)
    width, row_h, top = label_w + 460, 18, 40
    peak = max((v for _, v in bars), default=0) or 1
    height = top + row_h * len(bars) + 20
    parts = [
        f'<svg xmlns="http://www.w3.org/2000/svg" width="{width}" height="{height}" '
        f'font-family="sans-serif" font-size="12">',
        f'<text x="10" y="24" font-size="16" font-weight="bold">{html.escape(title)}</text>',
    ]
    for i, (label, value) in enumerate(bars):
        y = top + i * row_h
        bar = int((width - label_w - 80) * value / peak)
        text = html.escape(label)
        parts.append(f'<text x="{label_w - 6}" y="{y + 13}" text-anchor="end">{text}</text>')
        parts.append(f'<rect x="{label_w}" y="{y + 2}" width="{bar}" height="{row_h - 4}" fill="#4c72b0"/>')
        parts.append(f'<text x="{label_w + bar + 4}" y="{y + 13}">{value}</text>')
    parts.append("</svg>")
    return "\n".join(parts)


def _long(name: str, df: DataFrame, label: str) -> DataFrame:
    return df.select(
        F.lit(name).alias("chart"),
        F.col(label).cast("string").alias("label"),
        F.col("play_count").cast("bigint").alias("play_count"),
    )


def distribution_bars(stored: DataFrame, members: str) -> list[tuple[str, int]]:
    """All plays by how many plays their label has, one bar for each doubling."""
    level = F.floor(F.log2("play_count")).cast("int")
    found = (
        stored.groupBy(level.alias("level"))
        .agg(F.count(F.lit(1)).alias("members"), F.sum("play_count").alias("plays"))
        .orderBy("level")
        .collect()  # one row for each power of two
    )
    return [
        (f"{r.members} {members} with {2**r.level} to {2 ** (r.level + 1) - 1} plays", r.plays)
        for r in found
    ]


def chart_data_report(
    tables: Mapping[str, DataFrame] | None, log: DataFrame | None, out_dir: str
) -> DataFrame:
    """Write the six chart aggregates as Parquet and their charts as SVG under ``out_dir``.

    Returns (chart, label, play_count) for all six, read back from the
    written tables.  The images show every row in the aggregate's own order,
    or the distribution over all users and all artists.  ``out_dir`` may be any
    Hadoop file system path.
    """
    spark = (tables["songplays"] if tables is not None else log).sparkSession
    aggregates = chart_aggregates(tables, log, out_dir)
    frames = []
    for name, df in aggregates.items():
        title, label = CHARTS[name]
        path = f"{out_dir}/{name}"
        write_table(_long(name, df, label).withColumn("position", F.monotonically_increasing_id()), path)
        stored = spark.read.parquet(path)
        frames.append(stored)
        if name in DISTRIBUTIONS:
            bars = distribution_bars(stored, DISTRIBUTIONS[name])
        else:
            bars = [(r.label or "", r.play_count) for r in stored.orderBy("position").collect()]
        svg = bar_chart_svg(title, bars)
        write_text_file(spark, f"{out_dir}/{name}.svg", svg)
    return reduce(DataFrame.unionByName, frames).select("chart", "label", "play_count")


def leaderboard_report(
    tables: Mapping[str, DataFrame], out_dir: str, printed: int = 20
) -> DataFrame:
    """Compute the four leaderboards once, store them, print their first rows, and return them.

    The boards are written together to ``out_dir`` as (board, period, title,
    artist_name, plays), and the returned frame reads all of them.  Only the
    first ``printed`` rows of each board come to the driver.
    """
    boards = leaderboards.all_boards(
        tables["songplays"], tables["songs"], tables["artists"], tables["time_table"]
    )
    ranked = [
        df.select(F.lit(name).alias("board"), "*", F.monotonically_increasing_id().alias("position"))
        for name, df in boards.items()
    ]
    write_table(reduce(DataFrame.unionByName, ranked), out_dir)
    stored = tables["songplays"].sparkSession.read.parquet(out_dir)
    for name in boards:
        print(f"=== {name} ===")
        for r in stored.where(F.col("board") == name).orderBy("position").take(printed):
            print(r.period or "all time", r.title, r.artist_name, r.plays, sep=" | ")
    return stored.orderBy("board", "position").drop("position")


def warehouse_smoke_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Post-build checks as (check, subject, value, detail) rows.

    Row counts of the five tables, plays whose song is missing, and every row of
    the users' listening history: who (``subject``) played what and when
    (``detail``), with a value of 1.
    """
    counts = quality.table_row_counts(tables).select(
        F.lit("row_count").alias("check"), F.col("table_name").alias("subject"),
        F.col("row_count").alias("value"),
    )
    orphans = quality.orphan_songplays(tables["songplays"], tables["songs"]).select(
        F.lit("orphan_songplays").alias("check"), F.lit("songplays").alias("subject"),
        F.col("orphan_songplays").alias("value"),
    )
    history = wide.listening_history(
        tables["songplays"], tables["users"], tables["songs"], tables["artists"]
    )
    plays = history.select(
        F.lit("listening_history").alias("check"),
        F.col("user_id").alias("subject"),
        F.lit(1).cast("bigint").alias("value"),
        F.to_json(F.struct(*[c for c in history.columns if c != "user_id"])).alias("detail"),
    )
    return counts.unionByName(orphans).unionByName(plays, allowMissingColumns=True)
