"""Readers for the song catalog and activity log feeds, always with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas


def _read(spark: SparkSession, schema, path, fmt: str | None, options: dict) -> DataFrame:
    path = os.fspath(path)
    fmt = fmt or ("json" if path.rstrip("/").endswith((".json", ".jsonl")) else "parquet")
    reader = spark.read.schema(schema).options(**options)
    if fmt == "json":
        # PERMISSIVE is Spark's default: a field that does not fit its declared
        # type, or a malformed line, becomes null instead of failing the read.
        reader = reader.option("mode", options.get("mode", "PERMISSIVE"))
    return reader.format(fmt).load(path)


def read_song_catalog(
    spark: SparkSession, path, fmt: str | None = None, **options
) -> DataFrame:
    """The song catalog feed, one row per record, repeated records kept.

    ``path`` is a file or a directory, as a string, a path object or a URI
    (``hdfs://``, ``s3a://`` ...).  ``fmt`` is ``parquet`` or ``json`` (JSON
    Lines); by default it follows the file suffix.  Values pass through as
    stored: nothing is trimmed or case-folded and empty strings stay empty.
    """
    return _read(spark, schemas.SONG_CATALOG, path, fmt, options)


def read_activity_log(
    spark: SparkSession, path, fmt: str | None = None, **options
) -> DataFrame:
    """The activity log feed, one row per page event, repeated events kept.

    ``length`` and ``userId`` stay text and ``userAgent`` keeps its quotes.
    """
    return _read(spark, schemas.ACTIVITY_LOG, path, fmt, options)
