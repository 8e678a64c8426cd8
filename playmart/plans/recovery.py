"""Play facts for plays whose names differ from the catalog's only in writing."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.keys import with_stable_ids
from playmart.plans.star import fact_rows, filter_plays

# Every character with the Unicode property White_Space.
WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def loose_name():
    """A column function: equal for names that are a canonical caseless match.

    White space is trimmed and inner runs of it count as one space.  Spark has no
    function for Unicode normal forms, so this runs in Python on Arrow batches.
    """
    white_space = WHITE_SPACE

    def fold(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import re
        from unicodedata import normalize

        runs = re.compile(white_space)

        def key(name: str | None) -> str | None:
            if name is None:
                return None
            plain = runs.sub(" ", name).strip(" ")
            return normalize("NFD", normalize("NFD", plain).casefold())

        for names in batches:
            yield names.map(key, na_action="ignore")

    return F.pandas_udf(fold, "string")


def recover_unmatched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows for plays that match no catalog record exactly, but some loosely.

    Names match loosely if they differ only in case, white space or Unicode form;
    accents and punctuation count.  A null name matches nothing.  One row per pair
    of a play and a record, as in the fact, with ids of their own.

    Names are compared once for each distinct pair of them: the result is a
    table that leads from the names in the log to those in the catalog, and the
    plays then take the usual way through the catalog under the names found.
    """
    loose = loose_name()
    records = catalog.select("title", "artist_name").where("title is not null and artist_name is not null").distinct()
    played = filter_plays(log).where("song is not null and artist is not null").select("song", "artist").distinct()
    exact = (played["song"] == records["title"]) & (played["artist"] == records["artist_name"])
    lost = played.join(records, exact, "left_anti").select(
        F.col("song").alias("_song"), F.col("artist").alias("_artist"), loose("song").alias("_s"), loose("artist").alias("_a")
    )
    known = records.select("title", "artist_name", loose("title").alias("_s"), loose("artist_name").alias("_a"))
    names = lost.join(known, ["_s", "_a"]).select("_song", "_artist", "title", "artist_name")
    plays = filter_plays(log)
    renamed = (
        plays.join(names, (plays["song"] == names["_song"]) & (plays["artist"] == names["_artist"]))
        .withColumns({"song": F.col("title"), "artist": F.col("artist_name")})
        .select(*log.columns)
    )
    return with_stable_ids(fact_rows(renamed, catalog), "songplay_id", about=plays.count())
