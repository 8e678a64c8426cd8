"""A small catalog and activity log with results that can be counted by hand.

Everything in it is made up for the tests.  It holds the cases that reports get
wrong most easily: a name pair with two catalog records, two users with one
name, one title by two artists, a shared instant, a play that differs from the
catalog in case, a change of level, and a week that spans two years.
"""

from __future__ import annotations

import datetime as dt
import json
import os

CATALOG = """
id   title  artist_id  artist      location  duration  year
C1   Tide   P1         North Pier  Oslo      180.0     2001
C2   Ember  P2         Lumen       -         200.0     0
C3   Ember  P1         North Pier  Oslo      210.0     2003
C4   Moss   P3         Fern & Co   -         95.5      1998
C5   Tide   P1         North Pier  Oslo      181.0     2002
"""

LOG = """
user  level  instant                  page      song   artist
10    free   2018-12-31T10:00:00.000  NextSong  Tide   North Pier
20    paid   2018-12-31T10:00:00.000  NextSong  Ember  Lumen
10    free   2019-01-01T00:00:00.001  NextSong  Ember  North Pier
20    paid   2019-01-06T23:59:59.999  NextSong  Moss   Fern & Co
20    free   2019-01-07T08:00:00.000  NextSong  Moss   Fern & Co
10    free   2019-01-07T08:05:00.000  Home      -      -
10    free   2019-01-07T09:00:00.000  NextSong  tide   North Pier
"""


def _rows(table: str) -> list[dict]:
    """The rows of a text table whose columns are two or more spaces apart; - is null."""
    head, *lines = [[v.strip() for v in line.split("  ") if v.strip()] for line in table.strip().splitlines()]
    return [{k: None if v == "-" else v for k, v in zip(head, line, strict=True)} for line in lines]


def song_records() -> list[dict]:
    return [
        {
            "song_id": r["id"], "title": r["title"], "artist_id": r["artist_id"], "artist_name": r["artist"],
            "artist_location": r["location"], "duration": float(r["duration"]), "year": int(r["year"]),
        }
        for r in _rows(CATALOG)
    ]


def event_records() -> list[dict]:
    records = []
    for n, r in enumerate(_rows(LOG)):
        instant = dt.datetime.fromisoformat(r["instant"]).replace(tzinfo=dt.timezone.utc)
        records.append(
            {
                "userId": r["user"], "firstName": "Ada", "lastName": "Berg", "gender": "F", "level": r["level"],
                "ts": round(instant.timestamp() * 1000), "sessionId": int(r["user"]), "itemInSession": n,
                "page": r["page"], "song": r["song"], "artist": r["artist"], "userAgent": '"made up"',
            }
        )
    return records


def write_json_lines(folder: str, name: str, records: list[dict], per_file: int = 3) -> str:
    """Write the records as JSON Lines files under ``folder/name`` and return that path."""
    path = os.path.join(folder, name)
    os.makedirs(path, exist_ok=True)
    for start in range(0, len(records), per_file):
        with open(os.path.join(path, f"part{start // per_file + 1}.json"), "w") as out:
            out.writelines(json.dumps(r) + "\n" for r in records[start : start + per_file])
    return path
