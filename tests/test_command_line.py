"""The command line drives builds, leaderboards, charts and single queries."""

from __future__ import annotations

import os
import tempfile

from playmart.__main__ import main
from playmart.sources.warehouse import Warehouse
from tests import sample
from tests.conftest import data_dir


def test_build_then_leaderboards_and_charts(spark, capsys):
    folder = tempfile.mkdtemp()
    songs = sample.write_json_lines(folder, "songs", sample.song_records())
    logs = sample.write_json_lines(folder, "logs", sample.event_records())
    root = f"{folder}/warehouse"
    assert main(["build", "--song-data", songs, "--log-data", logs, "--output", root, "--format", "json"]) == 0
    assert Warehouse(spark, root).row_counts()["songplays"] == 6
    assert main(["leaderboards", "--warehouse", root, "--output", f"{folder}/boards"]) == 0
    assert "=== top_track_per_month ===" in capsys.readouterr().out
    assert main(["charts", "--warehouse", root, "--output", f"{folder}/charts"]) == 0
    assert os.path.exists(f"{folder}/charts/top_tracks.svg")


def test_any_query_by_name(spark, capsys):
    assert main(["query", "plays_per_level_raw", data_dir("sf0.001")]) == 0
    assert "play_count" in capsys.readouterr().out
