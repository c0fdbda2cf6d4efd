"""Export files: read from folders, parsed once, compared with each other and with the topic."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from earshot.functions import decode
from earshot.operators import uploads
from earshot.sources import exports
from helpers import messages, play

FILE = "file_id long, user_id string, path string, content string"


def files(spark, rows):
    return spark.createDataFrame([(i, user, f"{i}.json", text) for i, user, text in rows], FILE)


def export(*times):
    """An invented export with one play per time."""
    return json.dumps([{"endTime": t, "artistName": "A", "trackName": "t", "msPlayed": 1} for t in times], indent=2)


def test_each_file_is_parsed_once(spark):
    table = files(spark, [(1, "u", export("2024-01-01 10:00"))])
    for read in (exports.history_plays, exports.stamp_user, exports.encode_plays, exports.export_rejects):
        plan = read(table)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") + plan.count("parse_json(") == 1, read.__name__


# Ids that a reader might take for numbers or dates, or that no folder can be named.
IDS = ["0012", "2024-01-01", "1e5", "a/b", "50% +é{x}", "NULL", "plain", " "]


def test_export_folders_keep_every_id(spark, work):
    for number, user in enumerate(IDS):
        folder = Path(exports.listener_folder(spark, work, user))
        folder.mkdir()
        (folder / f"{number}.json").write_text(export("2024-01-01 10:00", "2024-01-01 10:05"))
        (folder / f"{number + 100}.json").write_text("{broken")
        (folder / "notes.txt").write_text(export("2024-01-01 10:00"))
    found = exports.history_plays(exports.read_folder(spark, work)).collect()
    assert sorted((r.file_id, r.pos, r.user_id) for r in found) == [(i, p, u) for i, u in enumerate(IDS) for p in (0, 1)]
    for number, user in enumerate(IDS):
        own = exports.read_folder(spark, work, user)
        assert sorted((r.file_id, r.user_id) for r in own.select("file_id", "user_id").collect()) == [
            (number, user), (number + 100, user)
        ]
    assert exports.read_folder(spark, work, "nobody").count() == 0


def test_overlapping_periods(spark):
    table = files(
        spark,
        [
            (1, "u", export("2023-01-01 00:00", "2023-12-31 10:00", "not a time")),
            (2, "u", export("2023-12-31 10:00", "2024-05-01 00:00")),  # shares one instant with file 1
            (3, "u", export("2023-06-01 00:00")),
            (4, "u", export("2024-05-01 00:01")),
            (5, "v", export("2023-06-01 00:00")),
            (6, None, export("2023-06-01 00:00")),
            (7, "u", export("never")),
            (8, "v", export("2023-06-01 00:00")),
        ],
    )
    found = uploads.overlapping_periods(uploads.export_periods(exports.history_plays(table))).collect()
    at = dt.datetime.fromisoformat
    assert sorted(tuple(r) for r in found) == [
        ("u", 1, 2, at("2023-12-31 10:00"), at("2023-12-31 10:00")),
        ("u", 1, 3, at("2023-06-01"), at("2023-06-01")),
        ("v", 5, 8, at("2023-06-01"), at("2023-06-01")),
    ]


def test_reconciliation_counts_copies(spark):
    same, extra, missing = (play("u", "2024-01-01 10:00", None, t, None) for t in ("same", "extra", "missing"))
    expected = decode.plays(messages(spark, [same, missing, extra]))
    found = decode.plays(messages(spark, [extra, same, extra, extra]))
    rows = {r.track_name: (r.expected, r.found) for r in uploads.reconcile(expected, found).collect()}
    assert rows == {"extra": (1, 3), "missing": (1, 0)}


@pytest.mark.parametrize("genres, label", [
    (["german HIP hop", "r&b"], "German Hip Hop, R&b"),
    (["ßa ǆb", "k-pop  x "], "SSa Ǆb, K-pop  X "),
    ([], ""),
    (None, None),
])
def test_genre_labels(spark, genres, label):
    from earshot.functions.display import genre_label

    table = spark.createDataFrame([(genres,)], "genres array<string>")
    assert table.select(genre_label(table["genres"])).first()[0] == label
