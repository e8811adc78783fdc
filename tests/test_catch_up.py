"""Catching up hour by hour: one plan for all hours against a plain loop over them."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from conftest import ODD, SMALL
from playlog.plans import catch_up as job
from playlog.plans.catch_up import replay_hourly_ingests, run_catch_up
from playlog.sources.tables import TableStore, read_table

START = dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc)
REQUIRED = ("id", "name", "popularity", "duration_ms", "uri")


def _track(dice, name):
    """A made-up track; now and then a detail is missing."""
    full = {"id": name, "name": f"Song {name}", "popularity": 5, "duration_ms": 200_000, "artists": [{"id": "a", "name": "A"}],
            "album": {"id": "al", "name": "Album", "images": None}, "uri": f"spotify:track:{name}"}
    if dice.random() < 0.1:
        full[dice.choice(["name", "uri"])] = dice.choice(["", None])
    if dice.random() < 0.03:
        full["album"] = None
    return full


def _pages():
    dice, pages = random.Random(8), []
    for number in range(120):
        fetched = START + dt.timedelta(minutes=dice.randrange(600))
        items = []
        for _ in range(dice.randrange(12)):
            played = fetched - dt.timedelta(seconds=dice.randrange(0, 9000, 10), milliseconds=dice.choice([0, 0, 250]))
            items.append({"played_at": dice.choice(["", None, "soon"]) if dice.random() < 0.05 else played.isoformat(timespec="milliseconds"),
                          "track": None if dice.random() < 0.05 else _track(dice, dice.choice("wxyz"))})
        pages.append((number, dice.choice([1, 1, 2, 3]), fetched, None, items + [None]))
    return pages + pages[:3] + [(500, 9, START + dt.timedelta(days=2), None, [])]


def _incomplete(track):
    album = track["album"] or {}
    return any(v in (None, "") for v in [*(track[k] for k in REQUIRED), album.get("id"), album.get("name")])


def _hour_by_hour(pages):
    """(hour, plays, behind_cursor, incomplete, repeats, clashes, added) of each run, and the stored plays."""
    hours, cursors, stored, rows = defaultdict(list), {}, set(), []
    for page in pages:
        hours[page[2].replace(minute=0, second=0, microsecond=0)].append(page)
    for hour in sorted(hours):
        plays = {}
        for page_id, listener, _, _, items in hours[hour]:
            for position, item in enumerate(items):
                if item and item["track"] and item["played_at"] not in ("", None, "soon"):
                    at = round(dt.datetime.fromisoformat(item["played_at"]).timestamp() * 1000)
                    key = (listener, at, item["track"]["id"])
                    copy = (page_id, position, item["track"])
                    plays[key] = min(plays.get(key, copy), copy, key=lambda c: c[:2])
        fresh = {k: v for k, v in plays.items() if k[1] > cursors.get(k[0], -1)}
        latest = {}
        for (_, at, track), (page_id, position, details) in fresh.items():
            latest[track] = max(latest.get(track, ((-1, 0, 0), None)), ((at, -page_id, -position), details), key=lambda c: c[0])
        whole = sorted(k for k in fresh if not _incomplete(latest[k[2]][1]))
        previous, flagged = {}, set()
        for listener, at, track in whole:
            if at - previous.get((listener, track), -10**9) < 30_000:
                flagged.add((listener, at))
            previous[listener, track] = at
        calm = [k for k in whole if k[:2] not in flagged]
        added = {k[:2]: k for k in reversed(calm)}
        rows.append((hour, len(plays), len(plays) - len(fresh), len(fresh) - len(whole), len(whole) - len(calm),
                     len(calm) - len(added), len(added)))
        stored |= set(added.values())
        for listener, at, _ in plays:
            cursors[listener] = max(cursors.get(listener, -1), at)
    return rows, stored


def _rows(counts):
    return sorted((r.run_hour.replace(tzinfo=dt.timezone.utc), *r[1:]) for r in counts.collect())


def _stored(store):
    return sorted((r.listener_id, r.unix_timestamp, r.track_id) for r in store.read("played").collect())


def test_all_hours_at_once_equal_a_loop_over_the_hours(spark, scratch):
    pages = _pages()
    table = spark.createDataFrame(pages, read_table(spark, SMALL, "play_pages").select(
        "page_id", "listener_id", "fetched_at", "cursor_ms", "items").schema)
    rows, stored = _hour_by_hour(pages)
    assert all(sum(r[i] for r in rows) for i in range(1, 7))  # the made-up pages hold every case
    # In two parts: the second run goes on where the first one ended.
    store = TableStore(spark, scratch)
    store.create_empty("played")
    cut = START + dt.timedelta(hours=5)
    run_catch_up(store, table.where(table.fetched_at < cut))
    assert _rows(run_catch_up(store, table)) == rows
    assert _stored(store) == sorted(stored)
    assert _rows(run_catch_up(store, table)) == rows and _stored(store) == sorted(stored)


def test_a_stop_before_the_plays_are_stored_is_repaired(spark, scratch, monkeypatch):
    table = spark.createDataFrame(_pages(), read_table(spark, SMALL, "play_pages").select(
        "page_id", "listener_id", "fetched_at", "cursor_ms", "items").schema)
    store = TableStore(spark, scratch)
    store.create_empty("played")
    with monkeypatch.context() as broken:
        broken.setattr(job.merge, "insert_absent", lambda *_: 1 / 0)
        try:
            run_catch_up(store, table)
        except ZeroDivisionError:
            pass
    assert _stored(store) == []
    run_catch_up(store, table)
    assert _stored(store) == sorted(_hour_by_hour(_pages())[1])


def test_counts_add_up_on_odd_tables(spark):
    for row in replay_hourly_ingests(spark, ODD).collect():
        assert row.plays == row.behind_cursor + row.incomplete + row.repeats + row.clashes + row.added
