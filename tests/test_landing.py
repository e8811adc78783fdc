"""Flattening, time parsing, track derivation and de-bounce on small built rows.

Each test builds its own landed pages, including odd rows: null and empty
item lists, items without a track, unparseable times, offsets, exact
duplicates and plays sharing a millisecond.  Random batches are checked
against straightforward Python versions of the same rules.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import SMALL, assert_same_rows
from playlog.operators import clean, flatten
from playlog.operators.sequences import gap_groups, running_index, with_close_previous, with_previous

BASE_MS = 1_685_613_600_000  # 2023-06-01T10:00:00Z


def iso(ms: int) -> str:
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def track(tid, name="Song", popularity=50, duration=200_000, album_id="alb", artists=("art",)):
    return {"id": tid, "name": name, "popularity": popularity, "duration_ms": duration,
            "artists": [{"id": a, "name": a.upper()} for a in artists],
            "album": {"id": album_id, "name": "Album", "images": "[]"}, "uri": f"spotify:track:{tid}"}


def item(ms_or_text, t):
    text = iso(ms_or_text) if isinstance(ms_or_text, int) else ms_or_text
    return {"played_at": text, "track": t}


@pytest.fixture(scope="module")
def page_schema(spark):
    return spark.read.parquet(f"{SMALL}/play_pages.parquet").schema


def pages_df(spark, schema, pages):
    rows = [{"page_id": pid, "listener_id": lid, "fetched_at": dt.datetime(2024, 1, 1), "cursor_ms": None,
             "items": items} for pid, lid, items in pages]
    return spark.createDataFrame(rows, schema)


def test_item_status_and_time_parsing(spark, page_schema):
    t = track("t1")
    items = [
        item("2023-06-01T10:00:00.123Z", t),
        None,
        item("2023-06-01T10:00:01Z", None),
        item(None, t),
        item("", t),
        item("yesterday", t),
        item("2023-06-01 10:00:00Z", t),
        item("2023-06-01T10:00:02Z", t),
        item("2023-06-01T12:00:03.987654+02:00", t),
    ]
    df = pages_df(spark, page_schema, [(1, 7, items), (2, 7, []), (3, 8, None)])
    got = flatten.play_items(df).select("position", "item_present", "track_present", "valid",
                                        "unix_timestamp").collect()
    expected = [
        (0, True, True, True, BASE_MS + 123),
        (1, False, False, False, None),
        (2, True, False, False, BASE_MS + 1000),
        (3, True, True, False, None),
        (4, True, True, False, None),
        (5, True, True, False, None),
        (6, True, True, False, None),
        (7, True, True, True, BASE_MS + 2000),
        (8, True, True, True, BASE_MS + 3987),
    ]
    assert_same_rows(got, expected, "play_items")


def test_repeated_page_rows_keep_their_items(spark, page_schema):
    t = track("t1")
    page = (1, 7, [item(BASE_MS, t)])
    df = pages_df(spark, page_schema, [page, page])
    assert flatten.valid_plays(df).count() == 2


def test_first_copy_is_the_newest_play_and_decides_cleaning(spark, page_schema):
    complete_old = track("a", name="Old")
    incomplete_new = track("a", name="")
    b_low_page, b_high_page = track("b", name="Low page"), track("b", name="High page")
    df = pages_df(spark, page_schema, [
        (5, 1, [item(BASE_MS + 10_000, incomplete_new), item(BASE_MS, complete_old)]),
        (3, 1, [item(BASE_MS + 20_000, b_high_page)]),
        (2, 2, [item(BASE_MS + 20_000, b_low_page)]),
    ])
    plays = flatten.valid_plays(df)
    copies = {r.id: r.name for r in clean.first_copies(plays).collect()}
    assert copies == {"a": "", "b": "Low page"}
    cleaned = {r.id for r in clean.batch_tracks(plays).collect()}
    assert cleaned == {"b"}


def test_debounce_drops_every_play_at_a_flagged_millisecond(spark):
    rows = [
        (1, BASE_MS, "x"), (1, BASE_MS + 10_000, "x"),        # repeat within 30 s: second flagged
        (1, BASE_MS + 10_000, "y"),                           # same millisecond, other track: dropped too
        (1, BASE_MS + 50_000, "x"),                           # 40 s after the previous row: kept
        (1, BASE_MS + 79_999, "x"),                           # 29.999 s: flagged
        (1, BASE_MS + 200_000, "z"), (1, BASE_MS + 200_000, "z"),  # exact duplicate: both go
        (2, BASE_MS + 10_000, "x"),                           # other listener unaffected
        (2, BASE_MS + 40_000, "x"),                           # exactly 30 s: kept
    ]
    plays = spark.createDataFrame(rows, "listener_id long, unix_timestamp long, track_id string")
    got = clean.debounce(plays).collect()
    expected = [(1, BASE_MS, "x"), (1, BASE_MS + 50_000, "x"), (2, BASE_MS + 10_000, "x"),
                (2, BASE_MS + 40_000, "x")]
    assert_same_rows(got, expected, "debounce")


def _random_plays(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        listener = rng.choice([1, 1, 1, 2, 3])
        t = rng.choice(["a", "a", "b", "c"])
        ms = BASE_MS + rng.randrange(0, 3 * 86_400_000, 7_919) if rng.random() < 0.5 else \
            BASE_MS + rng.randrange(0, 600_000, 1_000)
        rows.append((listener, ms, t))
    rows += rows[:10]
    return rows


def _brute_debounce(rows):
    flagged = set()
    by_key = {}
    for l, ms, t in rows:
        by_key.setdefault((l, t), []).append(ms)
    for (l, t), times in by_key.items():
        times.sort()
        for a, b in zip(times, times[1:]):
            if b - a < 30_000:
                flagged.add((l, b))
    return [r for r in rows if (r[0], r[1]) not in flagged]


def _brute_gaps(rows):
    out = []
    by_key = {}
    for l, ms, t in set(rows):
        by_key.setdefault((l, t), []).append(ms)
    for (l, t), times in by_key.items():
        times.sort()
        prev = None
        for ms in times:
            out.append((l, t, ms, None if prev is None else ms - prev))
            prev = ms
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_debounce_and_gaps_match_brute_force(spark, seed):
    rows = _random_plays(seed)
    plays = spark.createDataFrame(rows, "listener_id long, unix_timestamp long, track_id string")
    assert_same_rows(clean.debounce(plays).collect(), _brute_debounce(rows), "debounce")
    assert_same_rows(clean.play_gaps(plays).select("listener_id", "track_id", "unix_timestamp", "gap_ms").collect(),
                     _brute_gaps(rows), "play_gaps")


def test_debounce_deals_out_the_plays_of_a_track_by_listener_and_day(spark):
    # Plays that lie together by track, as a join with the tracks leaves them, must not stay so.
    plays = spark.createDataFrame(_random_plays(5), "listener_id long, unix_timestamp long, track_id string").repartition(4, "track_id")
    plan = clean.flagged_times(plays)._jdf.queryExecution().executedPlan().toString()
    before_window = plan[plan.index("Window"):]
    assert re.search(r"hashpartitioning\(listener_id#\w+, _bucket#\w+", before_window)


def test_counts_by_millisecond_match_debounced_plays(spark):
    midnight = BASE_MS - BASE_MS % 86_400_000 + 86_400_000
    rows = _random_plays(4) + [(9, midnight - 10_000, "a"), (9, midnight + 10_000, "a"), (9, midnight + 10_000, "b")]
    plays = spark.createDataFrame(rows, "listener_id long, unix_timestamp long, track_id string")
    kept = Counter((r[0], r[1]) for r in _brute_debounce(rows))
    expected = [(*at, n, at not in kept) for at, n in Counter((r[0], r[1]) for r in rows).items()]
    assert_same_rows(clean.counted_times(plays).select("listener_id", "unix_timestamp", "n", "flagged").collect(), expected)


@pytest.mark.parametrize("bucket_ms", [1_000, 60_000, 86_400_000, 10**15])
def test_bucketed_sequences_do_not_depend_on_bucket_size(spark, bucket_ms):
    rows = _random_plays(11)
    plays = spark.createDataFrame(sorted(set(rows)), "listener_id long, unix_timestamp long, track_id string")
    prev = with_previous(plays, ["listener_id"], "unix_timestamp", F.col("track_id"), "prev_track",
                         tie_breakers=[F.col("track_id")], bucket_ms=bucket_ms)
    ordered = sorted(set(rows))
    expected_prev = []
    for i, (l, ms, t) in enumerate(ordered):
        before = ordered[i - 1] if i and ordered[i - 1][0] == l else None
        expected_prev.append((l, ms, t, before[2] if before else None))
    assert_same_rows(prev.select("listener_id", "unix_timestamp", "track_id", "prev_track").collect(),
                     expected_prev, "with_previous")

    index = running_index(plays, ["listener_id"], "unix_timestamp", "n", tie_breakers=[F.col("track_id")],
                          bucket_ms=bucket_ms)
    counter, expected_index = {}, []
    for l, ms, t in ordered:
        counter[l] = counter.get(l, 0) + 1
        expected_index.append((l, ms, t, counter[l]))
    assert_same_rows(index.select("listener_id", "unix_timestamp", "track_id", "n").collect(), expected_index,
                     "running_index")

    groups = gap_groups(plays, ["listener_id"], "unix_timestamp", lambda gap: gap > 120_000, out="start",
                        bucket_ms=bucket_ms)
    expected_groups, start = [], {}
    last = {}
    for l, ms, t in ordered:
        if l not in last or ms - last[l] > 120_000:
            start[l] = ms
        last[l] = ms
        expected_groups.append((l, ms, t, start[l]))
    assert_same_rows(groups.select("listener_id", "unix_timestamp", "track_id", "start").collect(),
                     expected_groups, "gap_groups")


def test_track_links_keep_list_positions(spark, page_schema):
    t = track("t", artists=("lead", "feat", "lead"))
    df = pages_df(spark, page_schema, [(1, 1, [item(BASE_MS, t)])])
    tracks = clean.batch_tracks(flatten.valid_plays(df))
    links = clean.track_artist_links(tracks).collect()
    assert_same_rows(links, [("t", "lead", 0), ("t", "feat", 1), ("t", "lead", 2)], "links")
    assert sorted(r.artist_id for r in clean.batch_artist_ids(tracks).collect()) == ["feat", "lead"]


def test_close_previous_looks_across_buckets(spark):
    rng = random.Random(4)
    times = sorted(rng.randrange(0, 3000) for _ in range(400))
    rows = [(k, t) for t in times for k in range(3) if rng.random() < 0.3]
    got = with_close_previous(spark.createDataFrame(rows, "k int, t long"), ["k"], "t", 20, "prev", bucket_ms=100)
    expected = []
    for k in range(3):
        own = [t for key, t in rows if key == k]
        expected += [(k, t, p if p is not None and t - p < 20 else None) for p, t in zip([None, *own], own)]
    assert_same_rows(got.select("k", "t", "prev").collect(), expected, "close previous")
