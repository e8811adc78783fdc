"""Recommendations never repeat a played artist, however many a listener has played."""

from __future__ import annotations

import datetime as dt
import random

from playlog.operators import models


def test_recommendations_skip_played_artists(spark):
    rng = random.Random(3)
    artists = [f"art{i:02d}" for i in range(30)]
    links = [(f"t{i:02d}", a, 0) for i, a in enumerate(artists)]
    plays = []
    for listener in range(12):
        heard = rng.sample(range(30), 3 if listener else 25)  # listener 0 is heavy
        for t in heard:
            for _ in range(rng.randint(1, 4)):
                plays.append((listener, f"t{t:02d}", dt.datetime(2024, 1, 1)))
    plays_df = spark.createDataFrame(plays, "listener_id long, track_id string, played_at timestamp")
    links_df = spark.createDataFrame(links, "track_id string, artist_id string, artist_position int")
    recs = models.recommend_artists(plays_df, links_df, k=4, max_iter=3).collect()
    played = {(l, artists[int(t[1:])]) for l, t, _ in plays}
    by_listener = {}
    for r in recs:
        assert (r.listener_id, r.artist_id) not in played
        by_listener.setdefault(r.listener_id, []).append(r.rank)
    assert set(by_listener) == set(range(12))
    assert sorted(by_listener[0]) == [1, 2, 3, 4]
    assert all(sorted(ranks) == list(range(1, len(ranks) + 1)) for ranks in by_listener.values())
