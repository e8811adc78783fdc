"""Related artists: estimates against exact similarities of whole audiences."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest
from conftest import DATA_ROOT, ODD
from playlog.operators import audiences
from playlog.sources.tables import read_stored


def _share_within_bounds(found, heard, top=10, error=0.1):
    """The share of artists whose every rank is close to the best possible one, in truth and in the estimate."""
    listed = {}
    for row in found:
        assert row.artist_id != row.related_artist_id
        listed.setdefault(row.artist_id, {})[row.rank] = (row.related_artist_id, row.similarity)
    fine = 0
    for artist, mine in heard.items():
        exact = {other: len(mine & theirs) / len(mine | theirs) for other, theirs in heard.items() if other != artist}
        best, own = sorted(exact.values(), reverse=True)[:top], listed.get(artist, {})
        assert sorted(own) == list(range(1, len(own) + 1)) and len({o for o, _ in own.values()}) == len(own)
        estimates = [own[r][1] for r in sorted(own)]
        assert estimates == sorted(estimates, reverse=True)
        fine += all(s <= error if r not in own else exact[own[r][0]] >= s - error and abs(own[r][1] - exact[own[r][0]]) <= error
                    for r, s in enumerate(best, 1))
    return fine / len(heard)


def _heard(plays, links):
    leads = {}
    for r in links.where("artist_position = 0").collect():
        leads.setdefault(r.track_id, []).append(r.artist_id)
    heard = {}
    for r in plays.select("listener_id", "track_id").distinct().collect():
        for artist in leads.get(r.track_id, []):
            heard.setdefault(artist, set()).add(r.listener_id)
    return heard


@pytest.mark.parametrize("folder", [os.path.join(DATA_ROOT, "sf0.01"), ODD], ids=["sf0.01", "odd"])
def test_estimates_are_close_on_sample_tables(spark, folder):
    plays, links = read_stored(spark, folder, "played"), read_stored(spark, folder, "track_artist")
    assert _share_within_bounds(audiences.related_artists(plays, links).collect(), _heard(plays, links)) >= 0.95


def test_the_few_alike_are_found_among_many_others(spark, monkeypatch):
    # Made-up audiences: groups of three artists share most of their listeners, and everybody has heard one star.
    monkeypatch.setattr(audiences, "NEIGHBOURS", 2)
    dice, plays = random.Random(6), []
    for group in range(150):
        fans = [group * 1000 + i for i in range(40)]
        plays += [(fan, f"{group}-{n}") for n in range(3) for fan in dice.sample(fans, 32)]
        plays += [(fan, "star") for fan in fans]
    played = spark.createDataFrame(plays + plays[:50], "listener_id long, track_id string").repartition(5)
    names = sorted({t for _, t in plays})
    links = spark.createDataFrame([(n, n, 0) for n in names] + [(n, "star", 1) for n in names if n != "star"],
                                  "track_id string, artist_id string, artist_position int")
    assert _share_within_bounds(audiences.related_artists(played, links).collect(), _heard(played, links)) >= 0.95


def test_no_plays(spark):
    plays = spark.createDataFrame([], "listener_id long, track_id string")
    links = spark.createDataFrame([("t", "a", 0)], "track_id string, artist_id string, artist_position int")
    assert audiences.related_artists(plays, links).count() == 0


def test_half_of_each_place_is_compared():
    values = np.arange(2 * audiences.PLACES, dtype=np.uint32).reshape(2, -1) * 40_503
    rows = pd.DataFrame({"artist_id": ["a", "b"], "sketch": [v.tobytes() for v in values]})
    halves = next(audiences._halved(iter([rows])))["halves"]
    assert [np.frombuffer(h, np.uint16).tolist() for h in halves] == (values % 65_536).tolist()
