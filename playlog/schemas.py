"""Declared schemas of the stored tables, with keys and required columns.

The stored tables are the track dimension, the artist dimension, the ordered
track-artist link, the play fact (keyed by listener and millisecond) and the
audio-features table.  Each is declared once here; the merge, quality and
bootstrap code all read these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    audited: bool = False

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields if not f.nullable)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def compared(self) -> list[str]:
        """Columns whose change makes an upsert update the row."""
        skip = set(self.key) | {"created", "updated"}
        return [c for c in self.columns if c not in skip]


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


S, I, B, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()
AS = T.ArrayType(T.StringType(), True)

AUDIT = [_f("created", TS), _f("updated", TS)]

TRACK = TableSpec("track", T.StructType([
    _f("id", S, False), _f("name", S, False), _f("popularity", I, False), _f("duration_ms", I, False),
    _f("album_id", S, False), _f("album_name", S, False), _f("album_images", S), _f("uri", S, False),
    *AUDIT]), ("id",), audited=True)

AUDIO_FEATURE_FIELDS = ["danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
                        "instrumentalness", "liveness", "valence", "tempo", "time_signature", "analysis_url"]
_AUDIO_TYPES = {"key": I, "mode": I, "time_signature": I, "analysis_url": S}

AUDIO_FEATURES = TableSpec("audio_features", T.StructType(
    [_f("track_id", S, False)] + [_f(c, _AUDIO_TYPES.get(c, D)) for c in AUDIO_FEATURE_FIELDS] + AUDIT),
    ("track_id",), audited=True)

ARTIST = TableSpec("artist", T.StructType([
    _f("id", S, False), _f("name", S, False), _f("followers", I, False), _f("genres", AS),
    _f("popularity", I, False), _f("uri", S, False), _f("images", S), *AUDIT]), ("id",), audited=True)

TRACK_ARTIST = TableSpec("track_artist", T.StructType([
    _f("track_id", S, False), _f("artist_id", S, False), _f("artist_position", I, False)]),
    ("track_id", "artist_id"))

PLAYED = TableSpec("played", T.StructType([
    _f("unix_timestamp", B, False), _f("played_at", TS), _f("track_id", S, False), _f("listener_id", B, False)]),
    ("listener_id", "unix_timestamp"))

MONTHLY_ARTIST_STATS = TableSpec("artists_listened_monthly", T.StructType([
    _f("year_played", I, False), _f("month_played", I, False), _f("artist_id", S, False),
    _f("sec_listened", B, False), *AUDIT]), ("year_played", "month_played", "artist_id"))

STORED_TABLES = {spec.name: spec for spec in (TRACK, AUDIO_FEATURES, ARTIST, TRACK_ARTIST, PLAYED)}

# Foreign keys: (child table, child column) -> (parent table, parent column).
FOREIGN_KEYS = {
    ("audio_features", "track_id"): ("track", "id"),
    ("track_artist", "track_id"): ("track", "id"),
    ("track_artist", "artist_id"): ("artist", "id"),
    ("played", "track_id"): ("track", "id"),
}

# Columns a track must have (non-null, non-empty) to be stored.
TRACK_REQUIRED = ["id", "name", "popularity", "duration_ms", "album_id", "album_name", "uri"]
TRACK_COMPARED = ["name", "popularity", "duration_ms", "album_id", "album_name", "album_images", "uri"]
TRACK_COLUMNS = ["id", "name", "popularity", "duration_ms", "album_id", "album_name", "album_images", "uri"]
TRACK_WITH_ARTISTS = ["id", "name", "popularity", "duration_ms", "artist_ids", "artist_names",
                      "album_id", "album_name", "album_images", "uri"]
ARTIST_COLUMNS = ["id", "name", "followers", "genres", "popularity", "uri", "images"]
ARTIST_COMPARED = ["name", "followers", "genres", "popularity", "uri", "images"]

# Landed response tables and the stored tables an earlier ingest left behind,
# as they are named in a data folder.
STORED_TABLE_FILES = {"track": "stored_tracks", "artist": "stored_artists",
                      "track_artist": "stored_track_artists", "played": "stored_plays"}
