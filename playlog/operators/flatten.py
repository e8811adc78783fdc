"""Flatten landed API responses into flat rows.

Every flattener explodes one array per landed row with its position, so the
work is spread exactly like the landed rows (no shuffle), and skips NULL
elements: a NULL element is an id the API did not find, or an episode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog import schemas
from playlog.functions.text import track_id_from_uri
from playlog.functions.times import epoch_millis, parse_iso_instant

AUDIO_FEATURE_ELEMENT = T.StructType(
    [T.StructField("id", T.StringType())]
    + [T.StructField(c, schemas.AUDIO_FEATURES.schema[c].dataType) for c in schemas.AUDIO_FEATURE_FIELDS])

HISTORY_ENTRY = T.StructType([
    T.StructField("ts", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("ms_played", T.LongType()),
    T.StructField("conn_country", T.StringType()),
    T.StructField("master_metadata_track_name", T.StringType()),
    T.StructField("master_metadata_album_artist_name", T.StringType()),
    T.StructField("spotify_track_uri", T.StringType()),
    T.StructField("spotify_episode_uri", T.StringType()),
    T.StructField("reason_end", T.StringType()),
    T.StructField("shuffle", T.BooleanType()),
    T.StructField("skipped", T.BooleanType()),
])

AUDIO_HISTORY_PREFIX = "Streaming_History_Audio_"


def track_fields(track: str) -> list:
    """The flat track columns of a track struct, artist lists in list order."""
    t = F.col(track)
    return [
        t["id"].alias("id"), t["name"].alias("name"), t["popularity"].alias("popularity"),
        t["duration_ms"].alias("duration_ms"),
        t["artists"]["id"].alias("artist_ids"), t["artists"]["name"].alias("artist_names"),
        t["album"]["id"].alias("album_id"), t["album"]["name"].alias("album_name"),
        t["album"]["images"].alias("album_images"), t["uri"].alias("uri"),
    ]


def play_items(pages: DataFrame) -> DataFrame:
    """Every element of every recently-played page, with its parse status.

    Columns: listener_id, page_id, fetched_at, cursor_ms, position,
    item_present, track_present, played_at_text, played_at, unix_timestamp,
    track (the track struct) and valid (item and track present and the time
    parses).  A page row that occurs twice gives its elements twice.
    """
    exploded = pages.select(
        "listener_id", "page_id", "fetched_at", "cursor_ms",
        F.posexplode("items").alias("position", "item"))
    played_at = parse_iso_instant(F.col("item.played_at"))
    return (exploded
            .withColumn("played_at", played_at)
            .select(
                "listener_id", "page_id", "fetched_at", "cursor_ms", F.col("position").cast("int").alias("position"),
                F.col("item").isNotNull().alias("item_present"),
                F.col("item.track").isNotNull().alias("track_present"),
                F.col("item.played_at").alias("played_at_text"),
                "played_at",
                epoch_millis(F.col("played_at")).alias("unix_timestamp"),
                F.col("item.track").alias("track"))
            .withColumn("valid", F.col("item_present") & F.col("track_present") & F.col("played_at").isNotNull()))


def valid_plays(pages: DataFrame) -> DataFrame:
    """Play items that are present, carry a track and have a parseable time."""
    return play_items(pages).where("valid")


def flatten_plays(pages: DataFrame) -> DataFrame:
    """One flat row per valid play item: listener, page, time and track fields."""
    plays = valid_plays(pages)
    return plays.select(
        "listener_id", "page_id", "unix_timestamp", "played_at",
        F.col("track.id").alias("track_id"), F.col("track.name").alias("track_name"),
        F.col("track.popularity").alias("popularity"), F.col("track.duration_ms").alias("duration_ms"),
        F.col("track.artists.id").alias("artist_ids"), F.col("track.artists.name").alias("artist_names"),
        F.col("track.album.id").alias("album_id"), F.col("track.album.name").alias("album_name"),
        F.col("track.album.images").alias("album_images"), F.col("track.uri").alias("track_uri"))


def parse_play_times(pages: DataFrame) -> DataFrame:
    """Every non-null item with its time text, parsed instant and epoch ms."""
    return (play_items(pages).where("item_present")
            .select("page_id", "position", "played_at_text", "played_at", "unix_timestamp"))


def track_elements(pages: DataFrame) -> DataFrame:
    """Non-null tracks of track-lookup pages with page id, time and position."""
    return (pages.select("page_id", "fetched_at", F.posexplode("tracks").alias("position", "track"))
            .where(F.col("track").isNotNull()))


def flatten_tracks(pages: DataFrame) -> DataFrame:
    """One row per returned track of each track-lookup page."""
    return track_elements(pages).select("page_id", "fetched_at", *track_fields("track"))


def artist_fields(artist: str) -> list:
    a = F.col(artist)
    return [a["id"].alias("id"), a["name"].alias("name"), a["followers"]["total"].alias("followers"),
            a["genres"].alias("genres"), a["popularity"].alias("popularity"), a["uri"].alias("uri"),
            a["images"].alias("images")]


def artist_elements(pages: DataFrame) -> DataFrame:
    return (pages.select("page_id", "fetched_at", F.posexplode("artists").alias("position", "artist"))
            .where(F.col("artist").isNotNull()))


def flatten_artists(pages: DataFrame) -> DataFrame:
    """One row per returned artist of each artist-lookup page."""
    return artist_elements(pages).select("page_id", "fetched_at", *artist_fields("artist"))


def audio_feature_elements(pages: DataFrame) -> DataFrame:
    """Non-null objects of audio-feature bodies (bare JSON arrays), with position.

    The body is parsed as a whole text, so a NULL element never hides the
    valid elements beside it; missing keys become NULL, extra keys are ignored.
    """
    parsed = F.from_json("body", T.ArrayType(AUDIO_FEATURE_ELEMENT))
    return (pages.select("page_id", "fetched_at", F.posexplode(parsed).alias("position", "f"))
            .where(F.col("f").isNotNull())
            .select("page_id", "fetched_at", "position", F.col("f.id").alias("track_id"),
                    *[F.col(f"f.{c}").alias(c) for c in schemas.AUDIO_FEATURE_FIELDS]))


def flatten_audio_features(pages: DataFrame) -> DataFrame:
    return audio_feature_elements(pages).drop("position")


def audio_history_files(files: DataFrame) -> DataFrame:
    """History export files whose base name marks them as audio history."""
    base = F.regexp_extract("file_name", r"([^/]*)$", 1)
    return files.where(base.startswith(AUDIO_HISTORY_PREFIX) & base.endswith(".json"))


def history_entries(files: DataFrame) -> DataFrame:
    """Entries of audio history files, with the derived track id and time.

    Columns: listener_id, file_name, entry (the parsed entry), track_id
    (NULL unless the URI is a track URI), played_at, unix_timestamp.
    """
    entries = (audio_history_files(files)
               .select("listener_id", "file_name",
                       F.explode(F.from_json("body", T.ArrayType(HISTORY_ENTRY))).alias("entry"))
               .where(F.col("entry").isNotNull()))
    played_at = parse_iso_instant(F.col("entry.ts"))
    return entries.select(
        "listener_id", "file_name", "entry",
        track_id_from_uri(F.col("entry.spotify_track_uri")).alias("track_id"),
        played_at.alias("played_at"), epoch_millis(played_at).alias("unix_timestamp"))


def history_plays(files: DataFrame) -> DataFrame:
    """Plays of audio history exports; entries without a track URI are skipped."""
    return (history_entries(files)
            .where(F.col("track_id").isNotNull() & (F.col("track_id") != "") & F.col("played_at").isNotNull())
            .select("listener_id", "file_name", "unix_timestamp", "played_at", "track_id"))


def history_audit(files: DataFrame) -> DataFrame:
    """Per history file: whether it was read, entries kept and entries skipped."""
    entries = history_entries(files)
    kept = F.col("track_id").isNotNull() & (F.col("track_id") != "") & F.col("played_at").isNotNull()
    counted = (entries.groupBy("listener_id", "file_name")
               .agg(F.count_if(kept).alias("kept"), F.count_if(~kept).alias("skipped")))
    return (files.select("listener_id", "file_name")
            .join(counted, ["listener_id", "file_name"], "left")
            .join(audio_history_files(files).select("file_name", F.lit(True).alias("read")), "file_name", "left")
            .select("listener_id", "file_name", F.coalesce("read", F.lit(False)).alias("read"),
                    F.coalesce("kept", F.lit(0)).alias("kept"), F.coalesce("skipped", F.lit(0)).alias("skipped")))
