"""Whole jobs that write: bootstrap, batch ingest, history backfill, stats refresh.

The jobs write through a :class:`~playlog.sources.tables.TableStore`.  The
query functions (``(spark, root)``) open a fresh store in the checkpoint
folder, attach the stored tables of ``root`` to it without copying them,
run the job and return the resulting table; the data folder is only read.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog import schemas
from playlog.functions.text import blank_to_null
from playlog.operators import clean, flatten, lookup, merge, quality, rollups
from playlog.session import scratch_path, written
from playlog.sources import csv_io
from playlog.sources.tables import TableStore, read_table

log = logging.getLogger(__name__)


def open_store(spark: SparkSession, root: str, purpose: str) -> TableStore:
    """A fresh store with the stored tables of ``root`` attached (read-only)."""
    store = TableStore(spark, scratch_path(spark, purpose))
    for table, name in schemas.STORED_TABLE_FILES.items():
        store.attach(table, f"{root.rstrip('/')}/{name}.parquet")
    return store


def bootstrap(store: TableStore) -> DataFrame:
    """Create each missing stored table empty and typed; list the declared columns.

    Existing tables are checked for the declared columns and left untouched.
    """
    for name, spec in schemas.STORED_TABLES.items():
        if not store.create_empty(name):
            have = set(store.read(name).columns)
            missing = [c for c in spec.columns if c not in have]
            if missing:
                raise ValueError(f"table {name} lacks columns {missing}")
    rows = [(name, i, f.name, f.dataType.simpleString().upper(), f.nullable)
            for name, spec in schemas.STORED_TABLES.items() for i, f in enumerate(spec.schema.fields)]
    return store.spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean")


def bootstrap_tables(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root, "bootstrap")
    bootstrap(store)
    return bootstrap(store)


def _distinct_plays(plays: DataFrame) -> DataFrame:
    return plays.dropDuplicates(["listener_id", "unix_timestamp", "track_id"])


def _cursors(stored_plays: DataFrame, decided: DataFrame | None) -> DataFrame:
    """Per listener, the newest play that is stored or that an earlier ingest decided to drop."""
    cursors = stored_plays.select("listener_id", "unix_timestamp")
    if decided is not None:
        cursors = cursors.unionByName(decided)
    return cursors.groupBy("listener_id").agg(F.max("unix_timestamp").alias("unix_timestamp"))


def _landed_items(pages: DataFrame, cursors: DataFrame) -> DataFrame:
    """What the audit needs of each item on ``pages``, and whether it is ``fresh``: a play after its listener's cursor.

    Only fresh plays keep their whole track and their time, since most of what
    pages hold is stored already.
    """
    cursors = cursors.select("listener_id", F.col("unix_timestamp").alias("_cursor"))
    late = F.col("_cursor").isNull() | (F.col("unix_timestamp") > F.col("_cursor"))
    items = quality.audit_items(flatten.play_items(pages), "played_at", "track").join(cursors, "listener_id", "left")
    return (items.withColumn("fresh", F.col("valid") & F.col("track_id").isNotNull() & late).drop("_cursor")
            .withColumns({c: F.when(F.col("fresh"), F.col(c)) for c in ("played_at", "track")}))


def _new_keys(stored_plays: DataFrame, plays: DataFrame) -> DataFrame:
    """Plays to append: lowest track per key, keys not stored yet.

    The stored keys are read from the batch's time range only, which the
    Parquet reader prunes with its row-group statistics.
    """
    rows = merge.keep_lowest(plays.select(*schemas.PLAYED.columns), list(schemas.PLAYED.key), "track_id")
    return merge.insert_absent_in_range(stored_plays, rows, schemas.PLAYED.key, "unix_timestamp")


def merge_into(store: TableStore, table: str, batch: DataFrame, compared: list[str], json_cols: list[str], now) -> None:
    """Upsert ``batch`` into a stored table, unless a key repeats; readers see the old table or the new one."""
    repeated = merge.duplicate_keys(batch, ["id"]).first()
    if repeated is not None:
        raise quality.ConstraintViolation(f"{table} batch repeats the key {repeated.id}")
    store.replace(table, merge.upsert(store.read(table), batch, ["id"], compared, now, json_cols=json_cols))


def batch_links(tracks: DataFrame) -> DataFrame:
    return (tracks.select("id", "artist_ids").transform(clean.track_artist_links)
            .groupBy("track_id", "artist_id").agg(F.min("artist_position").alias("artist_position")))


def _checked(store: TableStore, tracks: DataFrame, artists: DataFrame | None, plays: DataFrame) -> DataFrame:
    """``plays``, written to the scratch folder, once all rows of the run have passed the checks."""
    plays = written(plays.select(*schemas.PLAYED.columns), "new-plays")
    batch = {"track": clean.finalize_tracks(tracks), "track_artist": batch_links(tracks), "played": plays}
    if artists is not None:
        batch["artist"] = artists
    quality.assert_no_violations(quality.written_violations(batch, store.read("track")))
    return plays


def write_dimensions(store: TableStore, tracks: DataFrame, artists: DataFrame | None, now) -> None:
    """Upsert tracks (and artists), then insert every absent link.

    A link may come before its artist: :func:`artists_to_look_up` lists those
    still missing, and their plays count once a later lookup lands them.
    """
    merge_into(store, "track", clean.finalize_tracks(tracks), schemas.TRACK_COMPARED, ["album_images"], now)
    if artists is not None:
        merge_into(store, "artist", artists, schemas.ARTIST_COMPARED, ["images"], now)
    new_links = merge.insert_absent(store.read("track_artist"), batch_links(tracks), schemas.TRACK_ARTIST.key)
    store.append("track_artist", new_links.select(*schemas.TRACK_ARTIST.columns))


def artists_to_look_up(store: TableStore) -> DataFrame:
    """Ids of artists that links name but the artist table lacks: the next lookup's request."""
    known = store.read("artist").select(F.col("id").alias("artist_id"))
    return store.read("track_artist").select("artist_id").distinct().join(known, "artist_id", "left_anti")


def run_ingest(store: TableStore, play_pages: DataFrame, artist_pages: DataFrame, now=None) -> dict:
    """One ingest batch into ``store``; returns its counts, which the table ``ingest_counts`` keeps.

    Steps: plays past each listener's cursor; repeats collapsed; tracks
    cleaned from their newest copy; plays of dropped tracks removed; rapid
    repeats de-bounced; checks; then tracks, artists and links are written,
    and plays last, so a failed run is repaired by running it again.  With the
    plays goes each listener's newest decided play, kept or dropped, so that a
    dropped repeat does not come back alone in the next run.  Counts up to
    ``plays_kept`` account for all items on the pages, the others for what this
    run took from them.
    """
    now = now or datetime.now(timezone.utc)
    stored_plays = store.read("played")
    decided = store.marks("played")
    # One row a listener: written, so that it is broadcast and no item is moved to meet its cursor.
    cursors = written(_cursors(stored_plays, decided), "cursors")
    # Later steps read the columns they need from what is written here; the pages are parsed once.
    items = written(_landed_items(play_pages, cursors), "play-items")
    audit = {r.metric: r.rows for r in quality.ingest_audit(play_pages, items=items).collect()}
    log.info("ingest audit: %s", audit)
    plays = items.where("fresh")
    tracks = written(clean.batch_tracks(plays), "batch-tracks")
    fresh = written(_distinct_plays(plays).select("listener_id", "unix_timestamp", "played_at", "track_id"), "fresh-plays")
    debounced = written(clean.debounce(clean.plays_of_tracks(fresh, tracks)), "kept-plays")
    newest = written(lookup.lookup(clean.batch_artist_ids(tracks), lookup.newest_artists(artist_pages)), "batch-artists")
    artists, left_out = usable_artists(newest)
    new_plays = _checked(store, tracks, artists, _new_keys(stored_plays, debounced))
    write_dimensions(store, tracks, artists, now)
    store.append("played", new_plays, _cursors(fresh, decided))
    audit |= {"tracks_merged": tracks.count(), "artists_left_out": left_out.count(), "plays_added": new_plays.count()}
    store.append("ingest_counts", store.spark.createDataFrame([(now, m, n) for m, n in audit.items()],
                                                              "run_at timestamp, metric string, rows long"))
    return audit


def usable_artists(newest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(artists with all values that the artist table requires, the others)."""
    whole = F.col("followers").isNotNull() & F.col("popularity").isNotNull()
    for name in ("id", "name", "uri"):
        whole = whole & blank_to_null(F.col(name)).isNotNull()
    return newest.where(whole), newest.where(~whole)


def ingest_recent_plays(spark: SparkSession, root: str) -> DataFrame:
    """The play table after one ingest of all landed pages."""
    store = open_store(spark, root, "ingest")
    run_ingest(store, read_table(spark, root, "play_pages"), read_table(spark, root, "artist_pages"))
    return store.read("played")


def run_backfill(store: TableStore, history_files: DataFrame, track_pages: DataFrame, now=None) -> DataFrame:
    """Load history exports into ``store``, ignoring the cursor; returns per-file counts."""
    now = now or datetime.now(timezone.utc)
    audit = flatten.history_audit(history_files)
    counts = audit.agg(F.count_if(~F.col("read")).alias("files_skipped"), F.sum("skipped").alias("entries_skipped")).first()
    log.info("history files skipped: %s, entries skipped: %s", counts.files_skipped, counts.entries_skipped)
    plays = written(_distinct_plays(flatten.history_plays(history_files)), "history-plays")
    wanted = plays.select(F.col("track_id").alias("id")).distinct()
    tracks = written(clean.clean_tracks(lookup.lookup(wanted, lookup.newest_tracks(track_pages))), "history-tracks")
    kept = clean.plays_of_tracks(plays, tracks).select("listener_id", "unix_timestamp", "played_at", "track_id")
    debounced = written(clean.debounce(kept), "kept-plays")
    new_plays = _checked(store, tracks, None, _new_keys(store.read("played"), debounced))
    write_dimensions(store, tracks, None, now)
    store.append("played", new_plays)
    return audit


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The play table after loading every audio history export."""
    store = open_store(spark, root, "backfill")
    run_backfill(store, read_table(spark, root, "history_files"), read_table(spark, root, "track_pages"))
    return store.read("played")


def refresh_stats(store: TableStore, now=None) -> None:
    """Recompute the monthly lead-artist table and replace it whole."""
    now = now or datetime.now(timezone.utc)
    stats = rollups.artist_monthly_seconds(store.read("played"), store.read("track"), store.read("track_artist"))
    stamped = stats.withColumn("created", F.lit(now).cast("timestamp")).withColumn("updated", F.col("created"))
    store.replace(schemas.MONTHLY_ARTIST_STATS.name, stamped)


def refresh_monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root, "stats")
    refresh_stats(store)
    return store.read(schemas.MONTHLY_ARTIST_STATS.name)


def stage_typed_batch(spark: SparkSession, root: str) -> DataFrame:
    """Hand the batch's cleaned tracks over as header CSV and stage them typed like the track table."""
    plays = flatten.valid_plays(read_table(spark, root, "play_pages")).where(F.col("track.id").isNotNull())
    batch = clean.finalize_tracks(clean.batch_tracks(plays))
    path = scratch_path(spark, "staging") + "/track.csv"
    csv_io.write_csv(batch, path)
    target = read_table(spark, root, "stored_tracks").select(*schemas.TRACK_COLUMNS).schema
    return csv_io.stage_csv(spark, path, target, "staging_track")


def csv_export_import(spark: SparkSession, root: str) -> DataFrame:
    """Export the stored artist table to header CSV and read it back with its schema."""
    artists = read_table(spark, root, "stored_artists")
    path = scratch_path(spark, "export") + "/artist.csv"
    csv_io.write_csv(artists, path)
    return csv_io.read_csv(spark, path, artists.schema)
