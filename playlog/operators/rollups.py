"""Listening-time rollups over the stored play, track, link and artist tables.

Plays are the fact table; tracks, links and artists are dimensions.  The
rollups count plays per (track, month[, listener]) *before* joining the
dimensions: the partial aggregate collapses a hit track's millions of plays
into a few rows per month, the join then touches aggregated rows only, and
``sum(duration) over plays`` is recovered exactly as ``count * duration``.
Each play counts its track's whole duration, and seconds are truncated
after summing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.text import second_image_url
from playlog.functions.times import hour_of, iso_weekday_of, local_date, month_of, year_of
from playlog.operators.ranking import with_rank


def lead_links(links: DataFrame) -> DataFrame:
    """Position-0 links (track_id, artist_id); a track with two leads keeps both."""
    return links.where(F.col("artist_position") == 0).select("track_id", "artist_id")


def lead_durations(tracks: DataFrame, links: DataFrame) -> DataFrame:
    """(track_id, artist_id, duration_ms) for every lead link of a stored track."""
    return (lead_links(links)
            .join(tracks.select(F.col("id").alias("track_id"), "duration_ms"), "track_id"))


def lead_artist_plays(plays: DataFrame, tracks: DataFrame, links: DataFrame) -> DataFrame:
    """Each stored play with its track's duration and each lead artist."""
    return (plays.join(lead_durations(tracks, links), "track_id")
            .select("listener_id", "unix_timestamp", "played_at", "track_id", "artist_id", "duration_ms"))


def with_month(plays: DataFrame, tz: str = "UTC", year: str = "year", month: str = "month") -> DataFrame:
    ts = F.col("played_at")
    return plays.where(ts.isNotNull()).withColumn(year, year_of(ts, tz)).withColumn(month, month_of(ts, tz))


def play_counts(plays: DataFrame, keys: list[str], tz: str = "UTC") -> DataFrame:
    """Plays per (keys, year, month, track_id); plays without a time are left out."""
    return with_month(plays, tz).groupBy(*keys, "year", "month", "track_id").agg(F.count("*").alias("plays"))


def whole(total, unit: int) -> F.Column:
    """``total`` in whole units, cut off; a whole-number division keeps the last digits of large sums."""
    return F.call_function("div", total, F.lit(unit))


def seconds(total_ms) -> F.Column:
    return whole(total_ms, 1000)


def artist_monthly_seconds(plays: DataFrame, tracks: DataFrame, links: DataFrame, tz: str = "UTC") -> DataFrame:
    """Seconds per (year_played, month_played, lead artist)."""
    counted = play_counts(plays, [], tz).join(lead_durations(tracks, links), "track_id")
    return (counted.groupBy("year", "month", "artist_id")
            .agg(seconds(F.sum(F.col("plays") * F.col("duration_ms"))).alias("sec_listened"))
            .select(F.col("year").alias("year_played"), F.col("month").alias("month_played"),
                    "artist_id", "sec_listened"))


def listener_artist_monthly_seconds(plays, tracks, links, tz: str = "UTC") -> DataFrame:
    counted = play_counts(plays, ["listener_id"], tz).join(lead_durations(tracks, links), "track_id")
    return (counted.groupBy("listener_id", "year", "month", "artist_id")
            .agg(seconds(F.sum(F.col("plays") * F.col("duration_ms"))).alias("sec_listened")))


def listener_artist_share(plays, tracks, links, tz: str = "UTC") -> DataFrame:
    """Each lead artist's share of a listener's credited listening time in a month.

    Shares are taken on milliseconds (before truncation to seconds) and sum
    to 1 per (listener, year, month); a track with two leads credits both.
    The per-listener totals come from a grouped aggregate joined back, so a
    heavy listener's rows are never sorted in one task.
    """
    counted = play_counts(plays, ["listener_id"], tz).join(lead_durations(tracks, links), "track_id")
    per = (counted.groupBy("listener_id", "year", "month", "artist_id")
           .agg(F.sum(F.col("plays") * F.col("duration_ms")).alias("_ms")))
    totals = per.groupBy("listener_id", "year", "month").agg(F.sum("_ms").alias("_total"))
    return (per.join(totals, ["listener_id", "year", "month"])
            .select("listener_id", "year", "month", "artist_id", seconds(F.col("_ms")).alias("sec_listened"),
                    (F.col("_ms") / F.col("_total")).alias("share")))


def daily_active_listeners(plays, tz: str = "UTC") -> DataFrame:
    """Per calendar day: distinct listeners with a play, and plays."""
    ts = F.col("played_at")
    return (plays.where(ts.isNotNull()).groupBy(local_date(ts, tz).alias("date"))
            .agg(F.count_distinct("listener_id").alias("listeners"), F.count("*").alias("plays")))


def top_per_group(df: DataFrame, group: list[str], value: str, item: str) -> DataFrame:
    """The row with the largest ``value`` per group, ties to the lowest ``item``.

    An aggregate (``min_by`` over (-value, item)), so it combines map-side.
    """
    order = F.struct((-F.col(value)).alias("v"), F.col(item).alias("i"))
    best = F.min_by(F.struct(F.col(item).alias(item), F.col(value).alias(value)), order)
    return df.groupBy(*group).agg(best.alias("_best")).select(*group, f"_best.{item}", f"_best.{value}")


def listener_top_artist_by_month(plays, tracks, links, tz: str = "UTC") -> DataFrame:
    per = listener_artist_monthly_seconds(plays, tracks, links, tz)
    return top_per_group(per, ["listener_id", "year", "month"], "sec_listened", "artist_id")


def listener_monthly_listening(plays, tracks, tz: str = "UTC") -> DataFrame:
    counted = play_counts(plays, ["listener_id"], tz).join(
        tracks.select(F.col("id").alias("track_id"), "duration_ms"), "track_id")
    return (counted.groupBy("listener_id", "year", "month")
            .agg(F.sum("plays").alias("plays"),
                 seconds(F.sum(F.col("plays") * F.col("duration_ms"))).alias("sec_listened"),
                 F.count("track_id").alias("distinct_tracks")))


def track_monthly_plays(plays, tracks, tz: str = "UTC") -> DataFrame:
    counted = play_counts(plays, ["listener_id"], tz)
    per_track = (counted.groupBy("track_id", "year", "month")
                 .agg(F.sum("plays").alias("plays"), F.count("listener_id").alias("listeners")))
    return (per_track.join(tracks.select(F.col("id").alias("track_id"), "duration_ms"), "track_id")
            .select("track_id", "year", "month", "plays", "listeners",
                    seconds(F.col("plays") * F.col("duration_ms")).alias("sec_listened")))


def top_tracks_of_month(plays, tracks, k: int = 10, tz: str = "UTC") -> DataFrame:
    """The ``k`` most-played tracks per month (ties to the lowest id), with names.

    The rank filter lets Spark cut each partition to its local top ``k``
    before the shuffle, so a month's full track list is never gathered.
    """
    counted = play_counts(plays, [], tz).join(tracks.select(F.col("id").alias("track_id")), "track_id", "left_semi")
    w = Window.partitionBy("year", "month").orderBy(F.desc("plays"), "track_id")
    top = counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(tracks.select(F.col("id").alias("track_id"), "name"), "track_id")
            .select("year", "month", F.col("rank").cast("int"), "track_id", "name", "plays"))


def album_monthly_seconds(plays, tracks, tz: str = "UTC") -> DataFrame:
    counted = play_counts(plays, [], tz).join(
        tracks.select(F.col("id").alias("track_id"), "album_id", "duration_ms"), "track_id")
    return (counted.groupBy("album_id", "year", "month")
            .agg(F.sum("plays").alias("plays"),
                 seconds(F.sum(F.col("plays") * F.col("duration_ms"))).alias("sec_listened")))


def artist_genres(artists: DataFrame) -> DataFrame:
    """Distinct (artist id, genre) with genres lower-cased and without white space around; empty ones dropped."""
    g = F.lower(F.regexp_replace("genre", r"^\s+|\s+$", ""))
    return (artists.select(F.col("id").alias("artist_id"), F.explode("genres").alias("genre"))
            .select("artist_id", g.alias("genre")).where(F.col("genre").isNotNull() & (F.col("genre") != ""))
            .distinct())


def genre_monthly_seconds(plays, tracks, links, artists, tz: str = "UTC") -> DataFrame:
    counted = play_counts(plays, [], tz).join(lead_durations(tracks, links), "track_id")
    credited = counted.join(artist_genres(artists), "artist_id")
    return (credited.groupBy("genre", "year", "month")
            .agg(F.sum("plays").alias("plays"),
                 seconds(F.sum(F.col("plays") * F.col("duration_ms"))).alias("sec_listened")))


def hourly_listening_profile(plays, tz: str = "UTC") -> DataFrame:
    ts = F.col("played_at")
    return (plays.where(ts.isNotNull())
            .groupBy("listener_id", iso_weekday_of(ts, tz).alias("weekday"), hour_of(ts, tz).alias("hour"))
            .agg(F.count("*").alias("plays")))


def artist_discoveries(plays, links) -> DataFrame:
    """First credited play of each (listener, lead artist), and the play count."""
    per_track = plays.groupBy("listener_id", "track_id").agg(F.min("unix_timestamp").alias("unix_timestamp"), F.count("*").alias("n"))
    credited = per_track.join(lead_links(links), "track_id")
    first = F.min(F.struct("unix_timestamp", "track_id"))
    return (credited.groupBy("listener_id", "artist_id")
            .agg(first.alias("_first"), F.sum("n").alias("plays"))
            .select("listener_id", "artist_id", F.col("_first.unix_timestamp").alias("first_unix_timestamp"),
                    F.col("_first.track_id").alias("first_track_id"), "plays"))


def tracks_with_several_leads(links) -> DataFrame:
    leads = lead_links(links)
    return (leads.groupBy("track_id")
            .agg(F.count("*").alias("_n"), F.array_sort(F.collect_set("artist_id")).alias("lead_artist_ids"))
            .where(F.col("_n") >= 2).select("track_id", "lead_artist_ids"))


def listener_cursors(plays) -> DataFrame:
    """Each listener's largest stored epoch millisecond: where the next fetch starts."""
    return plays.groupBy("listener_id").agg(F.max("unix_timestamp").alias("cursor_ms"))


def month_index(year, month):
    return year * 12 + month - 1


def artist_month_over_month(plays, tracks, links, tz: str = "UTC") -> DataFrame:
    """Each artist's monthly seconds and rank beside those of the calendar month before."""
    monthly = artist_monthly_seconds(plays, tracks, links, tz).select(
        F.col("year_played").alias("year"), F.col("month_played").alias("month"), "artist_id", "sec_listened")
    ranked = with_rank(monthly, ["year", "month"], [F.desc("sec_listened"), "artist_id"]).withColumns(
        {"rank": F.col("rank").cast("int"), "_m": month_index(F.col("year"), F.col("month"))})
    prev = ranked.select("artist_id", (F.col("_m") + 1).alias("_m"), F.col("sec_listened").alias("_prev_sec"),
                         F.col("rank").alias("prev_rank"))
    return (ranked.join(prev, ["artist_id", "_m"], "left")
            .select("year", "month", "artist_id", "sec_listened", "rank",
                    F.coalesce("_prev_sec", F.lit(0)).cast("long").alias("prev_sec"),
                    (F.col("sec_listened") - F.coalesce("_prev_sec", F.lit(0))).cast("long").alias("change"),
                    "prev_rank"))


def month_bounds(year: int, month: int):
    """[start, end) of a UTC month as ISO text."""
    end_y, end_m = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01T00:00:00Z", f"{end_y:04d}-{end_m:02d}-01T00:00:00Z"


def artist_seconds_of_month(plays, tracks, links, year: int, month: int) -> DataFrame:
    """Seconds per lead artist over plays in one UTC month (a range filter on played_at)."""
    start, end = month_bounds(year, month)
    in_month = plays.where((F.col("played_at") >= F.to_timestamp(F.lit(start)))
                           & (F.col("played_at") < F.to_timestamp(F.lit(end))))
    counted = in_month.groupBy("track_id").agg(F.count("*").alias("plays"))
    return (counted.join(lead_durations(tracks, links), "track_id")
            .groupBy("artist_id").agg(seconds(F.sum(F.col("plays") * F.col("duration_ms"))).alias("sec_listened")))


def with_artist_card(top: DataFrame, artists: DataFrame) -> DataFrame:
    """Name, second image and whole minutes for a chosen artist per row."""
    return (top.join(artists.select(F.col("id").alias("artist_id"), "name", "images"), "artist_id")
            .withColumn("image", second_image_url(F.col("images")))
            .withColumn("min_listened", F.floor(F.col("sec_listened") / 60).cast("long")))


def top_artist_of_month(plays, tracks, links, artists, year: int, month: int) -> DataFrame:
    """Zero or one row: the month's most-listened lead artist among known artists."""
    if not 1 <= month <= 12:
        return with_artist_card(
            artist_seconds_of_month(plays, tracks, links, 1970, 1).limit(0)
            .select(F.lit(year).alias("year"), F.lit(month).alias("month"), "artist_id", "sec_listened"),
            artists).select("year", "month", "artist_id", "name", "image", "min_listened")
    per_artist = artist_seconds_of_month(plays, tracks, links, year, month).join(
        artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi")
    best = top_per_group(per_artist.withColumn("year", F.lit(year)).withColumn("month", F.lit(month)),
                         ["year", "month"], "sec_listened", "artist_id")
    return with_artist_card(best, artists).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "artist_id", "name", "image", "min_listened")


def top_artist_by_month(plays, tracks, links, artists, tz: str = "UTC") -> DataFrame:
    """For every month with credited plays, the top known lead artist."""
    monthly = artist_monthly_seconds(plays, tracks, links, tz).join(
        artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi")
    best = top_per_group(monthly.select(F.col("year_played").alias("year"), F.col("month_played").alias("month"),
                                        "artist_id", "sec_listened"),
                         ["year", "month"], "sec_listened", "artist_id")
    return with_artist_card(best, artists).select("year", "month", "artist_id", "name", "image", "min_listened")


def listening_dates(plays, tz: str = "UTC") -> DataFrame:
    return (plays.where(F.col("played_at").isNotNull())
            .select("listener_id", local_date(F.col("played_at"), tz).alias("date")).distinct())


def listening_streaks(plays, tz: str = "UTC") -> DataFrame:
    """Maximal runs of consecutive listening dates per listener.

    A listener has at most one row per calendar day, so the per-listener
    window stays small however heavy the listener is.
    """
    dates = listening_dates(plays, tz)
    w = Window.partitionBy("listener_id").orderBy("date")
    keyed = dates.withColumn("_k", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    return (keyed.groupBy("listener_id", "_k")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").cast("int").alias("days"))
            .drop("_k"))


def listener_year_review(plays, tracks, links, artists, tz: str = "UTC") -> DataFrame:
    """One row per listener and year: plays, minutes, variety, new artists, top track and top artist.

    Plays are counted per track first; everything else is computed from those
    counts.  An artist is new in the first year in which a play credits them.
    Ties for a top place go to the lowest id.
    """
    year = ["listener_id", "year"]
    counted = (plays.where(F.col("played_at").isNotNull()).groupBy("listener_id", year_of(F.col("played_at"), tz).alias("year"), "track_id")
               .agg(F.count("*").alias("plays"))
               .join(tracks.select(F.col("id").alias("track_id"), "name", "duration_ms"), "track_id")
               .withColumn("ms", F.col("plays") * F.col("duration_ms")))
    listened = counted.groupBy(*year).agg(
        F.sum("plays").alias("plays"), whole(whole(F.sum("ms"), 1000), 60).alias("min_listened"),
        F.count_distinct("track_id").alias("tracks"), F.min(F.struct(-F.col("plays"), "track_id", "name")).alias("top"))
    credited = (counted.join(lead_links(links), "track_id").groupBy(*year, "artist_id")
                .agg(F.coalesce(seconds(F.sum("ms")), F.lit(0)).alias("sec")))
    first = F.min("year").over(Window.partitionBy("listener_id", "artist_id"))
    by_artist = credited.withColumn("new", F.col("year") == first).groupBy(*year).agg(
        F.count("*").alias("artists"), F.count_if("new").alias("new_artists"),
        F.min(F.struct(-F.col("sec"), "artist_id")).alias("best"))
    named = artists.select(F.col("id").alias("top_artist_id"), F.col("name").alias("top_artist"))
    return (listened.join(by_artist, year, "left").withColumn("top_artist_id", F.col("best.artist_id"))
            .join(named, "top_artist_id", "left")
            .select(*year, "plays", "min_listened", "tracks", F.coalesce("artists", F.lit(0)).cast("long").alias("artists"),
                    F.coalesce("new_artists", F.lit(0)).cast("long").alias("new_artists"),
                    F.col("top.track_id").alias("top_track_id"), F.col("top.name").alias("top_track"),
                    "top_artist_id", "top_artist"))
