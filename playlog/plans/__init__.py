"""Jobs over a data folder: each takes (spark, root) and returns a DataFrame.

``root`` is a folder holding one Parquet data set per table: the landed
responses (``play_pages``, ``track_pages``, ``artist_pages``,
``feature_pages``, ``history_files``) and the stored tables
(``stored_tracks``, ``stored_artists``, ``stored_track_artists``,
``stored_plays``).
"""
