"""playlog: music play-log ingest and listening analytics on Apache Spark.

Landed API responses (recently-played pages, track, artist and audio-feature
lookups, history exports) are flattened, cleaned, de-bounced and merged into
stored track, artist, link and play tables; reports and models then run over
the stored tables.  Every step is a DataFrame transformation, so Catalyst
plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
