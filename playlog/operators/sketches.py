"""Approximate aggregates with bounded memory per group.

* Distinct listeners: a mergeable HLL sketch per group (``hll_sketch_agg``);
  small groups stay in the sketch's exact list mode.
* Quantiles: ``percentile_approx`` (a mergeable quantile summary).
* Heavy hitters: ``approx_top_k``, a mergeable summary of the most frequent items.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators import rollups


def distinct_listeners_by_artist(plays: DataFrame, links: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct listeners and exact plays per (lead artist, month).

    ``lg_config_k`` = 14 gives a relative standard error near 0.8%.
    """
    counted = (rollups.with_month(plays).groupBy("track_id", "year", "month")
               .agg(F.hll_sketch_agg("listener_id", lg_config_k).alias("listeners"), F.count("*").alias("n")))
    credited = counted.join(rollups.lead_links(links), "track_id")
    return (credited.groupBy("artist_id", "year", "month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners_estimate"),
                 F.sum("n").alias("plays")))


def listening_quantiles(plays: DataFrame, tracks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: listeners, and approximate median and 90th percentile of listener seconds."""
    per_listener = rollups.listener_monthly_listening(plays, tracks)
    q = F.percentile_approx("sec_listened", [0.5, 0.9], accuracy)
    return (per_listener.groupBy("year", "month")
            .agg(F.count("*").alias("listeners"), q.alias("_q"))
            .select("year", "month", "listeners", F.col("_q")[0].cast("long").alias("p50_sec"),
                    F.col("_q")[1].cast("long").alias("p90_sec")))


def heavy_hitters(items: DataFrame, column: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Items holding at least ``support`` of all rows, with counts within ``error`` of all rows.

    Items below ``support - 2 * error`` of the rows are never reported.  The
    sketch tracks ten items for each ``1 / error``, which keeps its counts
    within a third of the allowed error.
    """
    least, tracked = support - error, math.ceil(10 / error)
    name = "`" + column.replace("`", "``") + "`"
    top = F.expr(f"approx_top_k({name}, {math.ceil(1 / least) + 1}, {tracked}) filter (where {name} is not null)")
    found = items.agg(F.count("*").alias("n"), top.alias("top")).select("n", F.explode("top").alias("top"))
    return found.where(F.col("top.count") >= least * F.col("n")).select(
        F.col("top.item").alias(column), F.col("top.count").alias("plays_estimate"))
