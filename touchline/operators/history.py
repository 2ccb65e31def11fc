"""The full history of every match as the source reported it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.schema import CURATED_COLUMNS
from touchline.operators.dedupe import latest_per_key

HISTORY_COLUMNS = ["league_code", "match_id", "version", "valid_from", "valid_to", "snapshots",
                   *[c for c in CURATED_COLUMNS if c not in ("league_code", "match_id")]]


def match_history(versions: DataFrame) -> DataFrame:
    """Each state of a match with the run dates from and until which it held.

    ``versions`` are normalised records as for ``dedupe_snapshots``; those without a match id have no history. Of each
    run date the latest record counts. A new version starts where any curated column
    differs from the record before, so a state that returns is a new version. All
    windows share one shuffle on (league, match).
    """
    daily = latest_per_key(versions.where(F.col("match_id").isNotNull()), ["league_code", "match_id", "run_date"])
    by_match = Window.partitionBy("league_code", "match_id")
    in_order = by_match.orderBy(F.col("run_date").asc_nulls_first())
    state = F.struct(*CURATED_COLUMNS)
    numbered = daily.select(
        *CURATED_COLUMNS, "run_date", F.row_number().over(in_order).alias("_at"), F.count(F.lit(1)).over(by_match).alias("_n"),
        F.lag(state).over(in_order).alias("_before"))
    starts = numbered.where((F.col("_at") == 1) | ~F.col("_before").eqNullSafe(state))
    return starts.withColumns({
        "version": F.row_number().over(in_order),
        "valid_from": F.col("run_date"),
        "valid_to": F.lead("run_date").over(in_order),
        "snapshots": (F.coalesce(F.lead("_at").over(in_order), F.col("_n") + 1) - F.col("_at")).cast("bigint"),
    }).select(*HISTORY_COLUMNS)
