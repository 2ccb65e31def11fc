"""Dashboard totals from partial results of each league and season.

A partial result holds counts and distinct-count sketches. Both can be added up, so
the totals never need the match rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import expressions as E

COUNTS = ["rows", "finished", "scored", "goals", "home_wins"]
SKETCHES = ["teams", "matches"]
GROUP = ["league_code", "season"]

#: Base-2 logarithm of a sketch's buckets; its standard error is about 1.6%.
SKETCH_SIZE = 12


def partial_results(matches: DataFrame) -> DataFrame:
    """One row per league and season: counts, and sketches of its teams and match ids."""
    counts = matches.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(E.finished()).alias("finished"), F.count("home_goals").alias("scored"),
        F.coalesce(F.sum(F.when(E.finished(), F.col("total_goals"))), F.lit(0)).cast("bigint").alias("goals"),
        F.count_if(E.finished() & (F.col("result") == "H")).alias("home_wins"),
        F.hll_sketch_agg("match_id", F.lit(SKETCH_SIZE)).alias("matches"))
    teams = matches.select(*GROUP, F.explode(F.array("home_team", "away_team")).alias("team")).groupBy(*GROUP).agg(
        F.hll_sketch_agg("team", F.lit(SKETCH_SIZE)).alias("teams"))
    same = counts["league_code"].eqNullSafe(teams["league_code"]) & counts["season"].eqNullSafe(teams["season"])
    return counts.join(teams, same).select(*[counts[c] for c in GROUP], *COUNTS, *SKETCHES)


def totals(partials: DataFrame) -> DataFrame:
    """Totals of every league and of the whole table (scope ``all``), from partial results alone."""
    scopes = F.array(F.struct(F.lit("all").alias("scope"), F.lit("All").alias("of")),
                     F.struct(F.lit("league").alias("scope"), F.col("league_code").alias("of")))
    added = partials.select("*", F.inline(scopes)).groupBy("scope", "of").agg(
        *[F.sum(c).alias(c) for c in COUNTS], *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in SKETCHES])
    return added.select(
        "scope", F.col("of").alias("league_code"), "rows", "finished", "scored", "goals",
        F.coalesce(E.ratio(F.col("home_wins") * 100, "finished"), F.lit(0.0)).alias("home_win_pct"),
        F.coalesce(E.ratio("goals", "finished"), F.lit(0.0)).alias("goals_per_match"), *SKETCHES)
