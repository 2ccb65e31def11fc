"""Row validation with a quarantine reason instead of silent drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.schema import CURATED_COLUMNS


def match_reason():
    """First failing test of a curated row, NULL when the row is valid."""
    return (F.when(F.col("match_id").isNull(), "null_id")
             .when(F.col("date").isNull(), "null_date")
             .when(F.col("home_team").isNull() | F.col("away_team").isNull(), "null_team")
             .when(F.col("home_team") == F.col("away_team"), "same_team")
             .when((F.col("home_goals") < 0) | (F.col("away_goals") < 0), "negative_goals"))


def valid_matches(curated: DataFrame) -> DataFrame:
    """Every row once with ``reason``: NULL for valid rows (NULL goals are valid)."""
    return curated.select(*CURATED_COLUMNS, match_reason().alias("reason"))


def drop_invalid(curated: DataFrame) -> DataFrame:
    """Only the valid rows, in the curated columns."""
    return valid_matches(curated).where(F.col("reason").isNull()).select(*CURATED_COLUMNS)


def fixture_validation(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Reason a fixture request cannot be scored, NULL when it can.

    Tests in order: a NULL side, the same team twice, a name unknown to the
    team list, a repeat of an earlier request (smaller id) for the same
    competition, pair and kick-off.
    """
    known = teams.where(F.col("name").isNotNull()).select(F.col("name").alias("_name")).distinct()
    k_home = known.select(F.col("_name").alias("_home_known"))
    k_away = known.select(F.col("_name").alias("_away_known"))
    # The first request of each (competition, pair, kick-off) by id: a partial
    # aggregation, so a pair requested very often is combined map-side.
    request = ["competition_code", "home_team", "away_team", "kickoff"]
    firsts = fixtures.groupBy(*request).agg(F.min("fixture_id").alias("_first"))
    same = [fixtures[c].eqNullSafe(firsts[c]) for c in request]
    with_flags = (fixtures.join(firsts, same, "left").select(fixtures["*"], "_first")
                  .join(k_home, F.col("home_team") == F.col("_home_known"), "left")
                  .join(k_away, F.col("away_team") == F.col("_away_known"), "left"))
    reason = (F.when(F.col("home_team").isNull() | F.col("away_team").isNull(), "null_team")
               .when(F.col("home_team") == F.col("away_team"), "same_team")
               .when(F.col("_home_known").isNull() | F.col("_away_known").isNull(), "unknown_team")
               .when(F.col("fixture_id") > F.col("_first"), "repeat"))
    return with_flags.select("fixture_id", reason.alias("reason"))
