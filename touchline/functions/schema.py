"""Declared schemas of the match tables.

Schemas are always declared, never inferred: partition discovery would
otherwise read ``season`` back as ``int`` and raw JSON would get whatever
shape the first file happens to have.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The curated match table: one row per match record, every column nullable.
CURATED_COLUMNS = [
    "match_id", "date", "competition", "competition_code", "season",
    "home_team", "away_team", "home_goals", "away_goals", "total_goals",
    "result", "status", "referee", "venue", "league_code",
]

CURATED_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("competition", T.StringType()),
    T.StructField("competition_code", T.StringType()),
    T.StructField("season", T.LongType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_goals", T.LongType()),
    T.StructField("away_goals", T.LongType()),
    T.StructField("total_goals", T.LongType()),
    T.StructField("result", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("referee", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("league_code", T.StringType()),
])

# Landed snapshot records: one row per element of a landed JSON file.
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_path", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("doc", T.StringType()),
])

# Stored API responses: one row per HTTP request.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("competition_code", T.StringType()),
    T.StructField("date_from", T.DateType()),
    T.StructField("date_to", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.LongType()),
    T.StructField("body", T.StringType()),
])

FIXTURE_SCHEMA = T.StructType([
    T.StructField("fixture_id", T.LongType()),
    T.StructField("competition_code", T.StringType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("kickoff", T.TimestampType()),
    T.StructField("requested_at", T.TimestampType()),
])

TEAM_SCHEMA = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("tla", T.StringType()),
    T.StructField("crest_url", T.StringType()),
    T.StructField("competition_code", T.StringType()),
    T.StructField("founded", T.LongType()),
])

COMPETITION_SCHEMA = T.StructType([
    T.StructField("competition_code", T.StringType()),
    T.StructField("competition_id", T.LongType()),
    T.StructField("competition_name", T.StringType()),
    T.StructField("alt_name", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("tier", T.LongType()),
    T.StructField("plan", T.StringType()),
])

TABLE_SCHEMAS = {
    "curated_matches": CURATED_SCHEMA,
    "match_snapshots": SNAPSHOT_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    "fixtures": FIXTURE_SCHEMA,
    "teams": TEAM_SCHEMA,
    "competitions": COMPETITION_SCHEMA,
}

# The seven model features, in model-input order.
FEATURE_COLUMNS = [
    "home_form", "away_form", "home_goals_avg", "away_goals_avg",
    "home_conceded_avg", "away_conceded_avg", "home_advantage",
]

# Outcome labels and their class index in the models: home win, draw, away win.
OUTCOMES = ["H", "D", "A"]
