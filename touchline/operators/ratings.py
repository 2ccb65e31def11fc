"""Elo strength ratings of teams, match by match."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import expressions as E
from touchline.operators.features import form_order_of_rows
from touchline.operators.ordering import number_rows
from touchline.session import work_dir

FIRST_RATING, STEP, SCALE = 1500.0, 20.0, 400.0

#: Matches of a league that one task rates before the ratings are handed on.
MATCHES_AT_ONCE = 1_000_000

RATED = ("match_id bigint, date timestamp, league_code string, home_team string, away_team string, result string, "
         "position bigint, home_rating double, away_rating double, home_expected double, home_after double, away_after double")


def team_ratings(curated: DataFrame) -> DataFrame:
    """Both teams' ratings before every finished match, and the score expected of the home team.

    A league's matches are taken one after another in form order, across seasons. Every
    result moves the ratings of its two teams, so a later match needs all earlier ones. The
    history of a league is cut into slices: tasks rate one slice of each league at a time,
    starting from a small table of the ratings that the slices before it left behind. Each slice is stored.
    """
    spark = curated.sparkSession
    played = curated.where(E.finished() & F.col("result").isNotNull() & (F.col("home_team") != F.col("away_team")))
    rows = number_rows(played, form_order_of_rows(), "position", ["league_code"]).select(*[f.split()[0] for f in RATED.split(", ")[:7]])
    out = work_dir(spark, "ratings")
    spark.createDataFrame([], RATED).write.parquet(out)
    current = spark.createDataFrame([], "league_code string, team string, rating double")
    for first in range(0, rows.agg(F.max("position")).first()[0] or 0, MATCHES_AT_ONCE):
        part = rows.where((F.col("position") > first) & (F.col("position") <= first + MATCHES_AT_ONCE))
        folder = f"{out}/slice={first}"
        part.groupBy("league_code").cogroup(current.groupBy("league_code")).applyInArrow(_rate, RATED).write.parquet(folder)
        last = spark.read.parquet(folder).select("league_code", "position", F.inline(F.array(
            F.struct(F.col("home_team").alias("team"), F.col("home_after").alias("rating")),
            F.struct(F.col("away_team").alias("team"), F.col("away_after").alias("rating"))))).groupBy("league_code", "team").agg(
            F.max_by("rating", "position").alias("rating"))
        current = last.unionByName(current.join(last, ["league_code", "team"], "left_anti")).checkpoint()
    return spark.read.schema(RATED).parquet(out).drop("position", "home_after", "away_after", "slice")


def _rate(matches: pa.Table, ratings: pa.Table) -> pa.Table:
    """Rate one league's slice of matches, given the ratings so far."""
    known = dict(zip(ratings["team"].to_pylist(), ratings["rating"].to_pylist(), strict=True))
    matches = matches.sort_by("position")
    columns = ([], [], [], [], [])
    for home, away, result in zip(*(matches[c].to_pylist() for c in ("home_team", "away_team", "result")), strict=True):
        a, b = known.get(home, FIRST_RATING), known.get(away, FIRST_RATING)
        expected = 1 / (1 + 10 ** ((b - a) / SCALE))
        change = STEP * ((1.0 if result == "H" else 0.5 if result == "D" else 0.0) - expected)
        known[home], known[away] = a + change, b - change
        for column, value in zip(columns, (a, b, expected, a + change, b - change), strict=True):
            column.append(value)
    for name, column in zip(("home_rating", "away_rating", "home_expected", "home_after", "away_after"), columns, strict=True):
        matches = matches.append_column(name, pa.array(column, pa.float64()))
    return matches
