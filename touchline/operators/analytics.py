"""Dashboard and SQL-report aggregates over the curated match table.

All are single hash aggregations with partial (map-side) aggregation, so a
dominant league or team is combined inside each task before the shuffle.
Denominators differ on purpose between reports, as documented per function,
and both roundings are explicit: SQL reports round half up, dashboard
figures round half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import expressions as E

FIN = E.finished


def top_scorers(curated: DataFrame, k: int = 10) -> DataFrame:
    """The k teams with most goals in finished matches, all leagues and seasons.

    Each side counts as a team row when its own goals are known.
    """
    sides = curated.where(FIN()).select(F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_goals").alias("goals")),
        F.struct(F.col("away_team").alias("team"), F.col("away_goals").alias("goals")))))
    agg = (sides.where(F.col("goals").isNotNull())
           .groupBy("team").agg(
               F.sum(F.col("goals").cast("double")).alias("total_goals_scored"),
               F.count(F.lit(1)).alias("matches_played"),
               E.round_half_up(F.avg(F.col("goals").cast("double")), 2).alias("goals_per_game")))
    return agg.orderBy(F.col("total_goals_scored").desc(), F.col("team").asc_nulls_last()).limit(k)


def home_advantage(curated: DataFrame) -> DataFrame:
    """Home, away and draw shares per competition over finished matches with a result."""
    r = F.col("result")
    agg = (curated.where(FIN() & r.isNotNull())
           .groupBy("competition").agg(
               F.count(F.lit(1)).alias("total_matches"),
               F.count_if(r == "H").alias("home_wins"),
               F.count_if(r == "A").alias("away_wins"),
               F.count_if(r == "D").alias("draws")))

    def pct(c):
        return E.round_half_up(F.col(c) * 100.0 / F.col("total_matches"), 1)

    return agg.select("competition", "total_matches", "home_wins", "away_wins", "draws",
                      pct("home_wins").alias("home_win_pct"),
                      pct("away_wins").alias("away_win_pct"),
                      pct("draws").alias("draw_pct")).orderBy(
        F.col("home_win_pct").desc(), F.col("competition").asc_nulls_last())


def goals_per_round(curated: DataFrame) -> DataFrame:
    """Goals per calendar week (Monday 00:00 UTC) per competition and season,
    over finished matches with a goal total."""
    src = curated.where(FIN() & F.col("total_goals").isNotNull())
    return (src.groupBy("competition", F.col("season").cast("string").alias("season"),
                        E.week_start("date").alias("round_week"))
            .agg(F.count(F.lit(1)).alias("matches_in_round"),
                 F.sum("total_goals").alias("goals_in_round"),
                 E.round_half_up(F.avg(F.col("total_goals").cast("double")), 2).alias("avg_goals_per_match"),
                 F.max("total_goals").alias("max_goals_in_match"),
                 F.min("total_goals").alias("min_goals_in_match"))
            .orderBy(F.col("competition").asc_nulls_last(), F.col("season").asc_nulls_last(),
                     F.col("round_week").asc_nulls_last()))


def _kpi_aggs():
    n = F.count(F.lit(1))
    goals = F.coalesce(F.sum("total_goals"), F.lit(0)).cast("bigint")
    return [n.alias("matches"), goals.alias("goals"),
            F.count_if(F.col("result") == "H").alias("_home_wins")]


def _kpi_ratios(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, "matches", "goals",
                     F.coalesce(E.ratio(F.col("_home_wins") * 100, "matches"), F.lit(0.0)).alias("home_win_pct"),
                     F.coalesce(E.ratio("goals", "matches"), F.lit(0.0)).alias("goals_per_match"))


def overview_kpis(curated: DataFrame) -> DataFrame:
    """Matches, goals, home-win percentage and goals per match over finished
    rows; a NULL result counts as not a home win; all 0 when empty."""
    return _kpi_ratios(curated.where(FIN()).agg(*_kpi_aggs()), [])


def league_overview_by_season(curated: DataFrame) -> DataFrame:
    """The overview figures for every (league_code, season) at once."""
    agg = curated.where(FIN()).groupBy("league_code", "season").agg(*_kpi_aggs())
    return _kpi_ratios(agg, ["league_code", "season"])


def weekly_goals(curated: DataFrame) -> DataFrame:
    """Mean goals per finished match for each ISO week (ISO week-numbering
    year), with a 'YYYY-Www' label. Weeks whose rows all lack a total stay."""
    src = curated.where(FIN() & F.col("date").isNotNull())
    agg = (src.groupBy(E.iso_year("date").alias("year"), E.iso_week("date").alias("week"))
           .agg(F.avg(F.col("total_goals").cast("double")).alias("avg_goals"),
                F.count("total_goals").alias("n_matches")))
    return agg.withColumn("label", E.week_label("year", "week")).orderBy("year", "week")


def peak_week(weekly: DataFrame) -> DataFrame:
    """The week with the highest average; the earliest wins a tie."""
    return weekly.orderBy(F.col("avg_goals").desc_nulls_last(), "year", "week").limit(1)


def league_summary(curated: DataFrame, competitions: DataFrame) -> DataFrame:
    """Per league: finished matches with an id, goals and goals per match
    (half to even), with the league's display name (its code when unknown).

    ``competitions`` is a fixed-size dimension (one row per competition), so
    it is broadcast.
    """
    agg = (curated.where(FIN() & F.col("league_code").isNotNull())
           .groupBy("league_code")
           .agg(F.count("match_id").alias("n"),
                F.coalesce(F.sum("total_goals"), F.lit(0)).cast("bigint").alias("goals")))
    names = competitions.select(F.col("competition_code").alias("league_code"),
                                F.col("competition_name"))
    return (agg.join(F.broadcast(names), "league_code", "left")
            .select("league_code",
                    F.coalesce("competition_name", "league_code").alias("league_name"),
                    "n", "goals",
                    E.round_half_even(E.ratio("goals", "n"), 2).alias("avg_goals")))


def dataset_totals(curated: DataFrame) -> DataFrame:
    """Rows, finished rows and distinct leagues of the whole table."""
    return curated.agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(FIN()).alias("finished"),
                       F.count_distinct("league_code").alias("leagues"))


def approx_dataset_totals(curated: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact row counts plus sketched distinct teams and match ids.

    Teams from both sides are merged as two HyperLogLog sketches in the same
    single pass; with ``lg_k`` = 14 the relative standard error is under 1%.
    """
    agg = curated.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(FIN()).alias("finished"),
        F.hll_sketch_agg("home_team", lg_k).alias("_h"),
        F.hll_sketch_agg("away_team", lg_k).alias("_a"),
        F.hll_sketch_agg("match_id", lg_k).alias("_m"))
    return agg.select("rows", "finished",
                      F.hll_sketch_estimate(F.hll_union("_h", "_a")).alias("teams"),
                      F.hll_sketch_estimate("_m").alias("matches"))


def approx_goal_quantiles(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per league: exact n and approximate median and 90th percentile of goals
    per finished match (rank error at most n / ``accuracy``)."""
    g = F.col("total_goals")
    return (curated.where(FIN() & g.isNotNull())
            .groupBy("league_code")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(g, 0.5, accuracy).alias("p50"),
                 F.percentile_approx(g, 0.9, accuracy).alias("p90")))


def season_matrix(curated: DataFrame, seasons: list[int]) -> DataFrame:
    """League by season row counts, one ``sYYYY`` column per requested season."""
    return curated.groupBy("league_code").agg(
        *[F.count_if(F.col("season") == s).alias(f"s{s}") for s in seasons])


def league_list(curated: DataFrame) -> DataFrame:
    """Distinct league codes with their 1-based sorted position."""
    codes = curated.where(F.col("league_code").isNotNull()).select("league_code").distinct()
    return codes.select(F.row_number().over(Window.orderBy("league_code")).cast("int").alias("position"),
                        "league_code")


def home_team_list(curated: DataFrame) -> DataFrame:
    """Per league, the sorted teams that hosted a finished match."""
    teams = (curated.where(FIN() & F.col("home_team").isNotNull())
             .select("league_code", "home_team").distinct())
    w = Window.partitionBy("league_code").orderBy("home_team")
    return teams.select("league_code", "home_team",
                        F.row_number().over(w).cast("int").alias("position"))


def referee_home_advantage(curated: DataFrame) -> DataFrame:
    """Per referee: finished matches with a result and the home-win share."""
    r = F.col("result")
    agg = (curated.where(FIN() & r.isNotNull() & F.col("referee").isNotNull())
           .groupBy("referee").agg(
               F.count(F.lit(1)).alias("matches"),
               F.count_if(r == "H").alias("home_wins"),
               F.count_if(r == "D").alias("draws"),
               F.count_if(r == "A").alias("away_wins")))
    return agg.withColumn("home_win_pct",
                          E.round_half_up(F.col("home_wins") * 100.0 / F.col("matches"), 1))


def load_audit(curated: DataFrame) -> DataFrame:
    """Per league: rows, finished rows, rows with and without a home score."""
    return curated.groupBy("league_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(FIN()).alias("finished"),
        F.count_if(F.col("home_goals").isNotNull()).alias("scored"),
        F.count_if(F.col("home_goals").isNull()).alias("unscored"))


def baseline(curated: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Accuracy of always predicting a home win over finished rows.

    A NULL result counts as not a home win; 0.0 when there are no rows.
    """
    by = list(by or [])
    src = curated.where(FIN())
    grouped = src.groupBy(*by) if by else src
    agg = grouped.agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("result") == "H").alias("_h"))
    return agg.select(*by, "n", F.coalesce(E.ratio("_h", "n"), F.lit(0.0)).alias("baseline"))


def matches_in_range(curated: DataFrame, league: str | None, start: str, end: str) -> DataFrame:
    """Rows of one league (all leagues when ``league`` is None) whose UTC
    calendar date lies in [start, end]; NULL dates are excluded.

    Written as a half-open timestamp range so Parquet statistics can prune.
    """
    cond = (F.col("date") >= F.to_timestamp(F.lit(start))) & (
        F.col("date") < F.to_timestamp(F.date_add(F.lit(end).cast("date"), 1)))
    if league is not None:
        cond = cond & (F.col("league_code") == league)
    return curated.where(cond)


def busiest_league(curated: DataFrame) -> DataFrame:
    """The league code with the most rows (smallest code on ties), one row."""
    return (curated.groupBy("league_code").count()
            .orderBy(F.col("count").desc(), F.col("league_code").asc_nulls_last()).limit(1))
