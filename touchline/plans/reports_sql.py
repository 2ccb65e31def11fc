"""Reference SQL (DuckDB dialect) stating what the report jobs return.

Each constant runs over views named after the stored tables
(``curated_matches``, ``competitions``, ``teams``, ``fixtures``) and gives
the same rows as the job of the same name, with the same explicit
roundings. The test suite compares the two.
"""

from __future__ import annotations

FINISHED = "(SELECT * FROM curated_matches WHERE status = 'FINISHED')"

TOP_SCORERS_SQL = f"""
WITH sides AS (
  SELECT home_team AS team, CAST(home_goals AS DOUBLE) AS g FROM {FINISHED} f WHERE home_goals IS NOT NULL
  UNION ALL
  SELECT away_team, CAST(away_goals AS DOUBLE) FROM {FINISHED} f WHERE away_goals IS NOT NULL)
SELECT team, sum(g) AS total_goals_scored, count(*) AS matches_played,
       floor(avg(g) * 100 + 0.5) / 100 AS goals_per_game
FROM sides GROUP BY team
ORDER BY total_goals_scored DESC, team ASC NULLS LAST LIMIT 10
"""

HOME_ADVANTAGE_SQL = f"""
SELECT competition, count(*) AS total_matches,
       count(*) FILTER (WHERE result = 'H') AS home_wins,
       count(*) FILTER (WHERE result = 'A') AS away_wins,
       count(*) FILTER (WHERE result = 'D') AS draws,
       floor(100.0 * count(*) FILTER (WHERE result = 'H') / count(*) * 10 + 0.5) / 10 AS home_win_pct,
       floor(100.0 * count(*) FILTER (WHERE result = 'A') / count(*) * 10 + 0.5) / 10 AS away_win_pct,
       floor(100.0 * count(*) FILTER (WHERE result = 'D') / count(*) * 10 + 0.5) / 10 AS draw_pct
FROM {FINISHED} f WHERE result IS NOT NULL GROUP BY competition
"""

GOALS_PER_ROUND_SQL = f"""
SELECT competition, CAST(season AS VARCHAR) AS season,
       CAST(date_trunc('week', date) AS TIMESTAMP) AS round_week,
       count(*) AS matches_in_round, CAST(sum(total_goals) AS BIGINT) AS goals_in_round,
       floor(avg(CAST(total_goals AS DOUBLE)) * 100 + 0.5) / 100 AS avg_goals_per_match,
       max(total_goals) AS max_goals_in_match, min(total_goals) AS min_goals_in_match
FROM {FINISHED} f WHERE total_goals IS NOT NULL GROUP BY 1, 2, 3
"""

OVERVIEW_KPIS_SQL = f"""
SELECT count(*) AS matches, CAST(coalesce(sum(total_goals), 0) AS BIGINT) AS goals,
       coalesce(100.0 * count(*) FILTER (WHERE result = 'H') / nullif(count(*), 0), 0.0) AS home_win_pct,
       coalesce(CAST(coalesce(sum(total_goals), 0) AS DOUBLE) / nullif(count(*), 0), 0.0) AS goals_per_match
FROM {FINISHED} f
"""

LEAGUE_OVERVIEW_BY_SEASON_SQL = f"""
SELECT league_code, season, count(*) AS matches, CAST(coalesce(sum(total_goals), 0) AS BIGINT) AS goals,
       100.0 * count(*) FILTER (WHERE result = 'H') / count(*) AS home_win_pct,
       CAST(coalesce(sum(total_goals), 0) AS DOUBLE) / count(*) AS goals_per_match
FROM {FINISHED} f GROUP BY league_code, season
"""

WEEKLY_GOALS_SQL = f"""
SELECT CAST(isoyear(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week,
       avg(CAST(total_goals AS DOUBLE)) AS avg_goals, count(total_goals) AS n_matches,
       printf('%d-W%02d', isoyear(date), week(date)) AS label
FROM {FINISHED} f WHERE date IS NOT NULL GROUP BY 1, 2, 5
"""

PEAK_WEEK_SQL = f"""
SELECT * FROM ({WEEKLY_GOALS_SQL}) w ORDER BY avg_goals DESC NULLS LAST, year, week LIMIT 1
"""

LEAGUE_SUMMARY_SQL = f"""
WITH a AS (
  SELECT league_code, count(match_id) AS n, CAST(coalesce(sum(total_goals), 0) AS BIGINT) AS goals
  FROM {FINISHED} f WHERE league_code IS NOT NULL GROUP BY league_code)
SELECT a.league_code, coalesce(c.competition_name, a.league_code) AS league_name, n, goals,
       round_even(CAST(goals AS DOUBLE) / nullif(n, 0) * 100, 0) / 100 AS avg_goals
FROM a LEFT JOIN competitions c ON c.competition_code = a.league_code
"""

DATASET_TOTALS_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE status = 'FINISHED') AS finished,
       count(DISTINCT league_code) AS leagues
FROM curated_matches
"""

SEASON_MATRIX_SQL = "SELECT league_code, " + ", ".join(
    f"count(*) FILTER (WHERE season = {y}) AS s{y}" for y in range(2016, 2024)
) + " FROM curated_matches GROUP BY league_code"

LEAGUE_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY league_code) AS INTEGER) AS position, league_code
FROM (SELECT DISTINCT league_code FROM curated_matches WHERE league_code IS NOT NULL) t
"""

HOME_TEAM_LIST_SQL = f"""
SELECT league_code, home_team,
       CAST(row_number() OVER (PARTITION BY league_code ORDER BY home_team) AS INTEGER) AS position
FROM (SELECT DISTINCT league_code, home_team FROM {FINISHED} f WHERE home_team IS NOT NULL) t
"""

REFEREE_HOME_ADVANTAGE_SQL = f"""
SELECT referee, count(*) AS matches,
       count(*) FILTER (WHERE result = 'H') AS home_wins,
       count(*) FILTER (WHERE result = 'D') AS draws,
       count(*) FILTER (WHERE result = 'A') AS away_wins,
       floor(100.0 * count(*) FILTER (WHERE result = 'H') / count(*) * 10 + 0.5) / 10 AS home_win_pct
FROM {FINISHED} f WHERE result IS NOT NULL AND referee IS NOT NULL GROUP BY referee
"""

LOAD_AUDIT_SQL = """
SELECT league_code, count(*) AS rows, count(*) FILTER (WHERE status = 'FINISHED') AS finished,
       count(home_goals) AS scored, count(*) FILTER (WHERE home_goals IS NULL) AS unscored
FROM curated_matches GROUP BY league_code
"""

BASELINE_ACCURACY_SQL = f"""
SELECT count(*) AS n,
       coalesce(CAST(count(*) FILTER (WHERE result = 'H') AS DOUBLE) / nullif(count(*), 0), 0.0) AS baseline
FROM {FINISHED} f
"""

BASELINE_BY_LEAGUE_SQL = f"""
SELECT league_code, count(*) AS n,
       CAST(count(*) FILTER (WHERE result = 'H') AS DOUBLE) / count(*) AS baseline
FROM {FINISHED} f GROUP BY league_code
"""

_SIDES = f"""
  SELECT {{by}} home_team AS team, 'home' AS side, home_goals AS gf, away_goals AS ga,
         CASE result WHEN 'H' THEN 'W' WHEN 'A' THEN 'L' WHEN 'D' THEN 'D' END AS o
  FROM {FINISHED} f
  UNION ALL
  SELECT {{by}} away_team, 'away', away_goals, home_goals,
         CASE result WHEN 'A' THEN 'W' WHEN 'H' THEN 'L' WHEN 'D' THEN 'D' END
  FROM {FINISHED} f"""


def _standings_sql(mode: str, by: list[str]) -> str:
    on = "TRUE" if mode == "both" else f"side = '{mode}'"
    keys = "".join(f"{c}, " for c in by)
    part = f"PARTITION BY {', '.join(by)} " if by else ""
    return f"""
WITH s AS ({_SIDES.format(by=keys)}),
t AS (
  SELECT {keys} team,
         count(*) FILTER (WHERE {on} AND o = 'W') AS won,
         count(*) FILTER (WHERE {on} AND o = 'D') AS drawn,
         count(*) FILTER (WHERE {on} AND o = 'L') AS lost,
         CAST(sum(CASE WHEN {on} THEN coalesce(gf, 0) ELSE 0 END) AS BIGINT) AS goals_for,
         CAST(sum(CASE WHEN {on} THEN coalesce(ga, 0) ELSE 0 END) AS BIGINT) AS goals_against
  FROM s WHERE team IS NOT NULL GROUP BY {keys} team)
SELECT {keys} team, won + drawn + lost AS played, won, drawn, lost, goals_for, goals_against,
       goals_for - goals_against AS goal_diff, 3 * won + drawn AS points,
       CAST(row_number() OVER ({part}ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC,
                               goals_for DESC, team) AS INTEGER) AS rank
FROM t"""


STANDINGS_SQL = _standings_sql("both", [])
STANDINGS_HOME_SQL = _standings_sql("home", [])
STANDINGS_AWAY_SQL = _standings_sql("away", [])
STANDINGS_BY_LEAGUE_SEASON_SQL = _standings_sql("both", ["league_code", "season"])

STANDINGS_HEAD_TO_HEAD_SQL = f"""
WITH st AS ({STANDINGS_BY_LEAGUE_SEASON_SQL}),
between AS (
  SELECT f.* FROM {FINISHED} f
  JOIN st h ON h.league_code = f.league_code AND h.season IS NOT DISTINCT FROM f.season AND h.team = f.home_team
  JOIN st a ON a.league_code = f.league_code AND a.season IS NOT DISTINCT FROM f.season AND a.team = f.away_team
  WHERE h.points = a.points),
sides AS (
  SELECT league_code, season, home_team AS team, coalesce(home_goals, 0) - coalesce(away_goals, 0) AS diff,
         CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS pts FROM between
  UNION ALL
  SELECT league_code, season, away_team, coalesce(away_goals, 0) - coalesce(home_goals, 0),
         CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END FROM between),
direct AS (SELECT league_code, season, team, CAST(sum(pts) AS BIGINT) AS p, CAST(sum(diff) AS BIGINT) AS d
           FROM sides GROUP BY ALL)
SELECT st.* EXCLUDE (rank), coalesce(p, 0) AS h2h_points, coalesce(d, 0) AS h2h_goal_diff,
       CAST(row_number() OVER (PARTITION BY st.league_code, st.season
                               ORDER BY points DESC, coalesce(p, 0) DESC, coalesce(d, 0) DESC, goal_diff DESC,
                                        goals_for DESC, st.team) AS INTEGER) AS rank
FROM st LEFT JOIN direct ON direct.league_code = st.league_code AND direct.season IS NOT DISTINCT FROM st.season
  AND direct.team = st.team
"""

PER_MATCH_RATES_SQL = f"""
SELECT team, rank, played,
       round_even(CAST(goals_for AS DOUBLE) / nullif(played, 0) * 100, 0) / 100 AS gf_rate,
       round_even(CAST(goals_against AS DOUBLE) / nullif(played, 0) * 100, 0) / 100 AS ga_rate,
       round_even(CAST(goal_diff AS DOUBLE) / nullif(played, 0) * 100, 0) / 100 AS gd_rate
FROM ({STANDINGS_SQL}) st
"""

TOP_ATTACKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY goals_for DESC, rank) AS INTEGER) AS position, team, goals_for
FROM ({STANDINGS_SQL}) st ORDER BY goals_for DESC, rank LIMIT 10
"""

STANDINGS_WITH_CRESTS_SQL = f"""
SELECT st.team, st.rank, st.points, c.crest_url
FROM ({STANDINGS_SQL}) st
LEFT JOIN (SELECT name, crest_url FROM teams WHERE name IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY name ORDER BY team_id NULLS LAST) = 1) c
  ON c.name = st.team
"""

TEAM_UNIVERSE_SQL = f"""
WITH s AS (SELECT home_team AS team, league_code FROM {FINISHED} f
           UNION ALL SELECT away_team, league_code FROM {FINISHED} f)
SELECT team, count(DISTINCT league_code) AS leagues FROM s WHERE team IS NOT NULL GROUP BY team
"""

TEAM_SEASON_SUMMARY_SQL = f"""
WITH b AS ({_standings_sql("both", ["league_code", "season"])}),
h AS ({_standings_sql("home", ["league_code", "season"])}),
a AS ({_standings_sql("away", ["league_code", "season"])})
SELECT b.league_code, b.season, b.team, b.rank, b.points, h.points AS home_points,
       a.points AS away_points, b.goal_diff, h.goal_diff AS home_goal_diff,
       a.goal_diff AS away_goal_diff
FROM b JOIN h ON b.league_code = h.league_code AND b.season IS NOT DISTINCT FROM h.season AND b.team = h.team
       JOIN a ON b.league_code = a.league_code AND b.season IS NOT DISTINCT FROM a.season AND b.team = a.team
"""

_FORM_ORDER = ("date ASC NULLS LAST, match_id ASC NULLS LAST, competition ASC NULLS FIRST, "
               "competition_code ASC NULLS FIRST, season ASC NULLS FIRST, home_team ASC NULLS FIRST, "
               "away_team ASC NULLS FIRST, home_goals ASC NULLS FIRST, away_goals ASC NULLS FIRST, "
               "total_goals ASC NULLS FIRST, result ASC NULLS FIRST, status ASC NULLS FIRST, "
               "referee ASC NULLS FIRST, venue ASC NULLS FIRST, league_code ASC NULLS FIRST, _copy")

# Finished rows with exact copies numbered 1..k, the last key of the form order.
FINISHED_COPIES = """(SELECT *, row_number() OVER (PARTITION BY match_id, date, competition,
  competition_code, season, home_team, away_team, home_goals, away_goals, total_goals, result,
  status, referee, venue, league_code) AS _copy FROM curated_matches WHERE status = 'FINISHED')"""


def _rolling_form_sql(by_league: bool) -> str:
    lg = "league_code, " if by_league else ""
    return f"""
SELECT match_id, date, league_code, home_team, away_team, result,
  CASE WHEN home_team IS NOT NULL THEN avg(CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END) OVER wh END AS home_form,
  CASE WHEN away_team IS NOT NULL THEN avg(CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 WHEN 'H' THEN 0 END) OVER wa END AS away_form,
  CASE WHEN home_team IS NOT NULL THEN avg(home_goals) OVER wh END AS home_goals_avg,
  CASE WHEN away_team IS NOT NULL THEN avg(away_goals) OVER wa END AS away_goals_avg,
  CASE WHEN home_team IS NOT NULL THEN avg(away_goals) OVER wh END AS home_conceded_avg,
  CASE WHEN away_team IS NOT NULL THEN avg(home_goals) OVER wa END AS away_conceded_avg,
  1 AS home_advantage
FROM {FINISHED_COPIES} f
WINDOW wh AS (PARTITION BY {lg}home_team ORDER BY {_FORM_ORDER} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       wa AS (PARTITION BY {lg}away_team ORDER BY {_FORM_ORDER} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


ROLLING_FORM_SQL = _rolling_form_sql(False)
ROLLING_FORM_BY_LEAGUE_SQL = _rolling_form_sql(True)

def features_sql(by_league: bool) -> str:
    """Finished rows with the seven features and ``_o``, their position in
    form order (histories within each league when ``by_league``)."""
    lg = "league_code, " if by_league else ""
    return f"""
  SELECT *, row_number() OVER (ORDER BY {_FORM_ORDER}) AS _o FROM (
    SELECT f.*,
      CASE WHEN home_team IS NOT NULL THEN avg(CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END) OVER wh END AS home_form,
      CASE WHEN away_team IS NOT NULL THEN avg(CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 WHEN 'H' THEN 0 END) OVER wa END AS away_form,
      CASE WHEN home_team IS NOT NULL THEN avg(home_goals) OVER wh END AS home_goals_avg,
      CASE WHEN away_team IS NOT NULL THEN avg(away_goals) OVER wa END AS away_goals_avg,
      CASE WHEN home_team IS NOT NULL THEN avg(away_goals) OVER wh END AS home_conceded_avg,
      CASE WHEN away_team IS NOT NULL THEN avg(home_goals) OVER wa END AS away_conceded_avg
    FROM {FINISHED_COPIES} f
    WINDOW wh AS (PARTITION BY {lg}home_team ORDER BY {_FORM_ORDER} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
           wa AS (PARTITION BY {lg}away_team ORDER BY {_FORM_ORDER} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)) t"""


COMPLETE_FEATURES = ("home_form IS NOT NULL AND away_form IS NOT NULL AND home_goals_avg IS NOT NULL "
             "AND away_goals_avg IS NOT NULL AND home_conceded_avg IS NOT NULL "
             "AND away_conceded_avg IS NOT NULL")


def _latest_form_sql(by_league: bool) -> str:
    lg = "league_code, " if by_league else ""
    return f"""
WITH feats AS ({features_sql(by_league)}),
done AS (SELECT * FROM feats WHERE {COMPLETE_FEATURES})
SELECT {lg}home_team AS team, 'home' AS side, match_id, date, home_form AS form,
       home_goals_avg AS goals_avg, home_conceded_avg AS conceded_avg
FROM done WHERE home_team IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {lg}home_team ORDER BY _o DESC) = 1
UNION ALL
SELECT {lg}away_team, 'away', match_id, date, away_form, away_goals_avg, away_conceded_avg
FROM done WHERE away_team IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {lg}away_team ORDER BY _o DESC) = 1
"""


LATEST_FORM_SQL = _latest_form_sql(False)

FIXTURE_FEATURES_SQL = f"""
WITH lf AS ({_latest_form_sql(True)})
SELECT f.fixture_id, h.form AS home_form, a.form AS away_form, h.goals_avg AS home_goals_avg,
       a.goals_avg AS away_goals_avg, h.conceded_avg AS home_conceded_avg,
       a.conceded_avg AS away_conceded_avg, 1 AS home_advantage
FROM fixtures f
JOIN lf h ON h.league_code = f.competition_code AND h.team = f.home_team AND h.side = 'home'
JOIN lf a ON a.league_code = f.competition_code AND a.team = f.away_team AND a.side = 'away'
"""

READ_CURATED_SQL = "SELECT * FROM curated_matches"

CANDIDATE_FIXTURES_SQL = f"""
WITH h AS (SELECT DISTINCT league_code, home_team FROM {FINISHED} f WHERE home_team IS NOT NULL)
SELECT a.league_code, a.home_team, b.home_team AS away_team
FROM h a JOIN h b ON a.league_code = b.league_code AND a.home_team <> b.home_team
"""

VALID_MATCHES_SQL = """
SELECT *, CASE WHEN match_id IS NULL THEN 'null_id' WHEN date IS NULL THEN 'null_date'
               WHEN home_team IS NULL OR away_team IS NULL THEN 'null_team'
               WHEN home_team = away_team THEN 'same_team'
               WHEN home_goals < 0 OR away_goals < 0 THEN 'negative_goals' END AS reason
FROM curated_matches
"""

DUPLICATE_MATCH_AUDIT_SQL = """
SELECT league_code, match_id, count(*) AS copies,
       count(DISTINCT (match_id, date, competition, competition_code, season, home_team, away_team,
                       home_goals, away_goals, total_goals, result, status, referee, venue,
                       league_code)) AS distinct_versions,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), []) AS statuses,
       count(*) FILTER (WHERE status = 'FINISHED') AS finished_copies
FROM curated_matches WHERE match_id IS NOT NULL GROUP BY league_code, match_id HAVING count(*) > 1
"""

SQL_OVER_MATCHES_SQL = """
SELECT league_code, season, count(*) AS n, CAST(sum(total_goals) AS BIGINT) AS goals
FROM curated_matches WHERE status = 'FINISHED' GROUP BY league_code, season
"""

TEAM_PERSPECTIVE_SQL = """
SELECT match_id, league_code, season, date, status, 'home' AS side, home_team AS team,
       home_goals AS goals_for, away_goals AS goals_against,
       CASE result WHEN 'H' THEN 'W' WHEN 'A' THEN 'L' WHEN 'D' THEN 'D' END AS outcome
FROM curated_matches
UNION ALL
SELECT match_id, league_code, season, date, status, 'away', away_team, away_goals, home_goals,
       CASE result WHEN 'A' THEN 'W' WHEN 'H' THEN 'L' WHEN 'D' THEN 'D' END
FROM curated_matches
"""

FIXTURE_VALIDATION_SQL = """
SELECT fixture_id,
  CASE WHEN home_team IS NULL OR away_team IS NULL THEN 'null_team'
       WHEN home_team = away_team THEN 'same_team'
       WHEN home_team NOT IN (SELECT name FROM teams WHERE name IS NOT NULL)
         OR away_team NOT IN (SELECT name FROM teams WHERE name IS NOT NULL) THEN 'unknown_team'
       WHEN row_number() OVER (PARTITION BY competition_code, home_team, away_team, kickoff
                               ORDER BY fixture_id) > 1 THEN 'repeat' END AS reason
FROM fixtures
"""

MATCHES_IN_RANGE_SQL = """
WITH top AS (SELECT league_code FROM curated_matches GROUP BY league_code
             ORDER BY count(*) DESC, league_code NULLS LAST LIMIT 1)
SELECT * FROM curated_matches
WHERE league_code = (SELECT league_code FROM top)
  AND CAST(date AS DATE) BETWEEN DATE '2018-09-01' AND DATE '2018-11-30'
"""

STANDINGS_BY_MATCHWEEK_SQL = f"""
WITH f AS (SELECT *, date_trunc('week', date) AS wk FROM curated_matches
           WHERE status = 'FINISHED' AND date IS NOT NULL),
s AS (
  SELECT league_code, season, wk, home_team AS team, home_goals AS gf, away_goals AS ga,
         CASE result WHEN 'H' THEN 'W' WHEN 'A' THEN 'L' WHEN 'D' THEN 'D' END AS o FROM f
  UNION ALL
  SELECT league_code, season, wk, away_team, away_goals, home_goals,
         CASE result WHEN 'A' THEN 'W' WHEN 'H' THEN 'L' WHEN 'D' THEN 'D' END FROM f),
weeks AS (SELECT DISTINCT league_code, season, wk FROM f),
first AS (SELECT league_code, season, team, min(wk) AS first_wk FROM s
          WHERE team IS NOT NULL GROUP BY league_code, season, team),
grid AS (SELECT w.league_code, w.season, w.wk, t.team FROM weeks w JOIN first t
         ON w.league_code = t.league_code AND w.season IS NOT DISTINCT FROM t.season
         AND w.wk >= t.first_wk),
agg AS (
  SELECT g.league_code, g.season, g.wk, g.team,
         count(*) FILTER (WHERE s.o IN ('W', 'D', 'L')) AS played,
         CAST(coalesce(sum(CASE s.o WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END), 0) AS BIGINT) AS points,
         CAST(coalesce(sum(coalesce(s.gf, 0) - coalesce(s.ga, 0)), 0) AS BIGINT) AS goal_diff,
         CAST(coalesce(sum(coalesce(s.gf, 0)), 0) AS BIGINT) AS goals_for
  FROM grid g LEFT JOIN s ON s.league_code = g.league_code AND s.season IS NOT DISTINCT FROM g.season
                         AND s.team = g.team AND s.wk <= g.wk
  GROUP BY g.league_code, g.season, g.wk, g.team)
SELECT league_code, season, CAST(wk AS TIMESTAMP) AS week_start, team, played, points, goal_diff,
       goals_for,
       CAST(row_number() OVER (PARTITION BY league_code, season, wk
                               ORDER BY points DESC, goal_diff DESC, goals_for DESC, team) AS INTEGER) AS rank
FROM agg
"""
