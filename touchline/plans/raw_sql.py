"""Reference SQL (DuckDB dialect) stating what the raw-record jobs return.

These parse JSON with DuckDB's own JSON functions, independently of the
VARIANT parsing the jobs use, over views named after the stored tables
(``match_snapshots``, ``api_responses``). The test suite compares the two.
"""

from __future__ import annotations

# ISO-8601 instant with 'Z' or a numeric offset (same rule as the jobs).
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def is_object_sql(j: str) -> str:
    return f"coalesce(try(json_type({j})) = 'OBJECT', false)"


def _long(text: str) -> str:
    d = f"try_cast({text} AS DECIMAL(38,18))"
    return f"CASE WHEN {d} = floor({d}) THEN try_cast({d} AS BIGINT) END"


def match_columns_sql(j: str) -> str:
    """The curated columns (without league_code) of JSON document ``j``."""
    def s(path: str) -> str:
        return f"json_extract_string({j}, '{path}')"

    home, away = _long(s("$.score.fullTime.home")), _long(s("$.score.fullTime.away"))
    date = s("$.utcDate")
    return f"""
      {_long(s("$.id"))} AS match_id,
      CASE WHEN regexp_matches({date}, '{_ISO}')
           THEN CAST(try_cast({date} AS TIMESTAMPTZ) AS TIMESTAMP) END AS date,
      {s("$.competition.name")} AS competition,
      {s("$.competition.code")} AS competition_code,
      try_cast(substring({s("$.season.startDate")}, 1, 4) AS BIGINT) AS season,
      {s("$.homeTeam.name")} AS home_team,
      {s("$.awayTeam.name")} AS away_team,
      {home} AS home_goals,
      {away} AS away_goals,
      {home} + {away} AS total_goals,
      CASE WHEN {home} > {away} THEN 'H' WHEN {home} < {away} THEN 'A'
           WHEN {home} = {away} THEN 'D' END AS result,
      {s("$.status")} AS status,
      {s("$.referees[0].name")} AS referee,
      {s("$.venue")} AS venue"""


_SEGMENTS = """nullif(split_part(snapshot_path, '/', 2), '') AS league_code,
       try_cast(nullif(split_part(snapshot_path, '/', 3), '') AS DATE) AS run_date"""

RAW_SCAN_SQL = f"""
SELECT {_SEGMENTS}, snapshot_path, landed_at, pos, doc, {is_object_sql("doc")} AS valid_json
FROM match_snapshots WHERE snapshot_path LIKE '%.json' AND pos IS NOT NULL
"""

_VERSIONS = f"""
(SELECT {match_columns_sql("doc")}, league_code, run_date, landed_at, pos, doc
 FROM ({RAW_SCAN_SQL}) s WHERE valid_json)"""

_CURATED = ("match_id, date, competition, competition_code, season, home_team, away_team, "
            "home_goals, away_goals, total_goals, result, status, referee, venue, league_code")

NORMALIZE_MATCHES_SQL = f"SELECT {_CURATED} FROM {_VERSIONS} v"

DEDUPE_SNAPSHOTS_SQL = f"""
SELECT {_CURATED}, run_date FROM {_VERSIONS} v WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY league_code, match_id
                           ORDER BY run_date DESC NULLS LAST, landed_at DESC NULLS LAST,
                                    pos DESC NULLS LAST, doc DESC NULLS LAST) = 1
UNION ALL
SELECT {_CURATED}, run_date FROM {_VERSIONS} v WHERE match_id IS NULL
"""

MATCH_HISTORY_SQL = f"""
WITH daily AS (
  SELECT * FROM {_VERSIONS} v WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY league_code, match_id, run_date
                             ORDER BY landed_at DESC NULLS LAST, pos DESC NULLS LAST, doc DESC NULLS LAST) = 1),
marked AS (
  SELECT *, row({_CURATED}) IS DISTINCT FROM lag(row({_CURATED})) OVER w AS new
  FROM daily WINDOW w AS (PARTITION BY league_code, match_id ORDER BY run_date NULLS FIRST)),
runs AS (
  SELECT *, CAST(sum(CAST(new AS INTEGER)) OVER w AS INTEGER) AS version
  FROM marked WINDOW w AS (PARTITION BY league_code, match_id ORDER BY run_date NULLS FIRST)),
sized AS (SELECT *, count(*) OVER (PARTITION BY league_code, match_id, version) AS snapshots FROM runs)
SELECT league_code, match_id, version, run_date AS valid_from,
       lead(run_date) OVER (PARTITION BY league_code, match_id ORDER BY version) AS valid_to, snapshots,
       date, competition, competition_code, season, home_team, away_team, home_goals, away_goals, total_goals,
       result, status, referee, venue
FROM sized WHERE new
"""

QUARANTINE_REPORT_SQL = f"""
SELECT league_code, run_date, CASE WHEN json_valid(doc) THEN 'not_object' ELSE 'malformed' END AS reason,
       count(DISTINCT (snapshot_path, landed_at, pos)) AS documents
FROM ({RAW_SCAN_SQL}) s WHERE NOT valid_json GROUP BY ALL
"""

SCORE_CORRECTIONS_SQL = f"""
WITH daily AS (
  SELECT * FROM {_VERSIONS} v WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY league_code, match_id, run_date
                             ORDER BY run_date DESC NULLS LAST, landed_at DESC NULLS LAST,
                                      pos DESC NULLS LAST, doc DESC NULLS LAST) = 1),
scored AS (
  SELECT league_code, match_id, run_date, home_goals, away_goals,
         lag(home_goals) OVER w AS old_home_goals, lag(away_goals) OVER w AS old_away_goals,
         lag(1) OVER w AS has_prev
  FROM daily WHERE status = 'FINISHED' AND home_goals IS NOT NULL AND away_goals IS NOT NULL
  WINDOW w AS (PARTITION BY league_code, match_id ORDER BY run_date NULLS FIRST))
SELECT league_code, match_id, run_date, old_home_goals, old_away_goals,
       home_goals AS new_home_goals, away_goals AS new_away_goals
FROM scored
WHERE has_prev IS NOT NULL AND (old_home_goals <> home_goals OR old_away_goals <> away_goals)
"""

SNAPSHOT_FILE_CHECK_SQL = f"""
WITH t AS (SELECT snapshot_path, landed_at, pos, {is_object_sql("doc")} AS obj FROM match_snapshots)
SELECT snapshot_path, landed_at, {_SEGMENTS},
       snapshot_path LIKE '%.json' AS readable, count(pos) > 0 AS is_array,
       count(DISTINCT pos) AS records,
       count(DISTINCT CASE WHEN NOT obj THEN pos END) AS bad_docs,
       max(landed_at) OVER (PARTITION BY snapshot_path) > landed_at AS replaced
FROM t GROUP BY snapshot_path, landed_at
"""

COUNTING_RESPONSES = f"""
(SELECT *, upper(competition_code) AS league_code,
        coalesce(http_status = 200 AND {is_object_sql("body")}
                 AND coalesce(try(json_type(body, '$.matches')) = 'ARRAY', false), false) AS counts
 FROM api_responses)"""

UNWRAP_RESPONSES_SQL = f"""
WITH e AS (
  SELECT response_id, league_code, i AS pos, json_extract(body, '$.matches[' || i || ']') AS elem
  FROM {COUNTING_RESPONSES} r, range(CAST(json_array_length(body, '$.matches') AS BIGINT)) t(i)
  WHERE counts)
SELECT response_id, pos, league_code, {match_columns_sql("elem")}
FROM e WHERE {is_object_sql("elem")}
"""

RESPONSE_AUDIT_SQL = f"""
SELECT league_code, count(*) AS requests, count(*) FILTER (WHERE counts) AS ok,
       count(*) FILTER (WHERE http_status = 429) AS rate_limited,
       count(*) FILTER (WHERE http_status IS NULL OR http_status NOT IN (200, 429)) AS rejected,
       count(*) FILTER (WHERE http_status = 200 AND NOT counts) AS unusable,
       CAST(coalesce(sum(CASE WHEN counts THEN json_array_length(body, '$.matches') END), 0) AS BIGINT)
         AS elements
FROM {COUNTING_RESPONSES} r GROUP BY league_code
"""
