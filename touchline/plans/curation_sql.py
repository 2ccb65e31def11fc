"""Reference SQL (DuckDB dialect) for what the curation jobs write and return.

Each statement gives the rows the job of the same name returns after its
write, over views named after the stored tables.
"""

from __future__ import annotations

from touchline.plans.raw_sql import (COUNTING_RESPONSES, DEDUPE_SNAPSHOTS_SQL, RAW_SCAN_SQL, is_object_sql,
                                     match_columns_sql)

_CURATED = ("match_id, date, competition, competition_code, season, home_team, away_team, "
            "home_goals, away_goals, total_goals, result, status, referee, venue, league_code")

CURATE_SNAPSHOTS_SQL = f"""
SELECT league_code, count(*) AS rows, count(*) FILTER (WHERE status = 'FINISHED') AS finished,
       count(home_goals) AS scored, count(*) FILTER (WHERE home_goals IS NULL) AS unscored
FROM ({DEDUPE_SNAPSHOTS_SQL}) d GROUP BY league_code
"""

INGEST_AND_CURATE_SQL = f"""
WITH landing AS (
  SELECT league_code, CAST(requested_at AS DATE) AS run_date, requested_at AS landed_at, body
  FROM {COUNTING_RESPONSES} r WHERE counts AND json_array_length(body, '$.matches') > 0
  QUALIFY row_number() OVER (PARTITION BY league_code, CAST(requested_at AS DATE)
                             ORDER BY requested_at DESC, response_id DESC) = 1),
landed AS (
  SELECT league_code, run_date, landed_at, i AS pos,
         CAST(json_extract(body, '$.matches[' || i || ']') AS VARCHAR) AS doc, 1 AS landed
  FROM landing, range(CAST(json_array_length(body, '$.matches') AS BIGINT)) t(i)),
records AS (
  SELECT * FROM landed UNION ALL
  SELECT league_code, run_date, landed_at, pos, doc, 0 FROM ({RAW_SCAN_SQL}) s),
v AS (SELECT {match_columns_sql("doc")}, league_code, run_date, landed_at, pos, doc, landed
      FROM records WHERE {is_object_sql("doc")})
SELECT {_CURATED} FROM v WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY league_code, match_id
                           ORDER BY run_date DESC NULLS LAST, landed_at DESC NULLS LAST, landed DESC,
                                    pos DESC NULLS LAST, doc DESC NULLS LAST) = 1
UNION ALL SELECT {_CURATED} FROM v WHERE match_id IS NULL
"""

SERVING_EXPORT_SQL = f"""
SELECT league_code, count(*) AS rows, count(*) FILTER (WHERE status = 'FINISHED') AS finished,
       count(DISTINCT season) AS seasons
FROM ({DEDUPE_SNAPSHOTS_SQL}) d GROUP BY league_code
"""

CURATED_SINK_SQL = """
SELECT league_code, season, count(*) AS rows FROM curated_matches GROUP BY league_code, season
"""

DATE_PARTITIONED_WRITE_SQL = """
SELECT strftime(date, '%Y') AS year, strftime(date, '%m') AS month, strftime(date, '%d') AS day,
       count(*) AS rows
FROM curated_matches WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""

LAND_RESPONSES_SQL = f"""
SELECT league_code, CAST(requested_at AS DATE) AS run_date, response_id,
       CAST(json_array_length(body, '$.matches') AS BIGINT) AS records
FROM {COUNTING_RESPONSES} r WHERE counts AND json_array_length(body, '$.matches') > 0
QUALIFY row_number() OVER (PARTITION BY league_code, CAST(requested_at AS DATE)
                           ORDER BY requested_at DESC, response_id DESC) = 1
"""

MERGE_SNAPSHOTS_INTO_CURATED_SQL = f"""
WITH src AS (SELECT {_CURATED} FROM ({DEDUPE_SNAPSHOTS_SQL}) d)
SELECT {_CURATED} FROM curated_matches t
WHERE match_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM src WHERE src.match_id = t.match_id AND src.league_code = t.league_code)
UNION ALL
SELECT {_CURATED} FROM src
"""

DAILY_INCREMENT_SQL = f"""
WITH ok AS (SELECT * FROM {COUNTING_RESPONSES} r WHERE counts AND json_array_length(body, '$.matches') > 0),
d AS (SELECT date_from AS day FROM ok GROUP BY date_from ORDER BY count(*) DESC, date_from LIMIT 1),
e AS (
  SELECT response_id, requested_at, league_code, i AS pos,
         json_extract(body, '$.matches[' || i || ']') AS elem
  FROM ok, d, range(CAST(json_array_length(body, '$.matches') AS BIGINT)) t(i)
  WHERE date_from <= d.day AND date_to >= d.day),
m AS (
  SELECT response_id, requested_at, pos, league_code, {match_columns_sql("elem")}
  FROM e WHERE {is_object_sql("elem")}),
latest AS (
  SELECT m.* FROM m, d WHERE CAST(date AS DATE) = d.day
  QUALIFY row_number() OVER (PARTITION BY league_code, match_id
                             ORDER BY requested_at DESC, response_id DESC, pos DESC) = 1)
SELECT {_CURATED}, strftime(d.day, '%Y') AS year, strftime(d.day, '%m') AS month,
       strftime(d.day, '%d') AS day
FROM latest, d
WHERE match_id IS NOT NULL AND date IS NOT NULL AND home_team IS NOT NULL
  AND away_team IS NOT NULL AND home_team <> away_team
  AND coalesce(home_goals, 0) >= 0 AND coalesce(away_goals, 0) >= 0
"""
