"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs.

Once every landed row has been processed, each stream's table equals its
batch counterpart over the whole input; these statements give those rows
over views named after the stored tables.
"""

from __future__ import annotations

from touchline.plans.curation_sql import LAND_RESPONSES_SQL
from touchline.plans.raw_sql import DEDUPE_SNAPSHOTS_SQL
from touchline.plans.reports_sql import (ROLLING_FORM_BY_LEAGUE_SQL, STANDINGS_BY_LEAGUE_SEASON_SQL,
                                         WEEKLY_GOALS_SQL)

STREAM_CURATE_SNAPSHOTS_SQL = DEDUPE_SNAPSHOTS_SQL

# League tables over each match's latest version: the curated view is
# replaced by the deduplicated snapshot records.
STREAM_LIVE_STANDINGS_SQL = f"""
WITH curated_matches AS (SELECT * FROM ({DEDUPE_SNAPSHOTS_SQL}) d)
SELECT * FROM ({STANDINGS_BY_LEAGUE_SEASON_SQL}) s
"""

STREAM_LAND_RESPONSES_SQL = LAND_RESPONSES_SQL
STREAM_WEEKLY_GOALS_SQL = WEEKLY_GOALS_SQL
STREAM_ROLLING_FORM_SQL = ROLLING_FORM_BY_LEAGUE_SQL
