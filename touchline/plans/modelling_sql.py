"""Reference SQL (DuckDB dialect) for the model inputs: the training rows and
their chronological split, over the ``curated_matches`` view."""

from __future__ import annotations

from touchline.plans.reports_sql import COMPLETE_FEATURES, features_sql

TRAINING_SET_SQL = f"""
WITH feats AS ({features_sql(False)})
SELECT row_number() OVER (ORDER BY _o) AS position, match_id, date,
       [home_form, away_form, home_goals_avg, away_goals_avg, home_conceded_avg,
        away_conceded_avg, 1.0] AS features,
       CAST(CASE result WHEN 'H' THEN 0 WHEN 'D' THEN 1 WHEN 'A' THEN 2 END AS DOUBLE) AS label
FROM feats WHERE {COMPLETE_FEATURES} AND result IS NOT NULL
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}), n AS (SELECT count(*) AS n FROM t)
SELECT position, match_id, label, CASE WHEN position * 5 <= n * 4 THEN 'train' ELSE 'test' END AS split
FROM t, n
"""
