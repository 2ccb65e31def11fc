"""A three-team league of fifteen finished matches, one a week from
2024-01-01, with hand-checked standings and form values."""

from __future__ import annotations

from datetime import datetime, timedelta

from touchline.functions.schema import CURATED_SCHEMA

# (home, away, home goals, away goals) for matches 1..15.
SCORES = [("A", "B", 2, 0), ("C", "A", 1, 1), ("B", "C", 0, 2), ("A", "C", 3, 1), ("B", "A", 1, 0),
          ("C", "B", 2, 2), ("A", "B", 1, 1), ("C", "A", 0, 1), ("B", "C", 3, 0), ("A", "C", 2, 0),
          ("B", "A", 0, 0), ("C", "B", 1, 2), ("A", "B", 2, 1), ("C", "A", 3, 2), ("B", "C", 1, 1)]

# Expected (home_form, away_form, home_goals_avg, away_goals_avg,
# home_conceded_avg, away_conceded_avg) per match, to 4 decimals.
FORM = {
    4: (3, 3, 2, 2, 0, 0), 5: (0, 1, 0, 1, 2, 1), 6: (1, 0, 1, 0, 1, 2),
    7: (3, 0.5, 2.5, 1, 0.5, 2), 8: (1, 0.5, 1.5, 0.5, 1.5, 1), 9: (1.5, 1.5, 0.5, 1.5, 1, 1.5),
    10: (2.3333, 1, 2, 1, 0.6667, 2), 11: (2, 1.3333, 1.3333, 0.6667, 0.6667, 0.6667),
    12: (0.6667, 0.6667, 1, 1, 1.3333, 1.6667), 13: (2.5, 1.25, 2, 1.25, 0.5, 1.5),
    14: (0.5, 1.25, 1, 0.5, 1.5, 0.5), 15: (1.75, 0.75, 1, 0.75, 0.5, 2),
}

# team -> (played, won, drawn, lost, for, against, diff, points) per mode, in rank order.
STANDINGS = {
    "both": [("A", 10, 5, 3, 2, 14, 8, 6, 18), ("B", 10, 3, 4, 3, 11, 11, 0, 13),
             ("C", 10, 2, 3, 5, 11, 17, -6, 9)],
    "home": [("A", 5, 4, 1, 0, 10, 3, 7, 13), ("B", 5, 2, 2, 1, 5, 3, 2, 8),
             ("C", 5, 1, 2, 2, 7, 8, -1, 5)],
    "away": [("A", 5, 1, 2, 2, 4, 5, -1, 5), ("B", 5, 1, 2, 2, 6, 8, -2, 5),
             ("C", 5, 1, 1, 3, 4, 9, -5, 4)],
}


def rows(extra=()):
    out = []
    for i, (h, a, hg, ag) in enumerate(SCORES, start=1):
        res = "H" if hg > ag else "A" if hg < ag else "D"
        out.append((i, datetime(2024, 1, 1) + timedelta(days=7 * (i - 1)), "League", "LG", 2023,
                    h, a, hg, ag, hg + ag, res, "FINISHED", None, None, "LG"))
    return out + list(extra)


def frame(spark, extra=()):
    return spark.createDataFrame(rows(extra), CURATED_SCHEMA)


def played(match_id, season, home, away, home_goals, away_goals, league="LG", day=0):
    """A finished match as a curated row; matches follow each other by a day per id."""
    result = "H" if home_goals > away_goals else "A" if home_goals < away_goals else "D"
    return (match_id, datetime(season, 8, 1) + timedelta(days=day or match_id % 300), "League", league, season, home, away,
            home_goals, away_goals, home_goals + away_goals, result, "FINISHED", None, None, league)
