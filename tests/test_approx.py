"""Sketch-based figures stay within their stated error of the exact values."""

from __future__ import annotations

import math
import os

import pytest

from touchline.plans import reports

from conftest import data_dir
from duck import connect, run


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_dataset_totals(spark, folder):
    root = os.path.join(data_dir(), folder)
    (r,) = reports.approx_dataset_totals(spark, root).collect()
    ((rows, finished, teams, matches),) = run(connect(root), """
        SELECT count(*), count(*) FILTER (WHERE status = 'FINISHED'),
               (SELECT count(DISTINCT t) FROM (SELECT home_team AS t FROM curated_matches
                                               UNION ALL SELECT away_team FROM curated_matches)),
               count(DISTINCT match_id) FROM curated_matches""")
    assert (r.rows, r.finished) == (rows, finished)
    assert abs(r.teams - teams) <= 0.05 * teams
    assert abs(r.matches - matches) <= 0.05 * matches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_goal_quantiles_rank_error(spark, folder):
    root = os.path.join(data_dir(), folder)
    out = {r.league_code: r for r in reports.approx_goal_quantiles(spark, root).collect()}
    goals = {}
    for lc, g in run(connect(root), """SELECT league_code, total_goals FROM curated_matches
                                       WHERE status = 'FINISHED' AND total_goals IS NOT NULL"""):
        goals.setdefault(lc, []).append(g)
    assert set(out) == set(goals)
    for lc, values in goals.items():
        values.sort()
        n = len(values)
        r = out[lc]
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (lc, q)
