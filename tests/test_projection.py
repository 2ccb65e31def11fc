"""Projected tables and refreshed totals on small made-up leagues."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from touchline.functions.schema import CURATED_SCHEMA
from touchline.operators import analytics as A
from touchline.plans import refresh
from touchline.plans.curation import merge_snapshots_into_curated
from touchline.sources.tables import read_curated

from league import played, rows
from test_jobs import SNAPS, make_root
from test_streaming import sorted_rows


def test_refreshed_totals_equal_a_full_pass_and_leave_other_partial_results(spark, scratch, monkeypatch):
    stored = [played(i, 2020 + i % 3, f"T{i % 7}", f"T{(i + 1) % 7}", i % 4, 1, league="LG" if i % 2 else "XX") for i in range(60)]
    root = make_root(spark, scratch, match_snapshots=SNAPS, curated_matches=spark.createDataFrame(stored, CURATED_SCHEMA))
    folder, renewed = os.path.join(scratch, "totals"), []
    renew = refresh.renew
    monkeypatch.setattr(refresh, "renew", lambda s, t, p, touched: (renewed.append({tuple(r) for r in touched.collect()}), renew(s, t, p, touched)))
    first = refresh.refresh_totals(spark, root, folder).orderBy("scope", "league_code").collect()
    table = read_curated(spark, f"{folder}/curated")
    assert sorted_rows(table) == sorted_rows(merge_snapshots_into_curated(spark, root, os.path.join(scratch, "merged")))
    assert ("XX", 2020) in renewed[0] and {league for league, _ in renewed[1]} == {"LG"}
    audit = {r.league_code: (r.rows, r.finished, r.scored) for r in A.load_audit(table).collect()}
    assert {r.league_code: (r.rows, r.finished, r.scored) for r in first if r.scope == "league"} == audit
    (whole,), kpis = [r for r in first if r.scope == "all"], A.overview_kpis(table).first()
    assert (whole.goals, whole.home_win_pct, whole.goals_per_match) == pytest.approx((kpis.goals, kpis.home_win_pct, kpis.goals_per_match))
    names = {t for r in table.collect() for t in (r.home_team, r.away_team)}
    assert abs(whole.teams - len(names)) <= 1 and abs(whole.matches - table.select("match_id").distinct().where("match_id IS NOT NULL").count()) <= 3
    assert refresh.refresh_totals(spark, root, folder).orderBy("scope", "league_code").collect() == first
