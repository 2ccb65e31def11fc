"""Every report job equals its reference SQL, on a regular and an odd table set."""

from __future__ import annotations

import os

import pytest

from touchline.plans import curation, reports
from touchline.plans import reports_sql as Q

from conftest import assert_same_rows, data_dir
from duck import connect, run

CASES = {
    "top_scorers": (reports.top_scorers, Q.TOP_SCORERS_SQL),
    "home_advantage": (reports.home_advantage, Q.HOME_ADVANTAGE_SQL),
    "goals_per_round": (reports.goals_per_round, Q.GOALS_PER_ROUND_SQL),
    "overview_kpis": (reports.overview_kpis, Q.OVERVIEW_KPIS_SQL),
    "league_overview_by_season": (reports.league_overview_by_season, Q.LEAGUE_OVERVIEW_BY_SEASON_SQL),
    "weekly_goals": (reports.weekly_goals, Q.WEEKLY_GOALS_SQL),
    "peak_week": (reports.peak_week, Q.PEAK_WEEK_SQL),
    "league_summary": (reports.league_summary, Q.LEAGUE_SUMMARY_SQL),
    "dataset_totals": (reports.dataset_totals, Q.DATASET_TOTALS_SQL),
    "season_matrix": (reports.season_matrix, Q.SEASON_MATRIX_SQL),
    "league_list": (reports.league_list, Q.LEAGUE_LIST_SQL),
    "home_team_list": (reports.home_team_list, Q.HOME_TEAM_LIST_SQL),
    "referee_home_advantage": (reports.referee_home_advantage, Q.REFEREE_HOME_ADVANTAGE_SQL),
    "load_audit": (reports.load_audit, Q.LOAD_AUDIT_SQL),
    "baseline_accuracy": (reports.baseline_accuracy, Q.BASELINE_ACCURACY_SQL),
    "baseline_by_league": (reports.baseline_by_league, Q.BASELINE_BY_LEAGUE_SQL),
    "standings": (reports.standings, Q.STANDINGS_SQL),
    "standings_home": (reports.standings_home, Q.STANDINGS_HOME_SQL),
    "standings_away": (reports.standings_away, Q.STANDINGS_AWAY_SQL),
    "standings_by_league_season": (reports.standings_by_league_season, Q.STANDINGS_BY_LEAGUE_SEASON_SQL),
    "standings_head_to_head": (reports.standings_head_to_head, Q.STANDINGS_HEAD_TO_HEAD_SQL),
    "per_match_rates": (reports.per_match_rates, Q.PER_MATCH_RATES_SQL),
    "top_attacks": (reports.top_attacks, Q.TOP_ATTACKS_SQL),
    "standings_with_crests": (reports.standings_with_crests, Q.STANDINGS_WITH_CRESTS_SQL),
    "team_universe": (reports.team_universe, Q.TEAM_UNIVERSE_SQL),
    "team_season_summary": (reports.team_season_summary, Q.TEAM_SEASON_SUMMARY_SQL),
    "team_perspective": (reports.team_perspective, Q.TEAM_PERSPECTIVE_SQL),
    "rolling_form": (reports.rolling_form, Q.ROLLING_FORM_SQL),
    "rolling_form_by_league": (reports.rolling_form_by_league, Q.ROLLING_FORM_BY_LEAGUE_SQL),
    "latest_form": (reports.latest_form, Q.LATEST_FORM_SQL),
    "candidate_fixtures": (reports.candidate_fixtures, Q.CANDIDATE_FIXTURES_SQL),
    "valid_matches": (reports.valid_matches, Q.VALID_MATCHES_SQL),
    "duplicate_match_audit": (reports.duplicate_match_audit, Q.DUPLICATE_MATCH_AUDIT_SQL),
    "sql_over_matches": (curation.sql_over_matches, Q.SQL_OVER_MATCHES_SQL),
    "fixture_validation": (reports.fixture_validation, Q.FIXTURE_VALIDATION_SQL),
    "matches_in_range": (reports.matches_in_range, Q.MATCHES_IN_RANGE_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), run(connect(root), sql))


MORE = {
    "read_curated": (reports.read_curated_table, Q.READ_CURATED_SQL),
    "fixture_features": (reports.fixture_features, Q.FIXTURE_FEATURES_SQL),
    "standings_by_matchweek": (reports.standings_by_matchweek, Q.STANDINGS_BY_MATCHWEEK_SQL),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(MORE))
def test_more_match_reference_sql(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    job, sql = MORE[name]
    assert_same_rows(job(spark, root), run(connect(root), sql))


@pytest.mark.parametrize("folder", FOLDERS)
def test_training_rows_match_reference_sql(spark, folder):
    from touchline.plans import modelling, modelling_sql
    root = os.path.join(data_dir(), folder)
    assert_same_rows(modelling.training_set(spark, root), run(connect(root), modelling_sql.TRAINING_SET_SQL))
    assert_same_rows(modelling.chronological_split(spark, root),
                     run(connect(root), modelling_sql.CHRONOLOGICAL_SPLIT_SQL))
