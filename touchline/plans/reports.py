"""Report jobs over a table root: each takes ``(spark, root)`` and returns a
lazy DataFrame. ``root`` is the folder holding the stored tables
(``curated_matches``, ``match_snapshots``, ``api_responses``, ``fixtures``,
``teams``, ``competitions``), as any Hadoop URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import analytics as A
from touchline.operators import dedupe as D
from touchline.operators import features as FT
from touchline.operators import history as H
from touchline.operators import ratings as RT
from touchline.operators import standings as S
from touchline.operators import validate as V
from touchline.operators.normalize import normalize_docs
from touchline.session import ensure_utc, work_dir
from touchline.sources import responses as R
from touchline.sources import snapshots as SN
from touchline.sources.tables import curated, read_table

SEASONS = list(range(2016, 2024))


def _cur(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return curated(spark, root)


def _tab(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


# --- raw records -----------------------------------------------------------

def raw_scan(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot records the curation job reads, tagged with league and run date."""
    return SN.raw_scan(_tab(spark, root, "match_snapshots"))


def snapshot_versions(spark: SparkSession, root: str) -> DataFrame:
    """Normalised snapshot records with their run date, landing time, position and doc."""
    scanned = SN.readable_records(_tab(spark, root, "match_snapshots"))
    return normalize_docs(scanned, keep=["run_date", "landed_at", "pos", "doc"])


def normalize_matches(spark: SparkSession, root: str) -> DataFrame:
    """Raw snapshot records flattened to the 15 curated columns, repeats kept."""
    from touchline.functions.schema import CURATED_COLUMNS
    return snapshot_versions(spark, root).select(*CURATED_COLUMNS)


def dedupe_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each match's record from its latest snapshot."""
    return D.dedupe_snapshots(snapshot_versions(spark, root))


def match_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of every match with the run dates between which the source reported it."""
    return H.match_history(snapshot_versions(spark, root))


def score_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Late full-time score corrections between consecutive snapshots."""
    return D.score_corrections(snapshot_versions(spark, root))


def snapshot_file_check(spark: SparkSession, root: str) -> DataFrame:
    """Health of every landed snapshot file."""
    return SN.snapshot_file_check(_tab(spark, root, "match_snapshots"))


def unwrap_responses(spark: SparkSession, root: str) -> DataFrame:
    """One normalised row per match element of the stored API responses."""
    return R.unwrap_responses(_tab(spark, root, "api_responses"))


def response_audit(spark: SparkSession, root: str) -> DataFrame:
    """Requests, successes and failures per league."""
    return R.response_audit(_tab(spark, root, "api_responses"))


# --- curated table audits --------------------------------------------------

def read_curated_table(spark: SparkSession, root: str) -> DataFrame:
    """The curated table with its declared schema."""
    return _cur(spark, root)


def valid_matches(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store valid curated rows and quarantined ones with their reason; returns both."""
    return _split_by_reason(spark, V.valid_matches(_cur(spark, root)), target or work_dir(spark, "valid_matches"))


def _split_by_reason(spark: SparkSession, rows: DataFrame, target: str) -> DataFrame:
    """Write ``rows`` to the partitions ``valid=true`` and ``valid=false`` of ``target``; returns them read back."""
    rows.withColumn("valid", F.col("reason").isNull()).write.mode("overwrite").partitionBy("valid").parquet(target)
    return spark.read.schema(rows.schema).parquet(target).select(*rows.columns)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.load_audit(_cur(spark, root))


def duplicate_match_audit(spark: SparkSession, root: str) -> DataFrame:
    return D.duplicate_match_audit(_cur(spark, root))


def dataset_totals(spark: SparkSession, root: str) -> DataFrame:
    return A.dataset_totals(_cur(spark, root))


def approx_dataset_totals(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_dataset_totals(_cur(spark, root))


def season_matrix(spark: SparkSession, root: str, seasons: list[int] | None = None) -> DataFrame:
    return A.season_matrix(_cur(spark, root), seasons or SEASONS)


def matches_in_range(spark: SparkSession, root: str, league: str | None = "",
                     start: str = "2018-09-01", end: str = "2018-11-30") -> DataFrame:
    """Matches of one league in an inclusive date range. ``league=''`` picks the
    league with the most rows (smallest code on ties); ``None`` means all."""
    cur = _cur(spark, root)
    if league == "":
        top = A.busiest_league(cur).first()
        league = top["league_code"] if top is not None else None
    return A.matches_in_range(cur, league, start, end)


# --- SQL reports and dashboard figures --------------------------------------

def top_scorers(spark: SparkSession, root: str) -> DataFrame:
    return A.top_scorers(_cur(spark, root))


def home_advantage(spark: SparkSession, root: str) -> DataFrame:
    return A.home_advantage(_cur(spark, root))


def goals_per_round(spark: SparkSession, root: str) -> DataFrame:
    return A.goals_per_round(_cur(spark, root))


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    return A.overview_kpis(_cur(spark, root))


def league_overview_by_season(spark: SparkSession, root: str) -> DataFrame:
    return A.league_overview_by_season(_cur(spark, root))


def weekly_goals(spark: SparkSession, root: str) -> DataFrame:
    return A.weekly_goals(_cur(spark, root))


def peak_week(spark: SparkSession, root: str) -> DataFrame:
    return A.peak_week(A.weekly_goals(_cur(spark, root)))


def league_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.league_summary(_cur(spark, root), _tab(spark, root, "competitions"))


def league_list(spark: SparkSession, root: str) -> DataFrame:
    return A.league_list(_cur(spark, root))


def home_team_list(spark: SparkSession, root: str) -> DataFrame:
    return A.home_team_list(_cur(spark, root))


def referee_home_advantage(spark: SparkSession, root: str) -> DataFrame:
    return A.referee_home_advantage(_cur(spark, root))


def approx_goal_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_goal_quantiles(_cur(spark, root))


def baseline_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return A.baseline(_cur(spark, root))


def baseline_by_league(spark: SparkSession, root: str) -> DataFrame:
    return A.baseline(_cur(spark, root), ["league_code"])


# --- standings ---------------------------------------------------------------

def standings(spark: SparkSession, root: str) -> DataFrame:
    return S.standings(_cur(spark, root))


def standings_home(spark: SparkSession, root: str) -> DataFrame:
    return S.standings(_cur(spark, root), mode="home")


def standings_away(spark: SparkSession, root: str) -> DataFrame:
    return S.standings(_cur(spark, root), mode="away")


def standings_by_league_season(spark: SparkSession, root: str) -> DataFrame:
    return S.standings(_cur(spark, root), by=["league_code", "season"])


def standings_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """League tables in which matches between teams level on points count first."""
    return S.standings_head_to_head(_cur(spark, root))


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Elo ratings of both teams before every finished match."""
    return RT.team_ratings(_cur(spark, root))


def standings_by_matchweek(spark: SparkSession, root: str) -> DataFrame:
    return S.standings_by_week(_cur(spark, root), ["league_code", "season"])


def per_match_rates(spark: SparkSession, root: str) -> DataFrame:
    return S.per_match_rates(S.standings(_cur(spark, root)))


def top_attacks(spark: SparkSession, root: str) -> DataFrame:
    return S.top_attacks(S.standings(_cur(spark, root)))


def team_perspective(spark: SparkSession, root: str) -> DataFrame:
    return S.team_perspective(_cur(spark, root))


def team_universe(spark: SparkSession, root: str) -> DataFrame:
    return S.team_universe(_cur(spark, root))


def standings_with_crests(spark: SparkSession, root: str) -> DataFrame:
    return S.with_crests(S.standings(_cur(spark, root)), _tab(spark, root, "teams"))


def team_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.team_season_summary(_cur(spark, root), ["league_code", "season"])


# --- features ----------------------------------------------------------------

def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    return FT.rolling_form(_cur(spark, root))


def rolling_form_by_league(spark: SparkSession, root: str) -> DataFrame:
    return FT.rolling_form(_cur(spark, root), by_league=True)


def latest_form(spark: SparkSession, root: str) -> DataFrame:
    return FT.latest_form(FT.form_features(_cur(spark, root)))


def candidate_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return FT.candidate_fixtures(_cur(spark, root))


def fixture_features(spark: SparkSession, root: str) -> DataFrame:
    return FT.fixture_features(_tab(spark, root, "fixtures"), _cur(spark, root))


def fixture_validation(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store valid fixture requests and quarantined ones; returns each request's reason, NULL if valid."""
    fixtures = _tab(spark, root, "fixtures")
    checked = fixtures.join(V.fixture_validation(fixtures, _tab(spark, root, "teams")), "fixture_id")
    return _split_by_reason(spark, checked, target or work_dir(spark, "fixture_requests")).select("fixture_id", "reason")

