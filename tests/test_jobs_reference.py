"""Write jobs and streams return what their reference SQL states."""

from __future__ import annotations

import os

import pytest

from touchline.plans import curation, ingestion
from touchline.plans import curation_sql as Q
from touchline.plans import raw_sql as RQ
from touchline.streaming import jobs as S
from touchline.streaming import jobs_sql as SQ

from conftest import assert_same_rows, data_dir
from duck import connect, run

CASES = {
    "curate_snapshots": (curation.curate_snapshots, Q.CURATE_SNAPSHOTS_SQL),
    "quarantine_report": (curation.quarantine_report, RQ.QUARANTINE_REPORT_SQL),
    "ingest_and_curate": (ingestion.ingest_and_curate, Q.INGEST_AND_CURATE_SQL),
    "serving_export": (curation.serving_export, Q.SERVING_EXPORT_SQL),
    "curated_sink": (curation.curated_sink, Q.CURATED_SINK_SQL),
    "date_partitioned_write": (curation.date_partitioned_write, Q.DATE_PARTITIONED_WRITE_SQL),
    "land_responses": (curation.land_responses, Q.LAND_RESPONSES_SQL),
    "merge_snapshots_into_curated": (curation.merge_snapshots_into_curated,
                                     Q.MERGE_SNAPSHOTS_INTO_CURATED_SQL),
    "daily_increment": (curation.daily_increment, Q.DAILY_INCREMENT_SQL),
    "stream_curate_snapshots": (S.stream_curate_snapshots, SQ.STREAM_CURATE_SNAPSHOTS_SQL),
    "stream_live_standings": (S.stream_live_standings, SQ.STREAM_LIVE_STANDINGS_SQL),
    "stream_land_responses": (S.stream_land_responses, SQ.STREAM_LAND_RESPONSES_SQL),
    "stream_weekly_goals": (S.stream_weekly_goals, SQ.STREAM_WEEKLY_GOALS_SQL),
    "stream_rolling_form": (S.stream_rolling_form, SQ.STREAM_ROLLING_FORM_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, scratch, name, folder):
    root = os.path.join(data_dir(), folder)
    job, sql = CASES[name]
    out = job(spark, root, os.path.join(scratch, "out"))
    assert_same_rows(out, run(connect(root), sql))
