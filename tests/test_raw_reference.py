"""Raw-record jobs equal SQL that parses the JSON with DuckDB's own functions."""

from __future__ import annotations

import os

import pytest

from touchline.plans import raw_sql as Q
from touchline.plans import reports

from conftest import assert_same_rows, data_dir
from duck import connect, run

CASES = {
    "raw_scan": (reports.raw_scan, Q.RAW_SCAN_SQL),
    "normalize_matches": (reports.normalize_matches, Q.NORMALIZE_MATCHES_SQL),
    "dedupe_snapshots": (reports.dedupe_snapshots, Q.DEDUPE_SNAPSHOTS_SQL),
    "match_history": (reports.match_history, Q.MATCH_HISTORY_SQL),
    "score_corrections": (reports.score_corrections, Q.SCORE_CORRECTIONS_SQL),
    "snapshot_file_check": (reports.snapshot_file_check, Q.SNAPSHOT_FILE_CHECK_SQL),
    "unwrap_responses": (reports.unwrap_responses, Q.UNWRAP_RESPONSES_SQL),
    "response_audit": (reports.response_audit, Q.RESPONSE_AUDIT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, root), run(connect(root), sql))
