"""Flattening raw match documents: lenient typing, labels, referees, odd docs."""

from __future__ import annotations

import json
from datetime import datetime

from touchline.operators.normalize import normalize_docs, quarantine_docs
from touchline.session import ensure_utc
from touchline.sources import responses as R


def doc(**kw):
    base = {"id": 1, "utcDate": "2021-11-27T13:30:00Z", "status": "FINISHED",
            "homeTeam": {"name": "A"}, "awayTeam": {"name": "B"},
            "score": {"fullTime": {"home": 5, "away": 2}},
            "competition": {"name": "League", "code": "PL"},
            "season": {"startDate": "2021-09-04"},
            "referees": [{"name": "Ref One", "type": "REFEREE"}], "venue": "Ground"}
    base.update(kw)
    return json.dumps(base)


def run(spark, docs):
    df = spark.createDataFrame([(d, "PL") for d in docs], "doc string, league_code string")
    return normalize_docs(df).collect()


def test_finished_match_fields(spark):
    (r,) = run(spark, [doc()])
    assert (r.match_id, r.home_goals, r.away_goals, r.total_goals, r.result) == (1, 5, 2, 7, "H")
    assert r.date == datetime(2021, 11, 27, 13, 30)
    assert (r.season, r.referee, r.venue, r.competition_code) == (2021, "Ref One", "Ground", "PL")


def test_outcome_labels_and_missing_scores(spark):
    rows = run(spark, [doc(id=2, score={"fullTime": {"home": 0, "away": 2}}),
                       doc(id=3, score={"fullTime": {"home": 1, "away": 1}}),
                       doc(id=4, status="SCHEDULED", score={"fullTime": {"home": None, "away": None}}),
                       doc(id=5, score={"fullTime": {"home": 2}})])
    got = {r.match_id: (r.result, r.total_goals) for r in rows}
    assert got == {2: ("A", 2), 3: ("D", 2), 4: (None, None), 5: (None, None)}


def test_lenient_integers(spark):
    rows = run(spark, [doc(id="7", score={"fullTime": {"home": "2.0", "away": -1}}),
                       doc(id=8, score={"fullTime": {"home": 2.5, "away": "n/a"}}),
                       doc(id="x9", score={"fullTime": {"home": "1", "away": 0}})])
    got = {(r.match_id, r.home_goals, r.away_goals) for r in rows}
    assert got == {(7, 2, -1), (8, None, None), (None, 1, 0)}


def test_timestamps_need_a_zone(spark):
    rows = run(spark, [doc(id=1, utcDate="2024-03-15T20:00:00+02:00"), doc(id=2, utcDate="TBD"),
                       doc(id=3, utcDate=None), doc(id=4, utcDate="2024-03-15T20:00:00")])
    got = {r.match_id: r.date for r in rows}
    assert got == {1: datetime(2024, 3, 15, 18, 0), 2: None, 3: None, 4: None}


def test_referee_absent_empty_or_assistant_first(spark):
    d_absent = json.loads(doc(id=1))
    del d_absent["referees"]
    rows = run(spark, [json.dumps(d_absent), doc(id=2, referees=[]),
                       doc(id=3, referees=[{"name": "Assistant", "type": "ASSISTANT"},
                                           {"name": "Main", "type": "REFEREE"}])])
    assert {r.match_id: r.referee for r in rows} == {1: None, 2: None, 3: "Assistant"}


def test_absent_fields_and_names_kept_exactly(spark):
    d = json.loads(doc())
    del d["venue"]
    d["competition"] = {"name": "League"}
    d["homeTeam"] = {"name": "A "}
    (r,) = run(spark, [json.dumps(d)])
    assert (r.venue, r.competition_code, r.home_team) == (None, None, "A ")


def test_bad_documents_are_quarantined_not_fatal(spark):
    # Deliberately broken documents, made up for the test.
    ensure_utc(spark)
    docs = [doc(), '{"id": 2, "utcDate": "2024-', "[1, 2]", "null", "  " + doc(id=3).replace(", ", ",\n  "),
            doc(id=6) + " trailing", doc(id=7) + doc(id=8), doc(id=9) + "]", '{"id": 4, "id": 5}']
    df = spark.createDataFrame([(d, "PL") for d in docs], "doc string, league_code string")
    assert sorted(r.match_id for r in normalize_docs(df).collect()) == [1, 3, 5]
    reasons = sorted(r.reason for r in quarantine_docs(df).collect())
    assert reasons == ["malformed_json"] * 4 + ["not_an_object"] * 2


def test_empty_input_keeps_columns(spark):
    df = spark.createDataFrame([], "doc string, league_code string")
    out = normalize_docs(df)
    assert out.count() == 0 and len(out.columns) == 15


def test_unwrap_skips_failed_and_empty_responses(spark):
    ok = json.dumps({"filters": {}, "matches": [json.loads(doc(id=1)), json.loads(doc(id=2)), 5]})
    rows = [(1, "pl", 200, ok), (2, "FL1", 429, '{"message": "limit", "errorCode": 429}'),
            (3, "BL1", 200, '{"filters": {}}'), (4, "SA", 200, '{"matches": [{"id": 3'),
            (5, "PD", 400, ok)]
    df = spark.createDataFrame(rows, "response_id long, competition_code string, http_status long, body string")
    out = R.unwrap_responses(df).collect()
    assert sorted((r.response_id, r.pos, r.league_code, r.match_id) for r in out) == [
        (1, 0, "PL", 1), (1, 1, "PL", 2)]
    audit = {r.league_code: r for r in R.response_audit(df).collect()}
    assert (audit["PL"].ok, audit["PL"].elements) == (1, 3)
    assert audit["FL1"].rate_limited == 1 and audit["PD"].rejected == 1
    assert audit["BL1"].unusable == 1 and audit["SA"].unusable == 1
