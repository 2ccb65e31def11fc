"""Standings, form features and the baseline on a hand-checked league."""

from __future__ import annotations

from datetime import datetime

import pytest

from touchline.operators import analytics as A
from touchline.operators import features as FT

from league import FORM, frame


def test_rolling_form_values(spark):
    out = {r.match_id: r for r in FT.rolling_form(frame(spark)).collect()}
    for mid in (1, 2, 3):
        assert out[mid].home_form is None and out[mid].away_form is None
    for mid, want in FORM.items():
        r = out[mid]
        got = (r.home_form, r.away_form, r.home_goals_avg, r.away_goals_avg,
               r.home_conceded_avg, r.away_conceded_avg)
        assert [round(x, 4) for x in got] == pytest.approx(list(want), abs=1e-4), mid
        assert r.home_advantage == 1


def test_unfinished_match_changes_nothing(spark):
    extra = [(16, datetime(2024, 4, 15), "League", "LG", 2023, "A", "C", 0, 0, 0, None,
              "SCHEDULED", None, None, "LG")]
    base = sorted(map(tuple, FT.rolling_form(frame(spark)).collect()), key=repr)
    more = sorted(map(tuple, FT.rolling_form(frame(spark, extra)).collect()), key=repr)
    assert base == more
    (b,) = A.baseline(frame(spark, extra)).collect()
    assert (b.n, b.baseline) == (15, pytest.approx(7 / 15))


def test_latest_form_and_fixture_row(spark):
    feats = FT.form_features(frame(spark), by_league=True)
    latest = FT.latest_form(feats, by_league=True)
    fixtures = spark.createDataFrame([(1, "LG", "A", "B")],
                                     "fixture_id long, competition_code string, home_team string, away_team string")
    (row,) = FT.pair_features(fixtures, latest, league="competition_code").collect()
    assert (row.home_form, row.away_form) == pytest.approx((2.5, 1.25))


def test_baseline_edges(spark):
    schema = "status string, result string"
    assert A.baseline(spark.createDataFrame([], schema)).first()["baseline"] == 0.0
    allh = spark.createDataFrame([("FINISHED", "H")] * 3, schema)
    noh = spark.createDataFrame([("FINISHED", "A"), ("FINISHED", None)], schema)
    assert A.baseline(allh).first()["baseline"] == 1.0
    assert A.baseline(noh).first()["baseline"] == 0.0


def _brute_force_form(rows, window=5):
    """Rolling means computed row by row in Python, in the same total order."""
    from collections import defaultdict

    def key(r):
        return (r[1] is None, r[1], r[0] is None, r[0])
    ordered = sorted(rows, key=key)
    hist = {"home": defaultdict(list), "away": defaultdict(list)}
    out = []
    for r in ordered:
        h, a, hg, ag, res = r[5], r[6], r[7], r[8], r[10]
        hp = {"H": 3, "D": 1, "A": 0}.get(res)
        ap = {"A": 3, "D": 1, "H": 0}.get(res)

        def mean(vals):
            known = [v for v in vals if v is not None]
            return sum(known) / len(known) if known else None
        hh, ah = hist["home"][h][-window:], hist["away"][a][-window:]
        out.append((r[0], mean([x[0] for x in hh]), mean([x[0] for x in ah]),
                    mean([x[1] for x in hh]), mean([x[1] for x in ah]),
                    mean([x[2] for x in hh]), mean([x[2] for x in ah])))
        hist["home"][h].append((hp, hg, ag))
        hist["away"][a].append((ap, ag, hg))
    return sorted(out, key=repr)


def test_large_copy_groups_expand_in_blocks(spark, monkeypatch):
    from league import rows as league_rows
    monkeypatch.setattr(FT, "COPY_BLOCK", 4)
    rows = league_rows()
    rows = rows + [rows[6]] * 17 + [rows[9]] * 3
    df = spark.createDataFrame(rows, frame(spark).schema)
    got = sorted(((r.match_id, r.home_form, r.away_form, r.home_goals_avg, r.away_goals_avg,
                   r.home_conceded_avg, r.away_conceded_avg)
                  for r in FT.rolling_form(df).collect()), key=repr)
    assert len(got) == 15 + 20
    assert got == _brute_force_form(rows)
