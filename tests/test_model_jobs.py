"""Every model job on a small table of two leagues, one of them with few matches."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from touchline.functions.schema import CURATED_SCHEMA
from touchline.plans import modelling as P


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    pick, folder, rows = random.Random(5), str(tmp_path_factory.mktemp("models")), []
    for league, matches in (("BIG", 150), ("SMALL", 15)):
        for i in range(matches):
            home, away = pick.sample("ABCD", 2)
            goals = pick.randrange(4), pick.randrange(3)
            rows.append((len(rows), datetime(2023, 1, 1) + timedelta(days=i), league, league, 2023, league + home,
                         league + away, *goals, sum(goals), "HDA"[(goals[0] <= goals[1]) + (goals[0] < goals[1])],
                         "FINISHED", None, None, league))
    spark.createDataFrame(rows, CURATED_SCHEMA).write.parquet(f"{folder}/curated_matches.parquet")
    fixtures = [(i, league, f"{league}A", f"{league}B", datetime(2026, 1, 1), datetime(2025, 1, 1))
                for i, league in enumerate(("BIG", "SMALL", "BIG"))]
    spark.createDataFrame(fixtures, "fixture_id long, competition_code string, home_team string, away_team string, "
                          "kickoff timestamp, requested_at timestamp").write.parquet(f"{folder}/fixtures.parquet")
    return folder


def test_saved_models_predict_as_before(spark, root):
    assert [(r.league_code, r.reload_equal) for r in P.persist_model(spark, root).collect()] == [("BIG", True)]


def test_pooled_jobs(spark, root):
    test = P.chronological_split(spark, root).where("split = 'test'").count()
    assert P.fit_logistic_regression(spark, root).count() == P.fit_random_forest(spark, root).count() == test
    assert P.confusion_matrix(spark, root).agg(F.sum("count")).first()[0] == test
    (chosen,) = P.train_pooled_model(spark, root).collect()
    assert chosen.n_test == test and chosen.gain == pytest.approx(chosen.accuracy - chosen.baseline)


def test_form_is_computed_once_for_training_and_scoring(spark, root, monkeypatch, capsys):
    compute, found = P.FT.form_features, []

    def computed(*args, **kwargs):
        found.append(compute(*args, **kwargs))
        return found[-1]

    monkeypatch.setattr(P.FT, "form_features", computed)
    P.predict_fixtures(spark, root)
    assert len(found) == 1
    found[0].explain()
    assert "Window" not in capsys.readouterr().out
