"""Team ratings equal a plain loop, however long the slices are."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

import pytest

from touchline.functions.schema import CURATED_SCHEMA
from touchline.operators import ratings

from league import played


def made_up():
    pick = random.Random(8)
    rows = []
    for i in range(400):
        home, away = pick.sample("ABCDEFG", 2)
        rows.append(played(i, 2020 + i // 200, home, away, pick.randint(0, 3), pick.randint(0, 3), league=pick.choice(["X", "Y"]), day=i % 90 + 1))
    rows += [rows[5]] * 3
    odd = [played(900, 2020, "A", "A", 1, 0), (*rows[0][:5], None, *rows[0][6:]), (*rows[1][:10], None, *rows[1][11:])]
    return rows, [*odd, (*rows[2][:11], "SCHEDULED", *rows[2][12:])]


@pytest.mark.parametrize("slice_length", [1_000_000, 60])
def test_ratings_equal_a_plain_loop(spark, monkeypatch, slice_length):
    monkeypatch.setattr(ratings, "MATCHES_AT_ONCE", slice_length)
    rows, odd = made_up()
    known, want = defaultdict(lambda: 1500.0), []
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        home, away = (r[14], r[5]), (r[14], r[6])
        a, b = known[home], known[away]
        expected = 1 / (1 + 10 ** ((b - a) / 400))
        want.append((r[0], r[14], round(a, 6), round(b, 6), round(expected, 9)))
        change = 20 * ({"H": 1, "D": 0.5, "A": 0}[r[10]] - expected)
        known[home], known[away] = a + change, b - change
    found = ratings.team_ratings(spark.createDataFrame(rows + odd, CURATED_SCHEMA)).collect()
    assert sorted((r.match_id, r.league_code, round(r.home_rating, 6), round(r.away_rating, 6), round(r.home_expected, 9)) for r in found) == sorted(want)
    assert isinstance(found[0].date, datetime)
    for league in "XY":
        own = [v for (k, _), v in known.items() if k == league]
        assert abs(sum(own) / len(own) - 1500) < 1e-6


def test_no_finished_match_gives_no_rating(spark):
    assert ratings.team_ratings(spark.createDataFrame([], CURATED_SCHEMA)).collect() == []
