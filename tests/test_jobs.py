"""Write jobs: round trips, partition replacement, refusal of empty input,
idempotent merge, landing files and the previous-day run."""

from __future__ import annotations

import json
import os
import shutil
from datetime import date, datetime

import pytest

from touchline.functions.schema import CURATED_SCHEMA, RESPONSE_SCHEMA, SNAPSHOT_SCHEMA
from touchline.plans import curation as C
from touchline.sources import sinks as K
from touchline.sources.tables import read_curated

from league import frame


def make_root(spark, folder, **tables):
    schemas = {"curated_matches": CURATED_SCHEMA, "match_snapshots": SNAPSHOT_SCHEMA,
               "api_responses": RESPONSE_SCHEMA}
    for name, rows in tables.items():
        df = rows if hasattr(rows, "write") else spark.createDataFrame(rows, schemas[name])
        df.coalesce(1).write.parquet(os.path.join(folder, name + ".tmp"))
        part = [f for f in os.listdir(os.path.join(folder, name + ".tmp")) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(folder, name + ".tmp", part), os.path.join(folder, name + ".parquet"))
    return folder


def test_curated_sink_round_trip_and_partition_replacement(spark, scratch):
    target = os.path.join(scratch, "curated")
    df = frame(spark)
    K.write_curated(df, target)
    back = read_curated(spark, target)
    assert dict(back.dtypes)["season"] == "bigint"
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    other = df.withColumn("league_code", K.F.lit("XX")).limit(2)
    K.write_curated(other, target)
    assert read_curated(spark, target).count() == 17
    K.write_curated(other.limit(1), target)
    assert read_curated(spark, target).where("league_code = 'XX'").count() == 1
    assert read_curated(spark, target).where("league_code = 'LG'").count() == 15


def test_empty_input_is_refused_and_nothing_written(spark, scratch):
    target = os.path.join(scratch, "nothing")
    with pytest.raises(K.EmptyInputError):
        K.write_curated(frame(spark).limit(0), target)
    with pytest.raises(K.EmptyInputError):
        K.write_date_partitioned(frame(spark).limit(0), target)
    assert not os.path.exists(target)


def test_missing_curated_location_reads_empty_typed(spark, scratch):
    df = read_curated(spark, os.path.join(scratch, "absent"))
    assert df.count() == 0 and df.schema == CURATED_SCHEMA


def test_date_partitioned_write(spark, scratch):
    target = os.path.join(scratch, "dated")
    K.write_date_partitioned(frame(spark), target)
    assert os.path.isdir(os.path.join(target, "year=2024", "month=01", "day=08"))
    back = K.read_date_partitioned(spark, target)
    assert back.count() == 15 and back.where("month = '01'").count() == 5


def snapshot(path, pos, landed, mid, home, away, season="2024-08-01"):
    return (path, pos, landed, json.dumps({
        "id": mid, "status": "FINISHED", "utcDate": "2024-09-01T15:00:00Z",
        "homeTeam": {"name": "A"}, "awayTeam": {"name": "B"},
        "competition": {"name": "League", "code": "LG"}, "season": {"startDate": season},
        "score": {"fullTime": {"home": home, "away": away}}}))


SNAPS = [snapshot("raw/LG/2024-09-01/m.json", 0, datetime(2024, 9, 1, 5), 1, 1, 0),
         snapshot("raw/LG/2024-09-02/m.json", 0, datetime(2024, 9, 2, 5), 1, 2, 0),
         snapshot("raw/LG/2024-09-02/m.json", 1, datetime(2024, 9, 2, 5), 2, 0, 0),
         snapshot("raw/LG/2024-09-02/m.txt", 2, datetime(2024, 9, 2, 5), 3, 0, 0),
         ("raw/LG/2024-09-02/m.json", 3, datetime(2024, 9, 2, 5), '{"id": 4, "bad'),
         snapshot("raw/LG/2024-09-02/m.json", 4, datetime(2024, 9, 2, 5), None, 5, 5)]


def test_curate_snapshots(spark, scratch):
    root = make_root(spark, scratch, match_snapshots=SNAPS)
    target = os.path.join(scratch, "cur")
    (r,) = C.curate_snapshots(spark, root, target).collect()
    assert (r.league_code, r.rows, r.finished, r.scored, r.unscored) == ("LG", 3, 3, 3, 0)
    goals = {x.match_id: x.home_goals for x in read_curated(spark, target).collect()}
    assert goals == {1: 2, 2: 0, None: 5}
    assert spark.read.parquet(target + "_quarantine").count() == 1
    again = C.curate_snapshots(spark, root, target).collect()
    assert [tuple(x) for x in again] == [tuple(r)]


def test_merge_is_idempotent_and_keeps_other_rows(spark, scratch):
    root = make_root(spark, scratch, match_snapshots=SNAPS)
    target = os.path.join(scratch, "merged")
    old = frame(spark).withColumn("league_code", K.F.lit("LG")).withColumn(
        "match_id", K.F.when(K.F.col("match_id") == 2, K.F.lit(None)).otherwise(K.F.col("match_id")))
    K.write_curated(old, target)
    first = sorted(map(tuple, C.merge_snapshots_into_curated(spark, root, target).collect()), key=repr)
    second = sorted(map(tuple, C.merge_snapshots_into_curated(spark, root, target).collect()), key=repr)
    assert first == second
    ids = [r[0] for r in first]
    assert ids.count(1) == 1 and ids.count(None) == 2 and len(first) == 15 + 1 + 1
    (m1,) = [r for r in first if r[0] == 1]
    assert m1[7] == 2


def response(rid, code, day, at, status, matches):
    body = json.dumps({"matches": matches}) if matches is not None else '{"message": "no"}'
    return (rid, code, day, day, at, status, body)


def elem(mid, home, away, kickoff="2024-09-01T15:00:00Z"):
    return {"id": mid, "status": "FINISHED", "utcDate": kickoff, "homeTeam": {"name": "A"},
            "awayTeam": {"name": "B"}, "score": {"fullTime": {"home": home, "away": away}}}


RESPONSES = [
    response(1, "lg", date(2024, 9, 1), datetime(2024, 9, 2, 4), 200, [elem(1, 1, 0), elem(2, 0, 0)]),
    response(2, "LG", date(2024, 9, 1), datetime(2024, 9, 2, 4, 0, 5), 200, [elem(1, 2, 0)]),
    response(3, "LG", date(2024, 9, 1), datetime(2024, 9, 2, 5), 429, None),
    response(4, "XX", date(2024, 9, 1), datetime(2024, 9, 2, 4), 200, []),
]


def test_land_responses_replaces_same_day_file(spark, scratch):
    root = make_root(spark, scratch, api_responses=RESPONSES)
    target = os.path.join(scratch, "raw")
    out = [tuple(r) for r in C.land_responses(spark, root, target).collect()]
    assert out == [("LG", date(2024, 9, 2), 2, 1)]
    lines = K.read_landed(spark, target).collect()
    assert [json.loads(r.line)["score"]["fullTime"]["home"] for r in lines] == [2]


def test_daily_increment(spark, scratch):
    root = make_root(spark, scratch, api_responses=RESPONSES)
    target = os.path.join(scratch, "daily")
    out = {r.match_id: r for r in C.daily_increment(spark, root, target).collect()}
    assert set(out) == {1, 2} and out[1].home_goals == 2
    assert (out[1].year, out[1].month, out[1].day) == ("2024", "09", "01")
    with pytest.raises(K.EmptyInputError):
        C.daily_increment(spark, root, target, day=date(2024, 9, 5))


def test_sql_over_matches_with_csv(spark, scratch):
    root = make_root(spark, scratch, curated_matches=frame(spark))
    out = C.sql_over_matches(spark, root, csv_path=os.path.join(scratch, "csv"))
    assert [tuple(r) for r in out.collect()] == [("LG", 2023, 15, 36)]
    assert dict(out.dtypes)["season"] == "bigint"
    text = spark.read.option("header", True).csv(os.path.join(scratch, "csv")).collect()
    assert text[0]["n"] == "15"


def test_curation_leaves_other_partitions_and_export_refuses_empty(spark, scratch):
    root = make_root(spark, os.path.join(scratch, "tables"), match_snapshots=SNAPS)
    target = os.path.join(scratch, "cur")
    K.write_curated(frame(spark).withColumn("league_code", K.F.lit("OTHER")), target)
    C.curate_snapshots(spark, root, target)
    back = read_curated(spark, target)
    assert back.where("league_code = 'OTHER'").count() == 15
    assert back.where("league_code = 'LG'").count() == 3
    # Snapshot records whose documents are all unusable: made up for the test.
    bad = [("raw/LG/2024-09-02/m.json", 0, datetime(2024, 9, 2, 5), '{"id": 1, "trunc')]
    empty_root = make_root(spark, os.path.join(scratch, "bad"), match_snapshots=bad)
    export = os.path.join(scratch, "export")
    with pytest.raises(K.EmptyInputError):
        C.serving_export(spark, empty_root, export)
    assert not os.path.exists(export)


def test_daily_rerun_replaces_only_its_day(spark, scratch):
    later = response(9, "LG", date(2024, 9, 3), datetime(2024, 9, 4, 4), 200,
                     [elem(7, 1, 1, kickoff="2024-09-03T18:00:00Z")])
    root = make_root(spark, scratch, api_responses=RESPONSES + [later])
    target = os.path.join(scratch, "daily")
    C.daily_increment(spark, root, target, day=date(2024, 9, 1))
    C.daily_increment(spark, root, target, day=date(2024, 9, 3))
    C.daily_increment(spark, root, target, day=date(2024, 9, 1))
    days = sorted((r.day, r.match_id) for r in K.read_date_partitioned(spark, target).collect())
    assert days == [("01", 1), ("01", 2), ("03", 7)]
