"""Jobs give the same tables however their input is stored and wherever they stopped."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from touchline.functions.schema import CURATED_SCHEMA
from touchline.operators import features as FT
from touchline.plans import curation as C
from touchline.plans import reports
from touchline.sources import sinks as K
from touchline.sources.tables import read_curated
from touchline.streaming import jobs as J

from league import frame
from test_jobs import RESPONSES, make_root, response, snapshot
from test_streaming import sorted_rows

KEYS = ["league_code", "season"]


@pytest.fixture(scope="module")
def split_root(spark, tmp_path_factory):
    """The smallest stored tables, each rewritten as a folder of three files."""
    root, source = str(tmp_path_factory.mktemp("split")), os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("match_snapshots", "api_responses", "curated_matches"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_other_streams_read_tables_of_several_files(spark, split_root):
    assert sorted_rows(J.stream_land_responses(spark, split_root)) == sorted_rows(C.land_responses(spark, split_root))
    weekly = J.stream_weekly_goals(spark, split_root)
    assert sorted_rows(weekly) == sorted_rows(reports.weekly_goals(spark, split_root).select(*weekly.columns))
    form = J.stream_rolling_form(spark, split_root)
    assert sorted_rows(form) == sorted_rows(
        FT.rolling_form(read_curated(spark, f"{split_root}/curated_matches.parquet"), by_league=True).select(*form.columns))


def test_a_match_that_changes_season_leaves_its_old_partition(spark, scratch):
    at = datetime(2024, 9, 1, 5)
    root = make_root(spark, scratch, match_snapshots=[snapshot("raw/LG/2024-09-01/m.json", 0, at, 1, 1, 0)])
    target = os.path.join(scratch, "merged")
    K.write_curated(read_curated(spark, "none").union(frame(spark).where("match_id = 1").select(
        *[F.lit("LG").alias(c) if c == "league_code" else F.lit(2020).cast("bigint").alias(c) if c == "season"
          else F.col(c) for c in CURATED_SCHEMA.fieldNames()])), target)
    for _ in range(2):
        merged = C.merge_snapshots_into_curated(spark, root, target).collect()
        assert [(r.match_id, r.season) for r in merged] == [(1, 2024)]


def test_a_replacement_that_stopped_half_way_is_finished(spark, scratch):
    target = os.path.join(scratch, "table")
    rows = frame(spark)
    K.write_curated(rows.where("match_id < 3").withColumn("season", F.lit(1999).cast("bigint")), target)
    touched = rows.select(*KEYS).union(spark.createDataFrame([(rows.first().league_code, 1999)], "a string, b bigint"))
    # What a run leaves that stopped after storing its result and before applying it.
    rows.write.parquet(f"{target}_replacement/rows")
    touched.distinct().write.parquet(f"{target}_replacement/touched")
    for _ in range(2):
        K.finish_replacement(spark, target, KEYS)
        assert sorted_rows(read_curated(spark, target)) == sorted_rows(rows)


def test_landing_without_a_counting_response_gives_no_rows(spark, scratch):
    failed = response(3, "LG", RESPONSES[0][2], datetime(2024, 9, 2, 5), 429, None)
    assert C.land_responses(spark, make_root(spark, scratch, api_responses=[failed])).collect() == []


def test_sinks_report_only_what_they_wrote(spark, scratch):
    root = make_root(spark, scratch, curated_matches=frame(spark))
    target, dated = os.path.join(scratch, "sink"), os.path.join(scratch, "dated")
    older = frame(spark).withColumn("season", F.lit(1999).cast("bigint")).withColumn(
        "date", F.lit(datetime(1999, 1, 1)))
    K.write_curated(older, target)
    K.write_date_partitioned(older, dated)
    assert {r.season for r in C.curated_sink(spark, root, target).collect()} == {r.season for r in frame(spark).collect()}
    assert "1999" not in {r.year for r in C.date_partitioned_write(spark, root, dated).collect()}


def test_valid_and_quarantined_rows_are_stored_apart(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for job, table in ((reports.valid_matches, "curated_matches"), (reports.fixture_validation, "fixtures")):
        target = os.path.join(scratch, table)
        assert job(spark, root, target).count() == spark.read.parquet(f"{root}/{table}.parquet").count()
        stored = spark.read.parquet(target)
        assert stored.count() == spark.read.parquet(f"{root}/{table}.parquet").count()
        assert stored.where("valid != (reason IS NULL)").count() == 0 and stored.where("NOT valid").count() > 0
