"""The full ingestion run: landed files are what gets curated, old and new."""

from __future__ import annotations

import os
from datetime import date, datetime

from touchline.plans import curation as C
from touchline.plans import ingestion as I
from touchline.sources import sinks as K
from touchline.sources.tables import read_curated

from league import frame
from test_jobs import RESPONSES, SNAPS, make_root, response
from test_streaming import sorted_rows


def files(folder):
    found = {}
    for path, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".txt"):
                with open(os.path.join(path, name)) as file:
                    found[os.path.relpath(path, folder)] = file.read()
    return found


def test_a_second_run_gives_the_same_files_and_table(spark, scratch):
    root = make_root(spark, scratch, match_snapshots=SNAPS, api_responses=RESPONSES)
    folder = os.path.join(scratch, "run")
    first = sorted_rows(I.ingest_and_curate(spark, root, folder))
    landed = files(f"{folder}/raw")
    assert landed and sorted_rows(I.ingest_and_curate(spark, root, folder)) == first
    assert files(f"{folder}/raw") == landed
    assert {r.matches for r in spark.read.parquet(f"{folder}/curated_report").collect()} == {len(first)}


def test_curation_reads_the_landed_files_of_all_runs(spark, scratch):
    folder = os.path.join(scratch, "run")
    one = make_root(spark, os.path.join(scratch, "a"), match_snapshots=SNAPS, api_responses=RESPONSES)
    first = {r.match_id for r in I.ingest_and_curate(spark, one, folder).collect()}
    later = [response(9, "LÉ", date(2024, 9, 4), datetime(2024, 9, 5, 5), 200, [{"id": 77, "season": {"startDate": "2024-08-01"}}]),
             response(10, "ZZ", date(2024, 9, 4), datetime(2024, 9, 5, 5), 429, None)]
    two = make_root(spark, os.path.join(scratch, "b"), match_snapshots=SNAPS[:1], api_responses=later)
    assert {r.match_id for r in I.ingest_and_curate(spark, two, folder).collect()} == first | {77}
    # A changed file changes the table, whatever the responses say.
    for path, _, names in os.walk(f"{folder}/raw/league_code=LÉ"):
        for name in names:
            if name.endswith(".txt"):
                with open(os.path.join(path, name), "w") as file:
                    file.write('{"id": 78, "season": {"startDate": "2024-08-01"}}\n')
            elif name.endswith(".crc"):
                os.remove(os.path.join(path, name))
    landed = I.landed_records(spark, f"{folder}/raw", f"{folder}/landings")
    assert [r.doc for r in landed.where("league_code = 'LÉ'").collect()] == ['{"id": 78, "season": {"startDate": "2024-08-01"}}']


def test_without_a_counting_response_the_snapshots_alone_are_curated(spark, scratch):
    failed = response(3, "LG", RESPONSES[0][2], datetime(2024, 9, 2, 5), 429, None)
    root = make_root(spark, scratch, match_snapshots=SNAPS, api_responses=[failed])
    target = os.path.join(scratch, "snapshots")
    C.curate_snapshots(spark, root, target)
    assert sorted_rows(I.ingest_and_curate(spark, root, os.path.join(scratch, "run"))) == sorted_rows(read_curated(spark, target))


def test_a_partition_with_a_letter_outside_ascii_can_become_empty(spark, scratch):
    target = os.path.join(scratch, "table")
    rows = frame(spark).withColumn("league_code", K.F.lit("É ü=%/"))
    K.write_curated(rows, target)
    K.replace_partitions(rows.limit(0), rows.select("league_code", "season").distinct(), target, ["league_code", "season"])
    assert read_curated(spark, target).count() == 0
    assert not spark.read.parquet(f"{target}_replacement/rows").count()
