"""Streaming jobs equal their batch counterparts, in any batch sizes and
across a stop and restart."""

from __future__ import annotations

import os
import shutil

from touchline.functions.schema import CURATED_SCHEMA
from touchline.operators import analytics as A
from touchline.operators import features as FT
from touchline.streaming import jobs as J

from league import frame


def land(spark, rows, schema, folder, name):
    """Land one Parquet file ``name`` in ``folder``, as an uploader would."""
    staging = os.path.join(folder + "_staging", name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(os.path.join(staging, part), os.path.join(folder, name + ".parquet"))


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_weekly_and_form_streams_equal_batch(spark, scratch):
    landing = os.path.join(scratch, "rows")
    rows = frame(spark).collect()
    late_first = rows[10:] + rows[:10]
    for i in range(0, len(late_first), 4):
        land(spark, late_first[i:i + 4], CURATED_SCHEMA, landing, f"b{i}")
    src = J.file_stream(spark, landing, CURATED_SCHEMA, max_files=1)
    J.weekly_stream(spark, src, os.path.join(scratch, "weekly"))
    got = spark.read.schema(J.WEEKLY_SCHEMA).parquet(os.path.join(scratch, "weekly", "weekly"))
    assert sorted_rows(got) == sorted_rows(A.weekly_goals(frame(spark)))
    J.form_stream(spark, J.file_stream(spark, landing, CURATED_SCHEMA, max_files=1),
                  os.path.join(scratch, "form"))
    form = spark.read.schema(J.FORM_SCHEMA).parquet(os.path.join(scratch, "form", "form"))
    want = FT.rolling_form(frame(spark), by_league=True)
    assert sorted_rows(form.select(*want.columns)) == sorted_rows(want)


def test_land_stream_resumes_and_equals_batch(spark, scratch):
    from touchline.functions.schema import RESPONSE_SCHEMA
    from touchline.plans import curation as C
    from touchline.sources import sinks as K
    from test_jobs import RESPONSES, make_root
    landing, target = os.path.join(scratch, "responses"), os.path.join(scratch, "landed")
    order = [RESPONSES[1], RESPONSES[2], RESPONSES[0], RESPONSES[3]]
    for i, r in enumerate(order[:2]):
        land(spark, [r], RESPONSE_SCHEMA, landing, f"r{i}")
    J.land_stream(spark, J.file_stream(spark, landing, RESPONSE_SCHEMA, max_files=1), target)
    for i, r in enumerate(order[2:], start=2):
        land(spark, [r], RESPONSE_SCHEMA, landing, f"r{i}")
    J.land_stream(spark, J.file_stream(spark, landing, RESPONSE_SCHEMA, max_files=1), target)
    root = make_root(spark, os.path.join(scratch, "tables"), api_responses=RESPONSES)
    batch_target = os.path.join(scratch, "batch")
    C.land_responses(spark, root, batch_target)
    lines = lambda p: sorted(map(tuple, K.read_landed(spark, p).drop("file_path").collect()))
    assert lines(os.path.join(target, "raw")) == lines(batch_target)
