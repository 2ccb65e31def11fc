"""Streaming jobs: keep curated tables, league tables, landings and features
current while files land.

Each job reads landed Parquet files as a stream and processes them in
micro-batches with a checkpoint, so a stopped job resumes where it left off
and a replayed batch rewrites exactly what it wrote before.

The latest-version table is an upsert: a match's newest version is a
maximum under a total order, so each batch merges its versions with the
stored rows of only the (league, match bucket) partitions it touches. The
live league tables are recomputed for the leagues a batch touches from that
table (one row per match), so a newer version retracts the old one.

Jobs whose result depends on rows beside the batch's own (a late earlier
match shifts a team's form history; a later response replaces a day's
landing) append the batch to a log keyed by batch id (a replay overwrites
its own folder) and recompute the partitions the batch touches (its
leagues, or its league and run-date folders) from the log with the same
code as the batch job, written with dynamic partition overwrite. Each
maintained table therefore equals the batch result over everything seen.

The weekly goal trend needs no retraction: it is a running streaming
aggregation (sum and count per ISO week) without a watermark, so rows that
arrive long after their week are still counted; its state is one row per
calendar week.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions import expressions as E
from touchline.functions.schema import CURATED_COLUMNS, CURATED_SCHEMA, RESPONSE_SCHEMA
from touchline.operators import dedupe as D
from touchline.operators import features as FT
from touchline.operators import standings as S
from touchline.operators.normalize import normalize_docs
from touchline.plans.curation import _landing_winners, landing_lines
from touchline.session import ensure_utc, work_dir
from touchline.sources import sinks as K
from touchline.sources import snapshots as SN
from touchline.sources.tables import stream_table, table_exists

VERSION_COLUMNS = CURATED_COLUMNS + ["run_date", "landed_at", "pos", "doc"]
VERSION_SCHEMA = T.StructType(
    CURATED_SCHEMA.fields + [T.StructField("run_date", T.DateType()),
                             T.StructField("landed_at", T.TimestampType()),
                             T.StructField("pos", T.LongType()),
                             T.StructField("doc", T.StringType())])
LATEST_SCHEMA = T.StructType(CURATED_SCHEMA.fields + [T.StructField("run_date", T.DateType())])


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """Parquet files landing under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None] | None = None,
         mode: str = "append") -> None:
    """Process everything available now, in micro-batches, then stop."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    query = writer.foreachBatch(on_batch).trigger(availableNow=True).start()
    query.awaitTermination()


def _log(df: DataFrame, log_root: str, batch_id: int, by: list[str] | None = None) -> None:
    """Append a batch to a log under its own folder (a replay overwrites it),
    optionally partitioned so later reads prune to the touched keys."""
    writer = df.write.mode("overwrite")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(f"{log_root}/batch_id={batch_id}")


def _read_log(spark: SparkSession, log_root: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("basePath", log_root).parquet(log_root)


def _touched(df: DataFrame, cols: list[str]) -> list[tuple]:
    """Distinct partition keys of one micro-batch (a bounded list: leagues or
    league and run-date folders)."""
    return [tuple(r) for r in df.select(*cols).distinct().collect()]


def _overwrite_partitions(df: DataFrame, path: str, parts: list[str]) -> None:
    (df.hint("rebalance", *parts).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


# --- latest versions of matches and live league tables ----------------------

# Match-id buckets per league in the maintained table: a micro-batch rewrites
# only the (league, bucket) partitions holding matches it brings.
BUCKETS = 64
CURRENT_SCHEMA = T.StructType(
    [f for f in VERSION_SCHEMA.fields if f.name != "league_code"]
    + [T.StructField("_batch", T.LongType()), T.StructField("league_code", T.StringType()),
       T.StructField("bucket", T.IntegerType())])


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("match_id"), F.lit(BUCKETS)).cast("int")


def upsert_latest(spark: SparkSession, batch: DataFrame, batch_id: int, current: str) -> list:
    """Merge one batch of match versions into the maintained latest-version
    table at ``current`` and return the leagues it touched.

    The newest version is a maximum under a total order, so the new latest
    row of a match is the newer of its stored row and the batch's versions:
    only the (league, bucket) partitions holding the batch's matches are
    read and rewritten (from a staged copy). Records without an id are
    appended, tagged with the batch id, so a replayed batch replaces rather
    than repeats them.
    """
    K.finish_replacement(spark, current, ["league_code", "bucket"])
    v = (batch.select(*VERSION_COLUMNS)
         .withColumns({"bucket": _bucket(), "_batch": F.lit(batch_id).cast("bigint")}))
    leagues = [k[0] for k in _touched(v, ["league_code"])]
    if not leagues:
        return []
    cols = CURRENT_SCHEMA.fieldNames()
    parts = v.select("league_code", "bucket").distinct()
    if table_exists(spark, current):
        old = spark.read.schema(CURRENT_SCHEMA).parquet(current).where(_in("league_code", leagues))
        old = old.join(parts, [old["league_code"].eqNullSafe(parts["league_code"]),
                               old["bucket"] == parts["bucket"]], "left_semi")
    else:
        old = spark.createDataFrame([], CURRENT_SCHEMA)
    keyed = D.latest_per_key(
        old.where(F.col("match_id").isNotNull()).select(*cols)
        .unionByName(v.where(F.col("match_id").isNotNull()).select(*cols)),
        ["league_code", "match_id"])
    unkeyed_old = old.where(F.col("match_id").isNull() & (F.col("_batch") != batch_id))
    merged = (keyed.select(*cols).unionByName(unkeyed_old.select(*cols))
              .unionByName(v.where(F.col("match_id").isNull()).select(*cols)))
    K.replace_partitions(merged, parts, current, ["league_code", "bucket"])
    return leagues


def curate_stream(spark: SparkSession, records: DataFrame, target: str,
                  with_standings: bool = False) -> None:
    """Maintain the latest version of every match under ``target/current``
    from a stream of snapshot records; optionally also every league table
    under ``target/standings``, recomputed for the leagues a batch touches
    from their latest versions (one row per match)."""
    versions = normalize_docs(SN.readable_records(records), keep=["run_date", "landed_at", "pos", "doc"])
    current = f"{target}/current"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        leagues = upsert_latest(spark, batch, batch_id, current)
        if with_standings and leagues:
            table = read_latest(spark, target).where(_in("league_code", leagues))
            touched = spark.createDataFrame([(x,) for x in leagues], "league_code string")
            K.replace_partitions(S.standings(table, by=["league_code", "season"]), touched,
                                 f"{target}/standings", ["league_code"])

    _run(versions, f"{target}/_checkpoint", on_batch)


def _in(col: str, values: list) -> F.Column:
    known = [v for v in values if v is not None]
    cond = F.col(col).isin(known) if known else F.lit(False)
    return cond | F.col(col).isNull() if len(known) < len(values) else cond


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    """The maintained latest-version table: curated columns plus run_date."""
    return spark.read.schema(CURRENT_SCHEMA).parquet(f"{target}/current").select(
        *LATEST_SCHEMA.fieldNames())


STANDINGS_SCHEMA = T.StructType([
    T.StructField("season", T.LongType()), T.StructField("team", T.StringType()),
    T.StructField("played", T.LongType()), T.StructField("won", T.LongType()),
    T.StructField("drawn", T.LongType()), T.StructField("lost", T.LongType()),
    T.StructField("goals_for", T.LongType()), T.StructField("goals_against", T.LongType()),
    T.StructField("goal_diff", T.LongType()), T.StructField("points", T.LongType()),
    T.StructField("rank", T.IntegerType()), T.StructField("league_code", T.StringType())])


def stream_curate_snapshots(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the stored snapshot records and return the maintained table of
    latest match versions."""
    ensure_utc(spark)
    target = target or work_dir(spark, "stream_curated")
    curate_stream(spark, stream_table(spark, root, "match_snapshots"), target)
    return read_latest(spark, target)


def stream_live_standings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the stored snapshot records and return the league tables kept
    current from each match's latest version."""
    ensure_utc(spark)
    target = target or work_dir(spark, "stream_standings")
    curate_stream(spark, stream_table(spark, root, "match_snapshots"),
                  target, with_standings=True)
    return spark.read.schema(STANDINGS_SCHEMA).parquet(f"{target}/standings").select(
        "league_code", "season", *S.TABLE_COLUMNS)


# --- landing responses ------------------------------------------------------------

# Logged responses carry their landing folder keys. The log is partitioned by
# league alone, so a batch reads back only the leagues it touches, without a
# folder for every league and day.
LOGGED_RESPONSE_SCHEMA = T.StructType(RESPONSE_SCHEMA.fields + [
    T.StructField("_league", T.StringType()), T.StructField("_run_date", T.DateType())])


def land_stream(spark: SparkSession, responses: DataFrame, target: str) -> None:
    """Land streamed API responses under ``target/raw`` per league and run
    date; a folder is rewritten whenever a batch brings a response for it."""
    log_root, raw = f"{target}/_responses", f"{target}/raw"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumns({"_league": F.upper("competition_code"),
                                   "_run_date": F.to_date("requested_at")})
        _log(keyed.repartition("_league", "_run_date"), log_root, batch_id, ["_league"])
        keys = keyed.select(F.col("_league").alias("league_code"),
                            F.col("_run_date").alias("run_date")).distinct()
        leagues = [k[0] for k in _touched(keys, ["league_code"])]
        days = [k[0] for k in _touched(keys, ["run_date"])]
        seen = (_read_log(spark, log_root, LOGGED_RESPONSE_SCHEMA)
                .where(_in("_league", leagues) & _in("_run_date", days)).drop("_league", "_run_date"))
        winners = _landing_winners(seen).join(keys, ["league_code", "run_date"], "left_semi")
        lines = landing_lines(winners).persist()
        if not lines.isEmpty():
            K.land_records(lines, raw)
        lines.unpersist()

    _run(responses, f"{target}/_checkpoint", on_batch)


def stream_land_responses(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the stored API responses into landed files; returns the landed
    response and record count per league and run date."""
    ensure_utc(spark)
    target = target or work_dir(spark, "stream_raw")
    land_stream(spark, stream_table(spark, root, "api_responses"), target)
    landed = K.read_landed(spark, f"{target}/raw").groupBy("league_code", "run_date").agg(
        F.count(F.lit(1)).alias("records"))
    logged = _read_log(spark, f"{target}/_responses", LOGGED_RESPONSE_SCHEMA).drop("_league", "_run_date")
    ids = _landing_winners(logged).select(
        "league_code", "run_date", "response_id")
    return landed.join(ids, ["league_code", "run_date"], "inner").select(
        "league_code", "run_date", "response_id", "records")


# --- weekly goal trend -------------------------------------------------------------

WEEKLY_SCHEMA = "year int, week int, avg_goals double, n_matches bigint, label string"


def weekly_stream(spark: SparkSession, rows: DataFrame, target: str) -> None:
    """Running goals per ISO week; every batch rewrites the (small) trend table."""
    fin = rows.where(E.finished() & F.col("date").isNotNull())
    agg = fin.groupBy(E.iso_year("date").alias("year"), E.iso_week("date").alias("week")).agg(
        F.sum("total_goals").alias("_goals"), F.count("total_goals").alias("n_matches"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("year", "week", E.ratio("_goals", "n_matches").alias("avg_goals"),
                           "n_matches", E.week_label("year", "week").alias("label"))
        out.write.mode("overwrite").parquet(f"{target}/weekly")

    _run(agg, f"{target}/_checkpoint", on_batch, mode="complete")


def stream_weekly_goals(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the stored curated rows into the weekly goal trend."""
    ensure_utc(spark)
    target = target or work_dir(spark, "stream_weekly")
    weekly_stream(spark, stream_table(spark, root, "curated_matches"), target)
    return spark.read.schema(WEEKLY_SCHEMA).parquet(f"{target}/weekly")


# --- rolling form ------------------------------------------------------------------

FORM_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("date", T.TimestampType()),
    T.StructField("home_team", T.StringType()), T.StructField("away_team", T.StringType()),
    T.StructField("result", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ["home_form", "away_form", "home_goals_avg", "away_goals_avg",
       "home_conceded_avg", "away_conceded_avg"]],
    T.StructField("home_advantage", T.IntegerType()), T.StructField("league_code", T.StringType())])


def form_stream(spark: SparkSession, rows: DataFrame, target: str, window: int = 5) -> None:
    """Keep per-league rolling form current: each batch's leagues are
    recomputed from every row seen, so a late row earlier in a team's
    history updates the features of the rows after it."""
    log_root, table = f"{target}/_rows", f"{target}/form"
    fin = rows.where(E.finished()).select(*CURATED_COLUMNS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _log(batch, log_root, batch_id, ["league_code"])
        leagues = [k[0] for k in _touched(batch, ["league_code"])]
        if not leagues:
            return
        seen = _read_log(spark, log_root, CURATED_SCHEMA).where(_in("league_code", leagues))
        form = FT.rolling_form(seen, window, by_league=True)
        _overwrite_partitions(form, table, ["league_code"])

    _run(fin, f"{target}/_checkpoint", on_batch)


def stream_rolling_form(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the stored curated rows into per-league rolling form features."""
    ensure_utc(spark)
    target = target or work_dir(spark, "stream_form")
    form_stream(spark, stream_table(spark, root, "curated_matches"), target)
    return spark.read.schema(FORM_SCHEMA).parquet(f"{target}/form").select(*FT.FORM_COLUMNS)
