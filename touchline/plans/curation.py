"""Curation jobs: from landed raw data to the curated and serving tables.

Each job reads the stored tables under ``root``, writes its output under a
target folder (by default a fresh folder under the session's checkpoint
root) and returns a small summary read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import expressions as E
from touchline.functions.schema import CURATED_COLUMNS
from touchline.operators import analytics as A
from touchline.operators import dedupe as D
from touchline.operators import validate as V
from touchline.operators.normalize import judge_docs, normalize_docs
from touchline.session import ensure_utc, work_dir
from touchline.sources import responses as R
from touchline.sources import sinks as K
from touchline.sources import snapshots as SN
from touchline.sources.tables import curated, read_curated, read_table, table_exists


def _versions(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return normalize_docs(SN.readable_records(read_table(spark, root, "match_snapshots")),
                          keep=["run_date", "landed_at", "pos", "doc"])


def _latest_versions(spark: SparkSession, root: str, what: str | None = None) -> DataFrame:
    """Latest version of every match. With ``what``, empty input is refused
    first; the probe runs on the normalised records (no shuffle), which are
    empty exactly when the deduplicated result is."""
    versions = _versions(spark, root)
    if what is not None:
        K.refuse_empty(versions, what)
    return D.dedupe_snapshots(versions)


#: What the quarantine keeps of a record.
RECORD_COLUMNS = ["league_code", "run_date", "snapshot_path", "landed_at", "pos", "doc"]


def curate_records(records: DataFrame, target: str, order: list | None = None) -> None:
    """Write the latest version of every match in ``records`` to the curated table.

    ``records`` has ``RECORD_COLUMNS`` and what ``order`` sorts by, newest first.
    Only the partitions present are replaced. Documents that are not JSON
    objects go to a quarantine folder beside the table. They have no match id,
    so they pass the reduction like other records without one, and every
    document is parsed once for both tables.
    """
    spark = records.sparkSession
    judged = judge_docs(records, keep=records.columns)
    settled = D.latest_records(judged, order).withColumn("doc", F.when(F.col("reason").isNotNull(), F.col("doc")))
    staged = work_dir(spark, "settled")
    settled.write.parquet(staged)
    settled = spark.read.parquet(staged)
    latest = settled.where("reason IS NULL")
    K.refuse_empty(latest, "curated table")
    K.write_curated(latest, target, checked=True)
    settled.where("reason IS NOT NULL").select(*RECORD_COLUMNS, "reason").write.mode("overwrite").parquet(quarantine_path(target))


def quarantine_path(target: str) -> str:
    return target.rstrip("/") + "_quarantine"


def curate_snapshots(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the deduplicated curated table from every landed snapshot record.

    Reads the ``.json`` array records, keeps the latest version of each
    match, writes it partitioned by league and season (replacing only those
    partitions) and stores documents that are not JSON objects in a
    quarantine folder beside it. Returns per-league row counts of the
    written table.
    """
    ensure_utc(spark)
    target = target or work_dir(spark, "curated")
    curate_records(SN.readable_records(read_table(spark, root, "match_snapshots")), target)
    return A.load_audit(read_curated(spark, target))


def quarantine_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Documents that curating all snapshot records quarantines, by league, run date and reason.

    Runs the curation and counts what it stored; a record delivered repeatedly counts once.
    """
    target = target or work_dir(spark, "curated")
    curate_snapshots(spark, root, target)
    reason = F.when(F.col("reason") == "malformed_json", "malformed").otherwise("not_object")
    return spark.read.parquet(quarantine_path(target)).select(
        "league_code", "run_date", reason.alias("reason"), "snapshot_path", "landed_at", "pos").distinct().groupBy(
        "league_code", "run_date", "reason").agg(F.count(F.lit(1)).alias("documents"))


def serving_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write every league's latest match versions as one dataset partitioned by
    league: the root is the combined table, each partition a league extract.

    The previous export is replaced; no records at all is an error.
    """
    target = target or work_dir(spark, "serving")
    latest = _latest_versions(spark, root, "serving export").select(*CURATED_COLUMNS)
    latest.hint("rebalance", "league_code").write.mode("overwrite") \
        .partitionBy("league_code").parquet(target)
    back = read_curated(spark, target)
    return back.groupBy("league_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(E.finished()).alias("finished"),
        F.count_distinct("season").alias("seasons"))


def curated_sink(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the stored curated rows as a league/season partitioned table and
    return the row count of each written partition."""
    ensure_utc(spark)
    target = target or work_dir(spark, "curated_sink")
    rows = curated(spark, root)
    K.write_curated(rows, target)
    return K.partition_counts(spark, target, rows, ["league_code", "season"])


def date_partitioned_write(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the stored curated rows under year/month/day of their kick-off and
    return the row count of each written partition."""
    ensure_utc(spark)
    target = target or work_dir(spark, "by_date")
    rows = curated(spark, root)
    K.write_date_partitioned(rows, target)
    return K.partition_counts(spark, target, K.with_date_parts(rows), K.DATE_PARTS)


def _landing_winners(responses: DataFrame) -> DataFrame:
    """Per (league_code, run_date) the counting, non-empty response that a
    same-day rerun leaves in place: latest request, then larger id."""
    r = (R.with_matches(responses)
         .where(F.col("counts") & (F.size("matches") > 0))
         .withColumn("run_date", F.to_date("requested_at")))
    w = Window.partitionBy("league_code", "run_date").orderBy(
        F.col("requested_at").desc(), F.col("response_id").desc())
    return r.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def land_responses(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land the match elements of stored API responses as raw JSON-lines files
    per league and run date; a later response of the same day replaces the
    earlier file. Failed or empty responses are skipped without stopping the
    others. Returns the landed response and record count per folder."""
    ensure_utc(spark)
    return land(read_table(spark, root, "api_responses"), target or work_dir(spark, "raw")).drop("requested_at")


def land(responses: DataFrame, target: str) -> DataFrame:
    """Land responses under ``target``; returns the landed response, its request time and record count per folder."""
    spark = responses.sparkSession
    # Stored first, so that each body is parsed once for the files and the counts.
    staged = work_dir(spark, "landing")
    landing_lines(_landing_winners(responses), ["requested_at"]).write.parquet(staged)
    lines = spark.read.parquet(staged)
    if not lines.isEmpty():
        K.land_records(lines, target)
    return lines.groupBy("league_code", "run_date", "response_id").agg(
        F.count(F.lit(1)).alias("records"), F.first("requested_at").alias("requested_at"))


def landing_lines(winners: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One JSON line per match element of the responses to land, with the columns in ``keep``."""
    kept = ["league_code", "run_date", "response_id", *(keep or [])]
    return winners.select(*kept, F.posexplode("matches").alias("pos", "elem")).select(
        *kept, "pos", F.to_json("elem").alias("line"))


def busiest_request_day(responses: DataFrame):
    """The ``date_from`` of the most counting, non-empty responses (earliest on ties)."""
    r = R.with_matches(responses).where(F.col("counts") & (F.size("matches") > 0))
    top = (r.groupBy("date_from").count()
           .orderBy(F.col("count").desc(), F.col("date_from").asc_nulls_last()).first())
    return top["date_from"] if top is not None else None


def daily_matches(responses: DataFrame, day) -> DataFrame:
    """Valid matches kicked off on ``day`` from responses covering that day.

    Per (league_code, match_id) the element of the latest request wins (then
    the larger response id, then the later array position); invalid rows are
    dropped. Adds zero-padded ``year``, ``month``, ``day`` of ``day``.
    """
    d = F.lit(day).cast("date")
    covering = responses.where((F.col("date_from") <= d) & (F.col("date_to") >= d))
    counted = R.with_matches(covering).where(F.col("counts") & (F.size("matches") > 0))
    elems = R.unwrap_responses(counted.drop("league_code", "counts", "matches"),
                               keep=["requested_at"])
    on_day = elems.where(F.to_date("date") == d)
    w = Window.partitionBy("league_code", "match_id").orderBy(
        F.col("requested_at").desc(), F.col("response_id").desc(), F.col("pos").desc())
    latest = on_day.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    valid = V.drop_invalid(latest.select(*CURATED_COLUMNS))
    return valid.withColumns({
        "year": F.date_format(d, "yyyy"), "month": F.date_format(d, "MM"),
        "day": F.date_format(d, "dd")})


def daily_increment(spark: SparkSession, root: str, target: str | None = None,
                    day=None) -> DataFrame:
    """Previous-day run: one day's valid matches from stored responses, written
    to that day's year/month/day partition (replacing it only). Nothing
    left to write is an error. Returns the written rows read back."""
    ensure_utc(spark)
    target = target or work_dir(spark, "daily")
    responses = read_table(spark, root, "api_responses")
    if day is None:
        day = busiest_request_day(responses)
    rows = daily_matches(responses, day)
    if rows.isEmpty():
        raise K.EmptyInputError(f"no valid matches for {day}")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*K.DATE_PARTS).parquet(target)
    d = str(day)
    return K.read_date_partitioned(spark, target).where(
        (F.col("year") == d[0:4]) & (F.col("month") == d[5:7]) & (F.col("day") == d[8:10]))


def merge_into_curated(spark: SparkSession, target: str, source: DataFrame) -> DataFrame:
    """Upsert the latest match versions of ``source`` into the curated table
    at ``target`` (partitioned by league and season).

    For every (league_code, match_id) in the source, the source record
    replaces all target rows with that key; other target rows stay as they
    are, and rows without an id from both sides are all kept. Only the
    affected partitions are replaced. One that loses its last row, as when a
    match moves to another season, becomes empty. The merge is idempotent, and
    a stopped run can simply be started again.
    """
    K.finish_replacement(spark, target, ["league_code", "season"])
    src = source.select(*CURATED_COLUMNS)
    tgt = read_curated(spark, target)
    keys = src.where(F.col("match_id").isNotNull()).select("league_code", "match_id").distinct()
    touched = touched_partitions(tgt, src)
    in_touched = tgt.join(touched, [tgt["league_code"].eqNullSafe(touched["league_code"]),
                                    tgt["season"].eqNullSafe(touched["season"])], "left_semi")
    kept = (in_touched.where(F.col("match_id").isNotNull())
            .join(keys, ["league_code", "match_id"], "left_anti"))
    merged = (kept.select(*CURATED_COLUMNS)
              .unionByName(src.where(F.col("match_id").isNotNull()))
              .unionByName(_merge_unkeyed(in_touched, src)))
    K.replace_partitions(merged.select(*CURATED_COLUMNS), touched, target, ["league_code", "season"])
    return read_curated(spark, target)


def touched_partitions(target: DataFrame, source: DataFrame) -> DataFrame:
    """League and season of all rows that merging ``source`` into ``target`` adds or replaces."""
    keys = source.where(F.col("match_id").isNotNull()).select("league_code", "match_id").distinct()
    hit = target.join(keys, ["league_code", "match_id"], "left_semi")
    return source.select("league_code", "season").unionByName(hit.select("league_code", "season")).distinct()


def _merge_unkeyed(target: DataFrame, source: DataFrame) -> DataFrame:
    """Rows without an id from both sides. A row found on both sides keeps the
    larger of its two copy counts, so merging the same source again adds no
    further copies; rows found on one side only are all kept."""
    t = target.where(F.col("match_id").isNull()).select(*CURATED_COLUMNS, F.lit(1).alias("_t"), F.lit(0).alias("_s"))
    s = source.where(F.col("match_id").isNull()).select(*CURATED_COLUMNS, F.lit(0).alias("_t"), F.lit(1).alias("_s"))
    counted = t.unionByName(s).groupBy(*CURATED_COLUMNS).agg(
        F.greatest(F.sum("_t"), F.sum("_s")).cast("int").alias("_n"))
    return counted.select(*CURATED_COLUMNS, F.explode(F.array_repeat(F.lit(0), "_n")).alias("_x")) \
        .select(*CURATED_COLUMNS)


def merge_snapshots_into_curated(spark: SparkSession, root: str,
                                 target: str | None = None) -> DataFrame:
    """Merge the latest snapshot versions into a curated table at ``target``.

    A target that does not exist yet (or no target: a fresh folder) starts
    as a partitioned copy of the stored curated rows, then is merged in place.
    """
    ensure_utc(spark)
    target = target or work_dir(spark, "merged")
    start_curated(spark, root, target)
    return merge_into_curated(spark, target, _latest_versions(spark, root))


def start_curated(spark: SparkSession, root: str, target: str) -> bool:
    """Make sure there is a whole curated table at ``target``; returns whether it had to be started."""
    keys = ["league_code", "season"]
    K.finish_replacement(spark, target, keys)
    if table_exists(spark, target):
        return False
    rows = curated(spark, root).select(*CURATED_COLUMNS)
    K.replace_partitions(rows, rows.select(*keys).distinct(), target, keys)
    return True


# The SQL text the ad-hoc query job is checked with.
FINISHED_GOALS_BY_LEAGUE_SEASON_SQL = (
    "SELECT league_code, season, count(*) AS n, sum(total_goals) AS goals "
    "FROM matches WHERE status = 'FINISHED' GROUP BY league_code, season")


def sql_over_matches(spark: SparkSession, root: str,
                     sql: str = FINISHED_GOALS_BY_LEAGUE_SEASON_SQL,
                     csv_path: str | None = None) -> DataFrame:
    """Expose the curated table as ``matches`` and run Spark SQL over it.

    Result columns keep their SQL types. With ``csv_path`` the result is also
    stored as CSV with a header.
    """
    ensure_utc(spark)
    curated(spark, root).createOrReplaceTempView("matches")
    result = spark.sql(sql)
    if csv_path:
        K.write_csv(result, csv_path)
    return result
