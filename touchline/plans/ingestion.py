"""The full ingestion run: land new responses as raw files, then curate from every raw file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.dedupe import version_order
from touchline.plans.curation import RECORD_COLUMNS, curate_records, land
from touchline.session import ensure_utc, work_dir
from touchline.sources import sinks as K
from touchline.sources import snapshots as SN
from touchline.sources.tables import read_curated, read_table, table_exists

LANDING_SCHEMA = "league_code string, run_date date, response_id bigint, records bigint, requested_at timestamp"


def ingest_and_curate(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Land the stored API responses, rebuild the curated table and return it.

    ``folder`` gets ``raw`` (one file per league and run date), ``landings`` (which
    response each file came from, and when), ``curated`` (by league and season), its quarantine, and
    ``curated_report`` with the matches of each league and season. Curation reads the files of
    this and all earlier runs, together with the stored snapshot records. A failed or empty
    response lands nothing and stops no other. Of equally new versions of a match, the
    landed one counts. Running again on the same input gives the same files and table.
    """
    ensure_utc(spark)
    folder = folder or work_dir(spark, "ingestion")
    raw, target = f"{folder}/raw", f"{folder}/curated"
    remember_landings(land(read_table(spark, root, "api_responses"), raw), f"{folder}/landings")
    stored = SN.readable_records(read_table(spark, root, "match_snapshots")).withColumn("landed", F.lit(0))
    records = stored.unionByName(landed_records(spark, raw, f"{folder}/landings"))
    run_date, landed_at, *rest = version_order()
    curate_records(records, target, [run_date, landed_at, F.col("landed").desc(), *rest])
    table = read_curated(spark, target)
    table.groupBy("league_code", "season").agg(F.count(F.lit(1)).alias("matches")).write.mode("overwrite").parquet(f"{target}_report")
    return table


def remember_landings(landings: DataFrame, path: str) -> None:
    """Add landings to the table of all landings; a folder's latest one replaces the one before."""
    spark = landings.sparkSession
    K.finish_replacement(spark, path, ["league_code"])
    landings = landings.select("league_code", "run_date", "response_id", "records", "requested_at")
    before = _landings(spark, path).join(landings, ["league_code", "run_date"], "left_anti")
    touched = landings.select("league_code").distinct()
    K.replace_partitions(before.join(touched, "league_code", "left_semi").unionByName(landings), touched, path, ["league_code"])


def landed_records(spark: SparkSession, raw: str, landings: str) -> DataFrame:
    """All landed files as records; they count as landed when their response was requested."""
    known = _landings(spark, landings)
    if known.isEmpty():
        return spark.createDataFrame([], "league_code string, run_date date, snapshot_path string, landed_at timestamp, "
                                         "pos bigint, doc string, landed int")
    return K.read_landed_files(spark, raw).join(
        known.select("league_code", "run_date", F.col("requested_at").alias("landed_at")), ["league_code", "run_date"]).select(
        *RECORD_COLUMNS, F.lit(1).alias("landed"))


def _landings(spark: SparkSession, path: str) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], LANDING_SCHEMA)
    return spark.read.schema(LANDING_SCHEMA).parquet(path)
