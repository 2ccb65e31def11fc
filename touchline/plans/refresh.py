"""Keeping the dashboard's totals current from stored partial results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import totals as T
from touchline.operators.dedupe import dedupe_snapshots
from touchline.plans.curation import merge_into_curated, start_curated, touched_partitions
from touchline.plans.reports import snapshot_versions
from touchline.session import ensure_utc, work_dir
from touchline.sources import sinks as K
from touchline.sources.tables import read_curated, table_exists


def refresh_totals(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge the stored snapshots into the curated table under ``folder`` and return the dashboard's totals.

    ``folder`` holds the table (``curated``) and a partial result for each league and season
    (``partials``). Only the leagues and seasons that the merge changes are read again; a list
    of them is stored first, so that a run that was stopped is caught up by the next one.
    """
    ensure_utc(spark)
    folder = folder or work_dir(spark, "totals")
    table, partials, pending = (f"{folder}/{name}" for name in ("curated", "partials", "pending"))
    K.finish_replacement(spark, partials, ["league_code"])
    if start_curated(spark, root, table) or not K.is_finished(spark, pending):
        renew(spark, table, partials, read_curated(spark, table).select(*T.GROUP).distinct())
    staged = f"{work_dir(spark, 'latest')}"
    dedupe_snapshots(snapshot_versions(spark, root)).write.parquet(staged)
    latest = spark.read.parquet(staged)
    touched = touched_partitions(read_curated(spark, table), latest)
    if K.is_finished(spark, pending):
        touched = touched.union(spark.read.parquet(pending)).distinct()
    touched = touched.checkpoint()
    touched.write.mode("overwrite").parquet(pending)
    merge_into_curated(spark, table, latest)
    renew(spark, table, partials, touched)
    touched.limit(0).write.mode("overwrite").parquet(pending)
    return T.totals(spark.read.parquet(partials))


def renew(spark: SparkSession, table: str, partials: str, touched: DataFrame) -> None:
    """Work out the partial results of the ``touched`` leagues and seasons again."""
    groups = touched.collect()
    leagues, seasons = sorted({g.league_code for g in groups}), sorted({g.season for g in groups if g.season is not None})
    # These sets keep Spark from listing and reading other partitions.
    rows = read_curated(spark, table).where(F.col("league_code").isin(leagues) & (F.col("season").isin(seasons) | F.col("season").isNull()))
    new = T.partial_results(rows.join(touched, _same(rows, touched), "left_semi"))
    if table_exists(spark, partials):
        old = spark.read.schema(new.schema).parquet(partials).where(F.col("league_code").isin(leagues))
        new = new.unionByName(old.join(touched, _same(old, touched), "left_anti"))
    K.replace_partitions(new, touched.select("league_code").distinct(), partials, ["league_code"])


def _same(a: DataFrame, b: DataFrame) -> F.Column:
    return a["league_code"].eqNullSafe(b["league_code"]) & a["season"].eqNullSafe(b["season"])
