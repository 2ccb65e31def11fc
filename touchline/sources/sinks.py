"""Writers for the curated table, the date-partitioned table and raw landings.

All writers refuse empty input before touching the target, and replace only
the partitions they write (dynamic partition overwrite), so a rerun of one
league, season or day leaves the others alone.

Before writing, rows are redistributed with the ``rebalance`` hint on the
partition columns: each output partition goes to few tasks (few files),
while adaptive execution splits a dominant league or day over several
tasks instead of funnelling it into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.schema import CURATED_COLUMNS, CURATED_SCHEMA

DATE_PARTS = ["year", "month", "day"]
DATED_SCHEMA = T.StructType(CURATED_SCHEMA.fields + [
    T.StructField(p, T.StringType()) for p in DATE_PARTS])


class EmptyInputError(ValueError):
    """Raised when a writer is given no rows; nothing is written."""


def refuse_empty(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise EmptyInputError(f"refusing to write an empty {what}")


def _dynamic_overwrite(df: DataFrame, parts: list[str]):
    return (df.hint("rebalance", *parts).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy(*parts))


def write_curated(df: DataFrame, path: str, checked: bool = False) -> None:
    """Write curated rows partitioned by league and season (NULL season is its
    own partition), replacing only the partitions present in ``df``.

    ``checked`` says the caller already refused empty input on a cheaper
    plan, so the emptiness probe is not run on ``df`` itself.
    """
    rows = df.select(*CURATED_COLUMNS)
    if not checked:
        refuse_empty(rows, "curated table")
    _dynamic_overwrite(rows, ["league_code", "season"]).parquet(path)


def replace_partitions(rows: DataFrame, touched: DataFrame, path: str, keys: list[str]) -> None:
    """Make ``rows`` the whole content of the ``touched`` partitions of a table.

    ``touched`` has the distinct ``keys``; a partition without rows becomes
    empty. ``rows`` may be computed from the table itself. Everything is first
    stored beside the table, so a replacement that was stopped half-way can be
    finished with ``finish_replacement``.
    """
    stage = _stage(path)
    rows.write.mode("overwrite").parquet(f"{stage}/rows")
    touched.select(*keys).write.mode("overwrite").parquet(f"{stage}/touched")
    finish_replacement(rows.sparkSession, path, keys)


def finish_replacement(spark: SparkSession, path: str, keys: list[str]) -> None:
    """Apply the stored replacement of a table's partitions, if one is pending."""
    stage = _stage(path)
    if not is_finished(spark, f"{stage}/touched"):
        return
    touched = spark.read.parquet(f"{stage}/touched")
    if touched.isEmpty():
        return
    rows = spark.read.parquet(f"{stage}/rows")
    if not rows.isEmpty():
        _dynamic_overwrite(rows, keys).parquet(path)
    filled = rows.select(*keys).distinct()
    emptied = touched.join(filled, [touched[k].eqNullSafe(filled[k]) for k in keys], "left_anti")
    for key in emptied.collect():
        folder = "/".join(f"{k}={_folder_name(spark, v)}" for k, v in zip(keys, key, strict=True))
        rows.drop(*keys).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")
    for name, stored in (("touched", touched), ("rows", rows)):
        spark.createDataFrame([], stored.schema).write.mode("overwrite").parquet(f"{stage}/{name}")


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ever completed."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def _stage(path: str) -> str:
    return f"{path.rstrip('/')}_replacement"


def _folder_name(spark: SparkSession, value: object) -> str:
    """Name that Spark gives the folder of a partition value."""
    if value is None or value == "":
        return "__HIVE_DEFAULT_PARTITION__"
    return spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(str(value))


def partition_counts(spark: SparkSession, path: str, written: DataFrame, keys: list[str]) -> DataFrame:
    """Row counts of the partitions of a stored table that ``written`` has rows for."""
    own = written.select(*keys).distinct()
    counts = spark.read.schema(written.schema).parquet(path).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(own, [counts[k].eqNullSafe(own[k]) for k in keys], "left_semi")


def with_date_parts(df: DataFrame, ts: str = "date") -> DataFrame:
    """Zero-padded UTC ``year``, ``month``, ``day`` strings of a timestamp."""
    return df.withColumns({
        "year": F.date_format(ts, "yyyy"),
        "month": F.date_format(ts, "MM"),
        "day": F.date_format(ts, "dd"),
    })


def write_date_partitioned(df: DataFrame, path: str) -> None:
    """Write rows with a kick-off date under year=YYYY/month=MM/day=DD.

    Rows without a date are not written; no dated rows is an error.
    """
    dated = with_date_parts(df.where(F.col("date").isNotNull()).select(*CURATED_COLUMNS))
    refuse_empty(dated, "date-partitioned table")
    _dynamic_overwrite(dated, DATE_PARTS).parquet(path)


def read_date_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a date-partitioned table; partition values stay zero-padded strings."""
    return spark.read.schema(DATED_SCHEMA).parquet(path).select(*DATED_SCHEMA.fieldNames())


def land_records(records: DataFrame, path: str) -> None:
    """Land records as JSON-lines files per (league_code, run_date) folder.

    ``records`` has ``league_code``, ``run_date``, ``pos`` and ``line`` (one
    JSON document). Each folder's lines are written by one task in ``pos``
    order, so a file is a faithful copy of the array it came from; a later
    landing of the same day replaces the folder.
    """
    refuse_empty(records, "landing")
    (records.repartition("league_code", "run_date")
     .sortWithinPartitions("league_code", "run_date", "pos")
     .select("league_code", "run_date", "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("league_code", "run_date").text(path))


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Records of the files that ``land_records`` wrote, with their position in the file."""
    files = spark.read.schema("value string, league_code string, run_date date").option("wholetext", True).text(path)
    return files.select("league_code", "run_date", F.col("_metadata.file_path").alias("snapshot_path"),
                        F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("pos", "doc")).withColumn(
        "pos", F.col("pos").cast("bigint"))


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON lines with their league and run date."""
    return (spark.read.schema("value string, league_code string, run_date date").text(path)
            .select("league_code", "run_date", F.col("value").alias("line"),
                    F.col("_metadata.file_path").alias("file_path")))


def write_csv(df: DataFrame, path: str) -> None:
    """Store a result as CSV files with a header line."""
    df.write.mode("overwrite").option("header", True).csv(path)
