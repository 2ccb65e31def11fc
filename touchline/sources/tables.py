"""Reading the stored tables.

Every table is one Parquet dataset under a root folder (any Hadoop URI).
Schemas are declared; a curated location that does not exist yet reads as
an empty, correctly typed table so first runs and dashboards need no
special case.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from touchline.functions.schema import CURATED_COLUMNS, CURATED_SCHEMA, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` under ``root``, stored as one file or as a folder of files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A plain path must be a folder here; a pattern may match either.
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read a curated match table (a file or a partitioned folder).

    ``season`` and ``league_code`` stay typed as declared even when they are
    partition folders. A missing location gives zero rows with the same
    columns rather than an error.
    """
    try:
        df = spark.read.schema(CURATED_SCHEMA).parquet(path)
    except AnalysisException as exc:
        if _is_missing_path(exc):
            return spark.createDataFrame([], CURATED_SCHEMA)
        raise
    return df.select(*CURATED_COLUMNS)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table is stored at ``path`` (plans the read only)."""
    try:
        spark.read.schema(CURATED_SCHEMA).parquet(path)
    except AnalysisException as exc:
        if _is_missing_path(exc):
            return False
        raise
    return True


def _is_missing_path(exc: AnalysisException) -> bool:
    cond = getattr(exc, "getCondition", None)
    name = cond() if callable(cond) else None
    return name == "PATH_NOT_FOUND" or "Path does not exist" in str(exc)


def curated(spark: SparkSession, root: str) -> DataFrame:
    """The stored curated match table of a table root."""
    return read_curated(spark, table_path(root, "curated_matches"))
