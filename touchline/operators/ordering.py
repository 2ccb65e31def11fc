"""Exact row numbers over a total order, without ranking all rows in one task.

Rows are range-partitioned and sorted on the order (groups first), numbered
inside each partition, and offset by the row counts of the partitions
before them (a table of one row per partition). The numbered rows are
checkpointed first, because a recomputed range partitioning could draw
different boundaries and move the numbers. Range partitions split a
dominant day, team or group like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import checkpoint_root


def number_rows(df: DataFrame, order: list[Column], name: str,
                by: list[str] | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within its
    ``by`` group. ``order`` must be a total order of the rows."""
    by = list(by or [])
    spark = df.sparkSession
    checkpoint_root(spark)
    full = [F.col(c).asc_nulls_first() for c in by] + list(order)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(parts, *full).sortWithinPartitions(*full)
                .withColumns({"_part": F.spark_partition_id(),
                              "_idx": F.monotonically_increasing_id()})
                .checkpoint(eager=True))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"),
                                          F.min("_idx").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    ranked = numbered.join(F.broadcast(offsets), "_part").withColumn(
        "_pos", F.col("_off") + F.col("_idx") - F.col("_first") + 1)
    if by:
        starts = ranked.groupBy(*by).agg(F.min("_pos").alias("_start"))
        ranked = ranked.join(starts, [ranked[c].eqNullSafe(starts[c]) for c in by], "inner") \
            .select(ranked["*"], "_start").withColumn("_pos", F.col("_pos") - F.col("_start") + 1)
    return ranked.withColumn(name, F.col("_pos")).drop(
        "_part", "_idx", "_first", "_off", "_pos", "_start", "_cnt")
