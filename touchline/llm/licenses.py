"""License phrases and notices in documents, with DataFrame operations only.

Every two consecutive words of a document are joined by hash to the places where
a template has the same two words. Matches of one template on one diagonal
(document position minus template position) belong to one occurrence, and
neighbouring diagonals are merged, which allows for added and missing words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that count wherever their words stand consecutively, and their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Texts of usual notices, found also with small changes, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this work is licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "all rights reserved": "all-rights-reserved",
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd-text",
}

#: Characters between words: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Words by which neighbouring diagonals of one occurrence may differ.
NEIGHBOURS = 3


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words`` and ``licenses``, the occurrences found.

    An occurrence has a ``label``, ``exact`` (whether it is one of ``phrases``),
    its ``first`` and ``last`` word counted from 0, and a ``score``. A phrase
    scores 1. A notice scores the word pairs matched out of those of the longer
    of template and span, and counts from ``similarity`` on. Templates are
    lower-case words of at least two, separated by spaces; they are few and
    travel with the plan. NULL texts have no words. Repeated rows are scanned
    each for itself, and rows without an id are kept.
    """
    # The empty word in front matches an entry of its own, which carries every
    # document and its number of words through the join.
    words = F.concat(F.array(F.lit("")), F.array_remove(F.split(
        F.lower(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))), BETWEEN_WORDS), ""))
    pairs = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("id"),
                         words.alias("words"))
             .select("row", "id", F.size("words").alias("size"), F.posexplode(F.arrays_zip(
                 F.col("words").alias("w"), F.slice("words", 2, F.size("words")).alias("x"))).alias("at", "pair"))
             .select("row", "id", "size", "at", "pair.w", "pair.x"))
    key = F.when(F.col("at") == 0, F.lit(0).cast("bigint")).otherwise(F.xxhash64("w", "x"))
    templates = _template_pairs(docs.sparkSession, phrases, notices)
    found = (pairs.withColumn("key", key).join(F.broadcast(templates), "key")
             .where("at = 0 OR (w = t_w AND x = t_x)")
             .select("row", "id", "size", "template", "label", "exact", "length", "at",
                     (F.col("at") - F.col("place")).alias("diagonal"))
             .repartition("row"))
    spans = _merged_diagonals(found).withColumn("score", F.when(
        F.col("exact"), (F.col("matched") == F.col("length")).cast("double")).otherwise(
        F.least(F.lit(1.0), F.col("matched") / F.greatest("length", F.col("last") - F.col("first")))))
    counts = F.col("template").isNotNull() & (F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(similarity))
    occurrence = F.when(counts, F.struct("first", "last", "label", "exact", "score"))
    return spans.groupBy("row").agg(
        F.min("id").alias(id_col), (F.max("size") - 1).cast("bigint").alias("n_words"),
        F.array_sort(F.collect_list(occurrence)).alias("licenses")).drop("row")


def _merged_diagonals(found: DataFrame) -> DataFrame:
    """Matches by diagonal, with neighbouring diagonals of a notice merged to one span."""
    keys = ["row", "id", "size", "template", "label", "exact", "length"]
    diagonals = found.groupBy(*keys, "diagonal").agg(
        F.count(F.lit(1)).alias("matched"), F.min("at").alias("first"), F.max("at").alias("last"))
    order = Window.partitionBy("row", "template").orderBy("first", "diagonal")
    apart = (F.col("exact") | (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > NEIGHBOURS)
             | (F.col("first") - F.lag("last").over(order) - 1 > NEIGHBOURS))
    return (diagonals.withColumn("apart", apart.cast("int"))
            .withColumn("span", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, F.coalesce("span", F.lit(0)).alias("span"))
            .agg(F.sum("matched").alias("matched"), (F.min("first") - 1).alias("first"), F.max("last").alias("last")))


def _template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Word pairs of all templates by hash, and an entry with key 0 for every document."""
    entries = [*((t, x, True) for t, x in phrases.items()), *((t, x, False) for t, x in notices.items())]
    rows = [F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"),
                     F.split(F.lit(text), " ").alias("words")) for i, (text, label, exact) in enumerate(entries)]
    start = spark.range(1)
    pairs = (start.select(F.inline(F.array(*rows)))
             .select("template", "label", "exact", (F.size("words") - 1).alias("length"), "words",
                     F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("place"))
             .select("template", "label", "exact", "length", "place", F.get("words", F.col("place") - 1).alias("t_w"),
                     F.get("words", F.col("place")).alias("t_x")))
    every = start.select(*[F.lit(None).cast(t).alias(c) for c, t in pairs.dtypes])
    return pairs.withColumn("key", F.xxhash64("t_w", "t_x")).union(
        every.withColumn("key", F.lit(0).cast("bigint")))
