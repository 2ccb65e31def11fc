"""Validation of the league models over time: train on earlier seasons, test on the next."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.schema import FEATURE_COLUMNS
from touchline.operators import features as FT
from touchline.operators import model as M
from touchline.operators.logistic import fit_together, with_probabilities
from touchline.session import ensure_utc, work_dir
from touchline.sources.tables import curated

PREDICTIONS = "league_code string, season bigint, model string, right boolean"


def season_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training rows of every league with their season, stored by league."""
    ensure_utc(spark)
    rows = M.training_rows(FT.form_features(curated(spark, root), by_league=True).where("season IS NOT NULL"), by=["league_code"])
    path = work_dir(spark, "season_rows")
    rows.select("league_code", "season", "position", "label", *FEATURE_COLUMNS).hint("rebalance", "league_code").write.partitionBy(
        "league_code").parquet(path)
    return spark.read.schema(rows.select("season", "position", "label", *FEATURE_COLUMNS, "league_code").schema).parquet(path)


def walk_forward_validation(spark: SparkSession, root: str, workers: int = 8) -> DataFrame:
    """Accuracy of both kinds of league model in every season they had not seen, beside the home-win baseline.

    For each league and season, the models are fitted on the league's earlier seasons, if these have enough
    rows. The logistic regressions of all leagues and seasons are fitted together; each
    random forest is a distributed fit of its own, ``workers`` at a time.
    """
    rows = season_rows(spark, root)
    counts = rows.groupBy("league_code", "season").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg((F.col("label") == 0).cast("double")).alias("baseline"))
    sizes: dict[tuple[str, int], int] = {}
    seen: dict[str, int] = {}
    for r in counts.orderBy("league_code", "season").collect():
        if seen.get(r.league_code, 0) >= M.MIN_TRAINING_ROWS:
            sizes[r.league_code, r.season] = seen[r.league_code]
        seen[r.league_code] = seen.get(r.league_code, 0) + r.n_test
    folder = work_dir(spark, "season_predictions")
    # A folder for each writer, since writers that finish at the same time would clear each other's files.
    spark.createDataFrame([], PREDICTIONS).write.parquet(f"{folder}/of=none")
    if sizes:
        weights = fit_together(rows.select(F.col("league_code").alias("key"), F.col("season").alias("at"), "label", *FEATURE_COLUMNS),
                               list(sizes))
        _right(with_probabilities(rows, weights, "league_code", "season"), M.LOGISTIC).write.parquet(f"{folder}/of=regressions")

    leagues = sorted({league for league, _ in sizes})

    def grow(number: int) -> None:
        league = leagues[number]
        own = rows.where(F.col("league_code") == league).coalesce(1).persist()
        for (of, season), n_train in sizes.items():
            if of == league:
                forest = M.fit(own.where(F.col("season") < season), M.FOREST, n_train)
                tested = M.predict(forest, own.where(F.col("season") == season), ["league_code", "season", "label"])
                _right(tested, M.FOREST).write.parquet(f"{folder}/of={number}-{season}")
        own.unpersist()

    with ThreadPoolExecutor(max_workers=workers) as pool:
        list(pool.map(grow, range(len(leagues))))
    accuracy = spark.read.schema(PREDICTIONS).parquet(folder).groupBy("league_code", "season", "model").agg(
        F.avg(F.col("right").cast("double")).alias("accuracy"))
    trained = spark.createDataFrame([(*k, n) for k, n in sizes.items()], "league_code string, season bigint, n_train bigint")
    return accuracy.join(trained, ["league_code", "season"]).join(counts, ["league_code", "season"]).select(
        "league_code", "season", "model", "n_train", "n_test", "accuracy", "baseline", (F.col("accuracy") - F.col("baseline")).alias("gain"))


def _right(scored: DataFrame, model: str) -> DataFrame:
    """Whether each scored row's likeliest outcome came about."""
    return scored.select("league_code", "season", F.lit(model).alias("model"),
                         (M.predicted_outcome() == M.outcome_of_label()).alias("right"))
