"""Model jobs: training sets, chronological evaluation, per-league and pooled
home/draw/away models, persistence and fixture scoring.

Training rows are written once (partitioned by league for the per-league
models) under the session's checkpoint root. That cuts the lineage of the
feature windows, survives lost executors, and lets each league's fit read
only its own partition. Leagues are fitted concurrently from a small thread
pool; each fit is an ordinary distributed MLlib job.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.schema import FEATURE_COLUMNS
from touchline.operators import analytics as A
from touchline.operators import features as FT
from touchline.operators import model as M
from touchline.operators import projection as PR
from touchline.operators.dedupe import dedupe_snapshots
from touchline.operators.logistic import WEIGHTS_SCHEMA, with_probabilities
from touchline.plans.curation import merge_snapshots_into_curated
from touchline.plans.reports import snapshot_versions
from touchline.session import ensure_utc, work_dir
from touchline.sources.sinks import is_finished
from touchline.sources.tables import curated, read_table

TRAIN_COLUMNS = ["position", "match_id", "date", "result", "label", *FEATURE_COLUMNS]
FRACTION = 0.8


def n_train_of(n: int, fraction: float = FRACTION) -> int:
    return int(math.floor(Decimal(n) * Decimal(str(fraction))))


# --- pooled (all leagues) ----------------------------------------------------

def pooled_training_rows(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """Training rows over all leagues (histories cross leagues), written to the
    checkpoint root and read back, with their count. Fewer than 10 is an error."""
    ensure_utc(spark)
    rows = M.training_rows(FT.form_features(curated(spark, root)))
    path = work_dir(spark, "training")
    rows.select(*TRAIN_COLUMNS).write.parquet(path)
    stored = spark.read.parquet(path)
    n = stored.count()
    if n < M.MIN_TRAINING_ROWS:
        raise M.TooFewRowsError(f"{n} training rows; at least {M.MIN_TRAINING_ROWS} are needed")
    return stored, n


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Model input rows: position, match_id, date, features array and label."""
    rows, _ = pooled_training_rows(spark, root)
    return M.as_training_set(rows)


def chronological_split(spark: SparkSession, root: str, fraction: float = FRACTION) -> DataFrame:
    """Training rows marked 'train' (earliest share) or 'test'."""
    rows, n = pooled_training_rows(spark, root)
    return M.split(rows, n, fraction).select("position", "match_id", "label", "split")


def _fit_pooled(spark: SparkSession, root: str, kind: str):
    rows, n = pooled_training_rows(spark, root)
    parts = M.split(rows, n, FRACTION)
    n_train = n_train_of(n)
    model = M.fit(parts.where(F.col("split") == "train"), kind, n_train)
    test = parts.where(F.col("split") == "test")
    return model, test, n_train, n - n_train


def fit_logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression fitted on the train rows; probabilities per test row."""
    model, test, _, _ = _fit_pooled(spark, root, M.LOGISTIC)
    return M.predict(model, test, ["position", "match_id"])


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest fitted on the train rows; probabilities per test row."""
    model, test, _, _ = _fit_pooled(spark, root, M.FOREST)
    return M.predict(model, test, ["position", "match_id"])


@dataclass
class Selection:
    model_name: str | None
    model: PipelineModel | None
    accuracy: float | None
    test_baseline: float | None
    n_train: int
    n_test: int
    predictions: DataFrame | None = None


def select_model(train: DataFrame, test: DataFrame, n_train: int, n_test: int,
                 keep: list[str]) -> Selection:
    """Fit both models, keep the more accurate on the test rows (logistic
    regression on ties). The winner is not refitted."""
    best = None
    for kind in (M.LOGISTIC, M.FOREST):
        model = M.fit(train, kind, n_train)
        preds = M.predict(model, test.withColumn("label", F.col("label")), keep + ["label"])
        acc = M.accuracy(preds).first()["accuracy"]
        if best is None or (acc is not None and (best[1] is None or acc > best[1])):
            best = (kind, acc, model, preds)
    tb = test.agg(F.avg((F.col("label") == 0).cast("double")).alias("b")).first()["b"]
    return Selection(best[0], best[2], best[1], tb, n_train, n_test, best[3])


SELECTION_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("baseline", T.DoubleType()), T.StructField("gain", T.DoubleType()),
    T.StructField("test_baseline", T.DoubleType()), T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType())])


def _pooled_selection(spark: SparkSession, root: str, models_root: str | None):
    rows, n = pooled_training_rows(spark, root)
    parts = M.split(rows, n, FRACTION).cache()
    n_train = n_train_of(n)
    sel = select_model(parts.where(F.col("split") == "train"), parts.where(F.col("split") == "test"),
                       n_train, n - n_train, ["position", "match_id"])
    models_root = models_root or work_dir(spark, "models")
    sel.model.write().overwrite().save(f"{models_root}/all/{sel.model_name}_match_predictor")
    return sel


def model_selection(spark: SparkSession, root: str, models_root: str | None = None) -> DataFrame:
    """Chosen model, its test accuracy, the home-win baseline and the gain.

    The chosen model is saved under ``models_root``.
    """
    sel = _pooled_selection(spark, root, models_root)
    base = A.baseline(curated(spark, root)).first()["baseline"]
    gain = None if sel.accuracy is None else sel.accuracy - base
    return spark.createDataFrame(
        [(sel.model_name, sel.accuracy, base, gain, sel.test_baseline, sel.n_train, sel.n_test)],
        SELECTION_SCHEMA)


def train_pooled_model(spark: SparkSession, root: str, models_root: str | None = None) -> DataFrame:
    """One model over all leagues pooled (the 'All' view)."""
    return model_selection(spark, root, models_root)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """3x3 confusion matrix of the chosen pooled model on the test rows."""
    sel = _pooled_selection(spark, root, None)
    return M.confusion(sel.predictions)


# --- per league ----------------------------------------------------------------

LEAGUE_SCHEMA = T.StructType([
    T.StructField("league_code", T.StringType()), T.StructField("n_finished", T.LongType()),
    T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
    T.StructField("model", T.StringType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("baseline", T.DoubleType()), T.StructField("gain", T.DoubleType()),
    T.StructField("test_baseline", T.DoubleType())])


#: The table ``index`` beside the saved models: which model each league has.
INDEX_SCHEMA = "league_code string, model_name string"


@dataclass
class LeagueModels:
    metrics: DataFrame
    models: dict[str, tuple[str, str]]   # league -> (model name, saved path)
    rows_path: str                       # training rows, partitioned by league
    fitted: dict[str, PipelineModel]     # league -> the fitted model in memory


def league_training_rows(spark: SparkSession, root: str, features: DataFrame | None = None) -> str:
    """Write per-league training rows (features inside each league, positions
    per league) partitioned by league; returns the folder. ``features`` are the
    form features of the curated table, if they are known already."""
    ensure_utc(spark)
    if features is None:
        features = FT.form_features(curated(spark, root), by_league=True)
    rows = M.training_rows(features, by=["league_code"])
    path = work_dir(spark, "league_training")
    rows.select("league_code", *TRAIN_COLUMNS).hint("rebalance", "league_code") \
        .write.partitionBy("league_code").parquet(path)
    return path


def _league_rows(spark: SparkSession, path: str, league: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("league_code") == league)


def train_models_by_league(spark: SparkSession, root: str, models_root: str | None = None,
                           workers: int = 8, features: DataFrame | None = None) -> LeagueModels:
    """Fit, select and save one model per league with enough training rows."""
    models_root = models_root or work_dir(spark, "league_models")
    path = league_training_rows(spark, root, features)
    stored = spark.read.parquet(path)
    counts = {r["league_code"]: r["n"] for r in
              stored.groupBy("league_code").agg(F.count(F.lit(1)).alias("n")).collect()}
    base = {r["league_code"]: (r["n"], r["baseline"]) for r in
            A.baseline(curated(spark, root), ["league_code"]).collect()}

    def test_home_share(league: str, n: int) -> float | None:
        test = M.split(_league_rows(spark, path, league), n, FRACTION).where(F.col("split") == "test")
        return test.agg(F.avg((F.col("label") == 0).cast("double"))).first()[0]

    def one(league: str):
        n_fin, baseline = base[league]
        n = counts.get(league, 0)
        n_train = n_train_of(n)
        n_test = n - n_train
        if n < M.MIN_TRAINING_ROWS:
            return (league, n_fin, n_train, n_test, None, None, baseline, None, test_home_share(league, n)), None
        rows = M.split(_league_rows(spark, path, league), n, FRACTION).persist()
        try:
            sel = select_model(rows.where(F.col("split") == "train"),
                               rows.where(F.col("split") == "test"), n_train, n_test,
                               ["position", "match_id"])
        finally:
            rows.unpersist()
        target = f"{models_root}/{league}/{sel.model_name}_match_predictor"
        sel.model.write().overwrite().save(target)
        gain = None if sel.accuracy is None else sel.accuracy - baseline
        return ((league, n_fin, n_train, n_test, sel.model_name, sel.accuracy, baseline, gain,
                 sel.test_baseline), (sel.model_name, target, sel.model))

    leagues = sorted(k for k in base if k is not None)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        results = list(pool.map(one, leagues))
    metrics = spark.createDataFrame([r for r, _ in results], LEAGUE_SCHEMA)
    models = {r[0]: (m[0], m[1]) for r, m in results if m is not None}
    spark.createDataFrame([(league, name) for league, (name, _) in models.items()], INDEX_SCHEMA).coalesce(1) \
        .write.mode("overwrite").parquet(f"{models_root}/index")
    fitted = {r[0]: m[2] for r, m in results if m is not None}
    return LeagueModels(metrics, models, path, fitted)


def train_league_models(spark: SparkSession, root: str, models_root: str | None = None) -> DataFrame:
    """Per-league metrics: sizes, chosen model, accuracy, baseline and gain."""
    return train_models_by_league(spark, root, models_root).metrics


def persist_model(spark: SparkSession, root: str, models_root: str | None = None,
                  workers: int = 8) -> DataFrame:
    """Save each league's chosen model, reload it, and check that the reloaded
    model gives the same probabilities (within 1e-12) on the league's test rows."""
    trained = train_models_by_league(spark, root, models_root)

    def check(item):
        league, (name, target) = item
        rows = _league_rows(spark, trained.rows_path, league)
        test = M.split(rows, rows.count(), FRACTION).where(F.col("split") == "test")
        saved = M.predict(trained.fitted[league], test, ["position"])
        again = M.predict(PipelineModel.load(target), test, ["position"])
        diff = (saved.alias("a").join(again.alias("b"), "position")
                .select(F.greatest(F.abs(F.col("a.p_home") - F.col("b.p_home")),
                                   F.abs(F.col("a.p_draw") - F.col("b.p_draw")),
                                   F.abs(F.col("a.p_away") - F.col("b.p_away"))).alias("d"))
                .agg(F.max("d")).first()[0])
        return league, f"{name}_match_predictor", diff is None or diff <= 1e-12

    with ThreadPoolExecutor(max_workers=workers) as pool:
        out = list(pool.map(check, sorted(trained.models.items())))
    return spark.createDataFrame(out, "league_code string, model_name string, reload_equal boolean")


def saved_models(spark: SparkSession, models_root: str) -> dict[str, tuple[str, str]]:
    """Name and path of each league's model saved under ``models_root``."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{models_root}/index").collect()
    return {r.league_code: (r.model_name, f"{models_root}/{r.league_code}/{r.model_name}_match_predictor")
            for r in index}


def _models_to_use(spark: SparkSession, root: str, models_root: str | None,
                   features: DataFrame | None = None) -> dict[str, tuple[str, str]]:
    """The models saved under ``models_root``; they are trained first if there are none."""
    if models_root and is_finished(spark, f"{models_root}/index"):
        return saved_models(spark, models_root)
    return train_models_by_league(spark, root, models_root, features=features).models


def _coefficients(path: str) -> list[list[float]]:
    """Weights of a saved logistic regression: per class the intercept, then the features."""
    fitted = PipelineModel.load(path).stages[-1]
    return np.column_stack([fitted.interceptVector.toArray(), fitted.coefficientMatrix.toArray()]).tolist()


def _score_by_league(spark: SparkSession, rows: DataFrame, models: dict[str, tuple[str, str]],
                     league_col: str, keep: list[str], workers: int = 8) -> DataFrame:
    """Score rows of each league with that league's saved model.

    All logistic regressions score in one join with the table of their weights. Each random
    forest is a branch of the plan; the feature rows are stored by league for them, so
    each reads its own only.
    """
    regressions = sorted(league for league, (name, _) in models.items() if name == M.LOGISTIC)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        found = list(pool.map(_coefficients, [models[league][1] for league in regressions]))
    weights = spark.createDataFrame([(league, 0, w) for league, w in zip(regressions, found, strict=True)], WEIGHTS_SCHEMA)
    chances = ["p_home", "p_draw", "p_away"]
    joined = with_probabilities(rows.withColumn("_all", F.lit(0)), weights, league_col, "_all").select(
        *keep, *chances).withColumn("predicted", M.predicted_outcome())
    forests = {league: model for league, model in models.items() if model[0] != M.LOGISTIC}
    return joined.unionByName(_score_with_forests(spark, rows, forests, league_col, keep)) if forests else joined


def _score_with_forests(spark: SparkSession, rows: DataFrame, models: dict[str, tuple[str, str]],
                        league_col: str, keep: list[str]) -> DataFrame:
    stored = work_dir(spark, "rows_to_score")
    rows.withColumn("_league", F.col(league_col)).hint("rebalance", "_league").write.partitionBy("_league").parquet(stored)
    rows = spark.read.schema(rows.withColumn("_league", F.col(league_col)).schema).parquet(stored)
    parts = []
    for league, (_, target) in sorted(models.items()):
        model = PipelineModel.load(target)
        parts.append(M.predict(model, rows.where(F.col("_league") == league), keep))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def predict_fixtures(spark: SparkSession, root: str, models_root: str | None = None) -> DataFrame:
    """Score every requested fixture with its league's saved model.

    Without models under ``models_root`` they are trained and saved first.
    """
    ensure_utc(spark)
    features = FT.form_features(curated(spark, root), by_league=True)
    models = _models_to_use(spark, root, models_root, features)
    fixtures = read_table(spark, root, "fixtures")
    latest = FT.latest_form(features, by_league=True)
    rows = FT.pair_features(fixtures, latest, league="competition_code")
    return _score_by_league(spark, rows, models, "competition_code", ["fixture_id"])


def predict_all_pairings(spark: SparkSession, root: str, models_root: str | None = None) -> DataFrame:
    """Probabilities for every ordered pair of hosting teams in every league.

    Uses saved models as ``predict_fixtures`` does.
    """
    ensure_utc(spark)
    cur = curated(spark, root)
    features = FT.form_features(cur, by_league=True)
    models = _models_to_use(spark, root, models_root, features)
    latest = FT.latest_form(features, by_league=True)
    rows = FT.pair_features(FT.candidate_fixtures(cur), latest)
    return _score_by_league(spark, rows, models, "league_code",
                            ["league_code", "home_team", "away_team"])


def projected_final_tables(spark: SparkSession, root: str, models_root: str | None = None) -> DataFrame:
    """Every unfinished league table at its end: points so far plus those the league models expect.

    Uses saved models as ``predict_fixtures`` does. Form comes from the curated table with the latest
    snapshots merged in, and the matches from the snapshots.
    """
    ensure_utc(spark)
    models = _models_to_use(spark, root, models_root)
    latest = FT.latest_form(FT.form_features(merge_snapshots_into_curated(spark, root), by_league=True), by_league=True)
    matches = dedupe_snapshots(snapshot_versions(spark, root)).where(F.col("match_id").isNotNull()).checkpoint()
    remaining = PR.remaining_matches(matches)
    keys = ["league_code", "match_id"]
    scored = _score_by_league(spark, FT.pair_features(remaining, latest), models, "league_code", keys)
    return PR.projected_tables(matches, remaining.join(scored, keys, "left"))
