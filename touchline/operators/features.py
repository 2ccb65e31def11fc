"""Rolling team-form features, without look-ahead, and fixture feature rows.

For each finished match, each side gets means over that team's previous
five matches *on the same side*: form (points), goals scored and goals
conceded. Windows are row frames ``(-5, -1)`` over a total order, so the
current match is never included and ties in kick-off time are settled
deterministically. A NULL value takes a slot but is left out of the mean.

Exact copies are collapsed with a count before any window, and each side
is windowed per (team, year) with a small carry-over window for the first
rows of each year (see ``form_features``), so neither a team's whole
history nor a large group of copies has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import expressions as E
from touchline.functions.schema import CURATED_COLUMNS, FEATURE_COLUMNS
from touchline.session import stored

FORM_COLUMNS = ["match_id", "date", "league_code", "home_team", "away_team", "result",
                "home_form", "away_form", "home_goals_avg", "away_goals_avg",
                "home_conceded_avg", "away_conceded_avg", "home_advantage"]

_TIE_COLUMNS = [c for c in CURATED_COLUMNS if c not in ("date", "match_id")]
COPY = "_copy"


def form_order(descending: bool = False) -> list[Column]:
    """Total order of match rows: date, match_id (NULLs last), then the other
    curated columns ascending with NULLs first, then the copy index of exact
    copies. ``descending`` reverses it."""
    return form_order_of_rows(descending) + [F.col(COPY).desc() if descending else F.col(COPY).asc()]


def form_order_of_rows(descending: bool = False) -> list[Column]:
    """The form order without the copy index: exact copies tie."""
    if not descending:
        return ([F.col("date").asc_nulls_last(), F.col("match_id").asc_nulls_last()]
                + [F.col(c).asc_nulls_first() for c in _TIE_COLUMNS])
    return ([F.col("date").desc_nulls_first(), F.col("match_id").desc_nulls_first()]
            + [F.col(c).desc_nulls_last() for c in _TIE_COLUMNS])


# Copies expanded per task when a group of exact copies is turned back into rows.
COPY_BLOCK = 1_000_000


def form_features(curated: DataFrame, window: int = 5, by_league: bool = False) -> DataFrame:
    """Finished rows (all curated columns) plus the seven form features and
    ``_copy``, the 1-based index of the row among its exact copies.

    ``by_league`` restricts a team's history to the current row's league, as
    per-league models use it; otherwise histories cross leagues.

    Exact copies are first collapsed into one row with a count (a partial
    aggregation, so even a group of copies holding a large share of all rows
    is combined inside each task). The windows run over these distinct
    rows: copy j of a row sees j-1 copies of itself and the last slots
    before it, and every copy from ``window + 1`` on has the same features,
    so a row yields at most ``window + 1`` feature variants. The variants
    are expanded back to one row per copy at the end, in blocks spread over
    tasks.
    """
    fin = curated.where(E.finished()).select(*CURATED_COLUMNS)
    distinct = fin.groupBy(*CURATED_COLUMNS).agg(F.count(F.lit(1)).alias("_k"))
    part = ["league_code"] if by_league else []
    home = _side_variants(distinct, part, "home_team", window, "_home", {
        "home_form": E.home_points("result"),
        "home_goals_avg": F.col("home_goals"),
        "home_conceded_avg": F.col("away_goals")})
    both = _side_variants(home, part, "away_team", window, "_away", {
        "away_form": E.away_points("result"),
        "away_goals_avg": F.col("away_goals"),
        "away_conceded_avg": F.col("home_goals")})
    # Copies are expanded in two branches, and most callers read the result more than once.
    return _expand_copies(stored(both, "form"), window).withColumn("home_advantage", F.lit(1))


SIDE_FEATURES = {
    "_home": ["home_form", "home_goals_avg", "home_conceded_avg"],
    "_away": ["away_form", "away_goals_avg", "away_conceded_avg"],
}


def _side_variants(rows: DataFrame, part: list[str], team: str, window: int, out: str,
                   values: dict[str, Column]) -> DataFrame:
    """Add ``out``: for each copy of a distinct row, up to copy window+1, the means
    of ``values`` over that copy's previous ``window`` slots of the same team.

    Rows are windowed within (team, calendar year), so a team holding a large
    share of all rows still spreads over many tasks. Only the first
    ``window`` rows of a year need earlier years; they use a second window
    over the first and last ``window`` rows of every (team, year), whose rows
    before a year's first rows are exactly their true predecessors (a row
    among the last ``window`` before a year starts is among the last
    ``window`` of its own year).
    """
    names = list(values)
    order = form_order_of_rows()
    cols = rows.columns
    slot = F.struct(*[v.cast("double").alias(n) for n, v in values.items()], F.col("_k"))
    in_chunk = Window.partitionBy(*part, team, "_chunk").orderBy(*order)
    staged = rows.withColumns({
        "_chunk": F.coalesce(F.year("date"), F.lit(1 << 30)),
        "_slot": slot,
    }).withColumns({
        "_rn": F.row_number().over(in_chunk),
        "_n": F.count(F.lit(1)).over(in_chunk.rowsBetween(Window.unboundedPreceding,
                                                          Window.unboundedFollowing)),
        "_prev": F.collect_list("_slot").over(in_chunk.rowsBetween(-window, -1)),
    })
    # Both branches below read these rows: store them once (in the shared
    # folder) instead of recomputing them per branch.
    staged = stored(staged, "form")
    inner = staged.where(F.col("_rn") > window)
    edges = staged.where((F.col("_rn") <= window) | (F.col("_rn") > F.col("_n") - window))
    across = Window.partitionBy(*part, team).orderBy(*order).rowsBetween(-window, -1)
    heads = (edges.withColumn("_prev", F.collect_list("_slot").over(across))
             .where(F.col("_rn") <= window))
    both = inner.select(*cols, "_slot", "_prev").unionByName(heads.select(*cols, "_slot", "_prev"))
    # The slots before the row (each earlier row fills min(copies, window)
    # slots), then the last ``window`` of them, nearest first.
    before = F.flatten(F.transform("_prev", lambda x: F.array_repeat(
        x, F.least(x["_k"], F.lit(window)).cast("int"))))
    with_lasts = both.withColumn("_lasts", F.slice(F.reverse(before), 1, window))
    # Copy j + 1 sees j copies of its own row. Most rows have no copies, so only
    # the variants that a row needs are computed.
    earlier = f"slice(_lasts, 1, {window} - j)"
    means = []
    for n in names:
        total = f"aggregate({earlier}, 0D, (s, x) -> s + coalesce(x.{n}, 0D)) + coalesce(_slot.{n}, 0D) * j"
        count = f"size(filter({earlier}, x -> x.{n} IS NOT NULL)) + CAST(_slot.{n} IS NOT NULL AS INT) * j"
        means.append(f"'{n}', CASE WHEN `{team}` IS NOT NULL AND ({count}) > 0 THEN ({total}) / ({count}) END")
    copies = f"sequence(0, CAST(least(_k, {window + 1}) AS INT) - 1)"
    return with_lasts.select(*cols, F.expr(f"transform({copies}, j -> named_struct({', '.join(means)}))").alias(out))


def _expand_copies(rows: DataFrame, window: int) -> DataFrame:
    """One row per copy: copies 1..window get their own feature variant, the
    rest share the last one. Large copy groups expand in blocks of
    ``COPY_BLOCK`` rows, redistributed so that no task expands them all."""
    cols = [c for c in rows.columns if c not in ("_k", "_home", "_away")]
    feats = [F.col("_v._home")[n].alias(n) for n in SIDE_FEATURES["_home"]] + \
            [F.col("_v._away")[n].alias(n) for n in SIDE_FEATURES["_away"]]
    variants = rows.select(*cols, "_k", F.posexplode(F.slice(
        F.arrays_zip("_home", "_away"), 1, F.least(F.col("_k"), F.lit(window + 1)).cast("int")))
        .alias("_j", "_v"))
    variants = variants.withColumn("_j", F.col("_j") + 1)
    single = variants.where(F.col("_j") <= window).select(*cols, *feats, F.col("_j").cast("bigint").alias(COPY))
    rest = variants.where(F.col("_j") == window + 1).withColumn("_c", F.col("_k") - window)
    blocks = (rest.select(*cols, *feats, "_c",
                          F.explode(F.sequence(F.lit(0).cast("bigint"),
                                               F.floor((F.col("_c") - 1) / COPY_BLOCK).cast("bigint")))
                          .alias("_b"))
              .repartition("_b", *cols[:2]))
    names = SIDE_FEATURES["_home"] + SIDE_FEATURES["_away"]
    expanded = blocks.select(
        *cols, *names, "_b",
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             F.least(F.lit(COPY_BLOCK).cast("bigint"),
                                     F.col("_c") - F.col("_b") * COPY_BLOCK) - 1)).alias("_i"))
    expanded = expanded.select(
        *cols, *names, (F.lit(window + 1) + F.col("_b") * COPY_BLOCK + F.col("_i")).alias(COPY))
    return single.unionByName(expanded)


def rolling_form(curated: DataFrame, window: int = 5, by_league: bool = False) -> DataFrame:
    """The form feature table: identifying columns and the seven features."""
    return form_features(curated, window, by_league).select(*FORM_COLUMNS)


def complete(features: DataFrame) -> DataFrame:
    """Rows whose seven features are all known."""
    cond = F.lit(True)
    for c in FEATURE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return features.where(cond)


def latest_form(features: DataFrame, by_league: bool = False) -> DataFrame:
    """Each team's last complete feature triple as home side and as away side.

    These are the pre-match values of that team's latest row, i.e. the
    inputs for predicting its next match. ``row_number() == 1`` per team lets
    Spark keep only one row per team in each task before the shuffle.
    """
    part = ["league_code"] if by_league else []
    done = complete(features)
    sides = []
    for side in ("home", "away"):
        team = f"{side}_team"
        w = Window.partitionBy(*part, team).orderBy(*form_order(descending=True))
        sides.append(
            done.where(F.col(team).isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select(*part, F.col(team).alias("team"), F.lit(side).alias("side"),
                    "match_id", "date",
                    F.col(f"{side}_form").alias("form"),
                    F.col(f"{side}_goals_avg").alias("goals_avg"),
                    F.col(f"{side}_conceded_avg").alias("conceded_avg")))
    return sides[0].unionByName(sides[1])


def candidate_fixtures(curated: DataFrame) -> DataFrame:
    """All ordered pairs of different teams that hosted a finished match in
    the same league (n teams give n(n-1) pairs, which is the output itself).

    The self-join runs on the distinct (league, team) list, never on matches.
    """
    hosts = (curated.where(E.finished() & F.col("home_team").isNotNull())
             .select("league_code", "home_team").distinct())
    away = hosts.select(F.col("league_code").alias("_lc"), F.col("home_team").alias("away_team"))
    return (hosts.join(away, (F.col("league_code") == F.col("_lc"))
                       & (F.col("home_team") != F.col("away_team")), "inner")
            .select("league_code", "home_team", "away_team"))


def pair_features(pairs: DataFrame, latest_by_league: DataFrame,
                  league: str = "league_code") -> DataFrame:
    """Feature rows for (league, home_team, away_team) requests.

    The home triple is the home team's latest home form in that league, the
    away triple the away team's latest away form; pairs lacking either get
    no row. ``latest_by_league`` is ``latest_form(..., by_league=True)``.
    """
    home = latest_by_league.where(F.col("side") == "home").select(
        F.col("league_code").alias("_hl"), F.col("team").alias("_ht"),
        F.col("form").alias("home_form"), F.col("goals_avg").alias("home_goals_avg"),
        F.col("conceded_avg").alias("home_conceded_avg"))
    away = latest_by_league.where(F.col("side") == "away").select(
        F.col("league_code").alias("_al"), F.col("team").alias("_at"),
        F.col("form").alias("away_form"), F.col("goals_avg").alias("away_goals_avg"),
        F.col("conceded_avg").alias("away_conceded_avg"))
    joined = (pairs
              .join(home, (F.col(league) == F.col("_hl")) & (F.col("home_team") == F.col("_ht")), "inner")
              .join(away, (F.col(league) == F.col("_al")) & (F.col("away_team") == F.col("_at")), "inner"))
    return joined.drop("_hl", "_ht", "_al", "_at").withColumn("home_advantage", F.lit(1))


def fixture_features(fixtures: DataFrame, curated: DataFrame, window: int = 5) -> DataFrame:
    """Feature row per requested fixture, from per-league form."""
    latest = latest_form(form_features(curated, window, by_league=True), by_league=True)
    rows = pair_features(fixtures, latest, league="competition_code")
    return rows.select("fixture_id", *FEATURE_COLUMNS)
