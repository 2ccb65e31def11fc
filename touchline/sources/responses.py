"""Stored API responses: unwrapping match elements and auditing requests.

A response body on success is ``{"filters": ..., "resultSet": ...,
"matches": [doc, ...]}``. Failed requests (rate limits, bad requests),
bodies without ``matches`` and truncated bodies give no rows and never stop
the other responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import expressions as E
from touchline.operators.normalize import match_columns, with_parsed


def _matches(v: Column) -> Column:
    return F.try_variant_get(v, "$.matches", "array<variant>")


def with_matches(responses: DataFrame) -> DataFrame:
    """Add ``league_code`` (upper-cased request code), ``matches`` (the array,
    NULL unless the response counts) and ``counts``.

    A response counts when its status is 200 and its body is a JSON object
    with a ``matches`` array.
    """
    return (with_parsed(responses, "body")
            .withColumns({
                "league_code": F.upper("competition_code"),
                "counts": F.coalesce(
                    (F.col("http_status") == 200) & E.is_json_object("_v")
                    & _matches(F.col("_v")).isNotNull(), F.lit(False)),
            })
            .withColumn("matches", F.when(F.col("counts"), _matches(F.col("_v"))))
            .drop("_v"))


def response_elements(responses: DataFrame) -> DataFrame:
    """One row per element of every counting response's ``matches`` array:
    the response columns plus ``pos`` (0-based) and ``elem`` (VARIANT)."""
    return (with_matches(responses)
            .where("counts")
            .select("*", F.posexplode("matches").alias("pos", "elem"))
            .drop("matches")
            .withColumn("pos", F.col("pos").cast("bigint")))


UNWRAPPED_COLUMNS = [
    "response_id", "pos", "league_code", "match_id", "date", "competition",
    "competition_code", "season", "home_team", "away_team", "home_goals",
    "away_goals", "total_goals", "result", "status", "referee", "venue",
]


def unwrap_responses(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Normalised match rows from stored responses, tagged with the league.

    Elements that are not JSON objects are skipped; retried requests each
    give their rows. ``keep`` carries extra response columns along.
    """
    keep = keep or []
    elems = response_elements(responses).where(E.is_json_object("elem"))
    normalised = elems.select(
        "response_id", "pos",
        *match_columns(F.col("elem"), F.col("league_code")),
        *[F.col(c).alias("_keep_" + c) for c in keep])
    out = normalised.select(*UNWRAPPED_COLUMNS, *[F.col("_keep_" + c).alias(c) for c in keep])
    return out


def response_audit(responses: DataFrame) -> DataFrame:
    """Per league: requests, successes, failures by kind and elements delivered."""
    r = with_matches(responses)
    status = F.col("http_status")
    return r.groupBy("league_code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("counts").alias("ok"),
        F.count_if(status == 429).alias("rate_limited"),
        F.count_if(status.isNull() | ((status != 200) & (status != 429))).alias("rejected"),
        F.count_if((status == 200) & ~F.col("counts")).alias("unusable"),
        F.coalesce(F.sum(F.when(F.col("counts"), F.size("matches"))), F.lit(0))
         .cast("bigint").alias("elements"),
    )
