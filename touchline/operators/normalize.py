"""Flatten raw match documents into the curated match shape.

A document is parsed once into a VARIANT value; every field is then a cheap
path lookup into its binary form. Junk values become NULL instead of
failing the run: ids and goals go through a lenient integer parse, kick-off
times must be ISO-8601 instants, the referee is the first listed whatever
its role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import expressions as E
from touchline.functions.schema import CURATED_COLUMNS


def with_parsed(df: DataFrame, doc: str = "doc", name: str = "_v") -> DataFrame:
    """Add the document as a VARIANT, NULL unless the whole text is one JSON value.

    The parser ignores what follows a value. As the first of two elements, a
    document with anything behind it breaks the array or adds to it. The array
    comes out of a generator, which filters do not pass, so each document is
    parsed once however often the result is used.
    """
    both = F.try_parse_json(F.concat(F.lit("["), E.col(doc), F.lit(',"end"]')))
    elements = F.try_variant_get(both, "$", "array<variant>")
    once = df.select("*", F.inline(F.array(F.struct(elements.alias("_elements")))))
    return once.withColumn(name, F.when(F.size("_elements") == 2, F.col("_elements")[0])).drop("_elements")


def match_columns(v: Column, league_code: Column) -> list[Column]:
    """The 15 curated columns from a parsed match document ``v``."""
    home = E.lenient_long(E.vstr(v, "$.score.fullTime.home"))
    away = E.lenient_long(E.vstr(v, "$.score.fullTime.away"))
    return [
        E.lenient_long(E.vstr(v, "$.id")).alias("match_id"),
        E.iso_instant(E.vstr(v, "$.utcDate")).alias("date"),
        E.vstr(v, "$.competition.name").alias("competition"),
        E.vstr(v, "$.competition.code").alias("competition_code"),
        E.season_start_year(E.vstr(v, "$.season.startDate")).alias("season"),
        E.vstr(v, "$.homeTeam.name").alias("home_team"),
        E.vstr(v, "$.awayTeam.name").alias("away_team"),
        home.alias("home_goals"),
        away.alias("away_goals"),
        F.try_add(home, away).alias("total_goals"),
        E.outcome(home, away).alias("result"),
        E.vstr(v, "$.status").alias("status"),
        E.vstr(v, "$.referees[0].name").alias("referee"),
        E.vstr(v, "$.venue").alias("venue"),
        league_code.alias("league_code"),
    ]


def judge_docs(df: DataFrame, keep: list[str], doc: str = "doc", league_code: str = "league_code") -> DataFrame:
    """One curated row per input row, with the ``reason`` why its ``doc`` is no match document, else NULL.

    ``keep`` lists input columns carried next to the curated ones.
    """
    parsed = with_parsed(df, doc)
    reason = F.when(F.col("_v").isNull(), "malformed_json").when(~E.is_json_object("_v"), "not_an_object")
    return parsed.select(*match_columns(F.col("_v"), F.col(league_code)),
                         *[F.col(c) for c in keep if c not in CURATED_COLUMNS], reason.alias("reason"))


def normalize_docs(df: DataFrame, doc: str = "doc", league_code: str = "league_code",
                   keep: list[str] | None = None) -> DataFrame:
    """One curated row per input row whose ``doc`` is a JSON object.

    ``keep`` lists input columns carried next to the curated ones (for
    example ``run_date`` and ``pos`` for deduplication). Rows whose document
    is not a JSON object are dropped here; ``quarantine_docs`` returns them.
    """
    return judge_docs(df, keep or [], doc, league_code).where("reason IS NULL").drop("reason")


def quarantine_docs(df: DataFrame, doc: str = "doc") -> DataFrame:
    """Input rows whose ``doc`` is not a JSON object, with a reason."""
    return (with_parsed(df, doc)
              .where(~E.is_json_object("_v"))
              .withColumn("reason", F.when(F.col("_v").isNull(), "malformed_json")
                                     .otherwise("not_an_object"))
              .drop("_v"))
