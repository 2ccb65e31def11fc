"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. ANSI mode is on by default in Spark 4, so the
lenient parsers use the ``try_`` forms and never raise on junk input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T', time, then 'Z' or a numeric UTC offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_long(text: str | Column) -> Column:
    """A JSON number or numeric string as a 64-bit integer when its value is
    integral ('2.0' is 2, -1 stays); fractional values and junk give NULL."""
    d = col(text).try_cast("decimal(38,18)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def iso_instant(text: str | Column) -> Column:
    """An ISO-8601 instant with 'Z' or an offset as a UTC timestamp, else NULL."""
    s = col(text)
    return F.when(s.rlike(ISO_INSTANT), s.try_cast("timestamp"))


def season_start_year(text: str | Column) -> Column:
    """Season start year from the first four characters of a start date."""
    return F.substring(col(text), 1, 4).try_cast("bigint")


def outcome(home_goals: str | Column, away_goals: str | Column) -> Column:
    """'H', 'A' or 'D' by comparing goals; NULL when either side is missing."""
    h, a = col(home_goals), col(away_goals)
    return F.when(h > a, "H").when(h < a, "A").when(h == a, "D")


def home_points(result: str | Column) -> Column:
    """Points won by the home side: H 3, D 1, A 0, NULL result gives NULL."""
    r = col(result)
    return F.when(r == "H", 3).when(r == "D", 1).when(r == "A", 0)


def away_points(result: str | Column) -> Column:
    """Points won by the away side: A 3, D 1, H 0, NULL result gives NULL."""
    r = col(result)
    return F.when(r == "A", 3).when(r == "D", 1).when(r == "H", 0)


def round_half_up(x: str | Column, digits: int) -> Column:
    """SQL-style ROUND of a non-negative double, half away from zero.

    Computed on the binary double the way most SQL engines do it
    (scale, add one half, floor), so 0.575 rounds to 0.57 as its double
    value lies just below the half."""
    scale = float(10 ** digits)
    return F.floor(col(x).cast("double") * scale + 0.5) / scale


def round_half_even(x: str | Column, digits: int) -> Column:
    """pandas-style round: half to even on the scaled double."""
    scale = float(10 ** digits)
    return F.rint(col(x).cast("double") * scale) / scale


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def path_segment(path: str | Column, index: int) -> Column:
    """1-based '/'-separated segment of a path, NULL if absent."""
    return F.get(F.split(col(path), "/"), index - 1)


def week_start(ts: str | Column) -> Column:
    """Monday 00:00 (session time zone, UTC) of the week holding ts."""
    return F.date_trunc("week", col(ts))


def iso_year(ts: str | Column) -> Column:
    return F.expr("extract(YEAROFWEEK FROM {})".format(_sql(ts))).cast("int")


def iso_week(ts: str | Column) -> Column:
    return F.weekofyear(col(ts)).cast("int")


def week_label(year: str | Column, week: str | Column) -> Column:
    """'2025-W01' from an ISO year and week."""
    return F.format_string("%d-W%02d", col(year), col(week))


def _sql(c: str | Column) -> str:
    if isinstance(c, str):
        return "`" + c.replace("`", "``") + "`"
    raise TypeError("pass a column name")


def finished(status: str | Column = "status") -> Column:
    """The finished filter: status exactly 'FINISHED'."""
    return col(status) == "FINISHED"


def is_json_object(variant: str | Column) -> Column:
    """True when a parsed variant is a JSON object (NULL variants give False)."""
    return F.try_variant_get(col(variant), "$", "map<string,variant>").isNotNull()


def vstr(variant: str | Column, path: str) -> Column:
    """String at a JSON path of a variant: numbers as their text, else NULL."""
    return F.try_variant_get(col(variant), path, "string")


def partition_value(text: str | Column) -> Column:
    """Stable spread key for writers: keeps files per partition bounded."""
    return F.pmod(F.xxhash64(col(text)), F.lit(1 << 30))
