"""URL allow and block rules that also hold for redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.graph import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path with its leading slash, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), "^[^/?#]*([^?#]*)", 1)


def url_address(url: Column) -> Column:
    """What tells pages apart: host, path and query, without scheme and fragment."""
    query = F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), "^[^?#]*([^#]*)", 1)
    return F.concat(url_host(url), url_path(url), query)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or NULL.

    A rule is a verdict (allow or block) and a host with the start of a path. It
    fits the host and its subdomains. Of equal rules, allow wins. Rules are part
    of the plan, which suits lists of up to some hundred.
    """
    found = F.lit(None).cast("struct<rule:string, verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[0] == "allow")):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``from_url`` and ``to_url`` of canonical links and refresh redirects in pages."""
    def target(tag: str, attribute: str) -> Column:
        found = F.regexp_extract(F.regexp_extract(html_col, tag, 0), attribute, 1)
        return F.when(found != "", found)

    link = F.col("_link")
    site = F.concat(F.lit("http://"), url_host(F.col(url_col)))
    absolute = (F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
                .when(link.startswith("//"), F.concat(F.lit("http:"), link))
                .when(link.startswith("/"), F.concat(site, link))
                .otherwise(F.concat(site, F.regexp_replace(url_path(F.col(url_col)), "[^/]*$", ""), link)))
    return pages.where(F.col(url_col).isNotNull()).select(url_col, F.explode(F.array_compact(F.array(
        target(r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""),
        target(r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""")
    ))).alias("_link")).select(F.col(url_col).alias("from_url"), absolute.alias("to_url"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], links: DataFrame,
               url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``links`` holds redirects and canonical links (``from_url``, ``to_url``);
    URLs that they connect are aliases. A page with a rule of its own takes the
    rule's verdict, so an explicit allow holds whatever its aliases are. Any
    other page is blocked if a rule blocks one of its aliases, and else allowed.
    NULL URLs and those without ``://`` have no host, no rule and no alias.
    Columns of the same names are replaced.
    """
    ends = links.select(F.explode(F.array(F.struct(F.col("from_url").alias("url")),
                                          F.struct(F.col("to_url").alias("url")))).alias("end")).select(
        url_address(F.col("end.url")).alias("address"),
        matching_rule(url_host(F.col("end.url")), url_path(F.col("end.url")), rules)["verdict"].alias("own"))
    aliases = connected_components(
        links.select(url_address(F.col("from_url")).alias("a"), url_address(F.col("to_url")).alias("b"))
        .where("a != '' AND b != ''"), "a", "b").checkpoint()
    blocked = (ends.where("own = 'block'").select("address").distinct()
               .join(aliases, F.col("address") == F.col("node")).select("component").distinct())
    blocked_aliases = aliases.join(blocked, "component").select(
        F.col("node").alias("_address"), F.lit("block").alias("_alias"))
    url = F.col(f"`{url_col}`")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, url_host(url).alias("host"), url_path(url).alias("path"),
                          url_address(url).alias("_address")).withColumn(
        "_rule", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.join(blocked_aliases, "_address", "left").select(
        *kept, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", "_alias", F.lit("allow")).alias("verdict"))
