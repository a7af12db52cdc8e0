"""URL filters: pattern rules found through their rarest literal token.

A rule is filed under one whole part of a host or path segment that every URL it fits must hold.
Each URL looks up its own tokens, and only the rules filed there run their regular expression.
Everything is one projection over the pages: no shuffle, no Python.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.llm.arrays import fresh_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``where`` is a host and the start of a path, such as ``example.org/es/``."""

    verdict: str
    where: str


class UrlPattern(NamedTuple):
    """A regular expression over host and path, and the tokens that whatever it fits must hold.

    A token is a part of the host between dots and hyphens, such as ``.casino``, or a whole path
    segment, such as ``/login``, with A-Z lower-cased.
    """

    verdict: str
    tokens: tuple[str, ...]
    pattern: str


SITE_RULES = (UrlRule("allow", "org/"), UrlRule("block", "example.org/es/"),
              UrlRule("block", "example.org/en/1"), UrlRule("allow", "com/fr/"), UrlRule("block", "com/de/"))

# Words that mark a site to block where they stand alone in its host.
BLOCKED_WORDS = ("adult", "bet", "betting", "casino", "cheap", "escort", "gambling", "lottery", "malware",
                 "payday", "phishing", "pills", "poker", "porn", "slots", "spam", "torrent", "viagra",
                 "warez", "xxx")

# Runs of whole path segments of pages that hold forms, lists or errors instead of text.
BLOCKED_PATHS = ("account/login", "account/register", "basket", "cart", "cgi-bin", "checkout", "login", "logout",
                 "oauth/authorize", "password/reset", "search/results", "signin", "signup", "user/password",
                 "user/register", "wp-admin", "wp-json", "wp-login.php", "xmlrpc.php")

# All patterns that decide where no site rule fits.
PATTERNS = (
    *[UrlPattern("block", (f".{word}",), rf"^(?:[^/]*[.-])?{word}(?:[.-][^/]*)?(?:/|$)") for word in BLOCKED_WORDS],
    *[UrlPattern("block", tuple(f"/{part}" for part in path.split("/")), rf"(?i)^[^/]*/(?:.*/)?{re.escape(path)}(?:/|$)")
      for path in BLOCKED_PATHS],
    UrlPattern("block", (".ads",), r"^ads\."),
    UrlPattern("block", (".free",), r"^[^/]*free-(?:cracks?|serials?|keygens?|movies?|streams?)[.-]"),
    UrlPattern("block", (".loans",), r"^[^/]*(?:quick|fast|instant|easy)-loans[.-]"),
    UrlPattern("block", ("/tag", "/page"), r"(?i)/tag/[^/]+/page/[0-9]+/?$"),
    UrlPattern("block", ("/author", "/page"), r"(?i)/author/[^/]+/page/[0-9]+/?$"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(host: Column, path: Column) -> Column:
    """Parts of the host, marked by a dot, and path segments, marked by a slash, with A-Z lower-cased."""
    parts = F.transform(F.split(host, "[.-]"), lambda x: F.concat(F.lit("."), x))
    segments = F.split(F.translate(path, UPPER, LOWER), "/")
    return F.array_distinct(F.concat(parts, F.transform(F.slice(segments, 2, F.size(segments)), lambda x: F.concat(F.lit("/"), x))))


def rule_tokens(where: str) -> tuple[str, ...]:
    """The literal tokens that every URL which the rule fits must hold."""
    host, _, path = where.translate(str.maketrans(UPPER, LOWER)).partition("/")
    return (*[f".{x}" for x in re.split("[.-]", host)], *[f"/{x}" for x in path.split("/")[:-1]])


def rule_pattern(where: str) -> str:
    """Fits the host and all its subdomains, followed by the start of the path."""
    return r"^(?:[^/]*\.)?" + re.sub(r"([^\w/-])", r"\\\1", where)


def rule_index(urls: DataFrame, token_sets: Sequence[tuple[str, ...]]) -> list[str]:
    """For each set of tokens the one that the fewest URLs hold; a rule is filed under it.

    All of ``urls`` (columns ``host``, ``path``) are counted; the counts gathered are at most
    one for each token of the rules.
    """
    wanted = sorted({token for tokens in token_sets for token in tokens})
    found = (urls.select(F.explode(_tokens(F.col("host"), F.col("path"))).alias("token"))
             .filter(F.col("token").isin(wanted)).groupBy("token").count().collect())
    counts = {row["token"]: row["count"] for row in found}
    return [min(tokens, key=lambda t: (counts.get(t, 0), -len(t), t)) for tokens in token_sets]


def _index(urls: DataFrame, rules: Sequence[UrlRule], patterns: Sequence[UrlPattern]) -> Column:
    """All rules as a constant map from token to the rules filed there; patterns have no ``rule``."""
    whole = [(rule_tokens(r.where), r.where, r.verdict, rule_pattern(r.where)) for r in rules]
    whole += [(p.tokens, None, p.verdict, p.pattern) for p in patterns]
    filed: dict[str, list[Column]] = {}
    for token, (_, *rule) in zip(rule_index(urls, [w[0] for w in whole]), whole, strict=True):
        filed.setdefault(token, []).append(F.struct(*map(F.lit, rule)))
    rows = [part for token, found in filed.items() for part in (F.lit(token), F.array(*found))]
    return F.create_map(*rows).cast("map<string,array<struct<rule:string,verdict:string,pattern:string>>>")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = SITE_RULES,
               patterns: Sequence[UrlPattern] = PATTERNS, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and a ``verdict``.

    Where none of ``rules`` fits, ``rule`` is null and the fitting ``patterns`` decide: a URL is blocked
    if one of them says so, else allowed.  Null URLs and those without ``://`` have an empty host and path,
    fit nothing and are allowed.  Columns of ``pages`` with these names are replaced.  Rules
    travel inside the plan, so their number should stay in the thousands.
    """
    url = F.col(url_col)
    whole, held, fits = (fresh_name(pages, name) for name in ("parts", "tokens", "best"))
    parts = pages.select("*", F.struct(url_host(url).alias("host"), url_path(url).alias("path")).alias(whole))
    split = parts.select(*[F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
                         F.col(whole)["host"].alias("host"), F.col(whole)["path"].alias("path"))
    host, path = F.col("host"), F.col("path")
    index = _index(split.select("host", "path"), rules, patterns)
    fetched = F.flatten(F.filter(F.transform(held, lambda t: F.try_element_at(index, t)),
                                 lambda found: found.isNotNull()))
    fitting = F.filter(fetched, lambda rule: F.regexp_like(F.concat(host, path), rule["pattern"]))
    # A null length comes last, and "block" after "allow".
    best = F.array_max(F.transform(fitting, lambda r: F.struct(F.length(r["rule"]), r["rule"], r["verdict"])))
    return (split.withColumn(held, _tokens(host, path)).withColumn(fits, best)
            .withColumn("rule", F.col(fits)["rule"])
            .withColumn("verdict", F.coalesce(F.col(fits)["verdict"], F.lit("allow")))
            .drop(held, fits))
