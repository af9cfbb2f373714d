"""URL filtering by host rules and a weighted vocabulary."""

from __future__ import annotations

from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these in a url is enough to block it.
STRICT_TERMS = (
    "adult", "casino", "casinos", "cialis", "escort", "escorts", "hentai", "keygen", "malware", "payday-loans",
    "phishing", "porn", "porno", "viagra", "warez", "xxx",
)
#: So many different ones of these block a url together.
SOFT_TERMS = (
    "ads", "bet", "bets", "betting", "bonus", "cheap", "click", "crack", "crypto", "dating", "download", "farm", "free",
    "jackpot", "loan", "loans", "lottery", "nude", "pharmacy", "pills", "poker", "popup", "replica", "sex", "sexy",
    "slots", "spam", "torrent", "track", "tracker", "win", "winner",
)
SOFT_HITS = 2


@cache
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for term in soft:
        out.add_word(term, (term, False))
    for term in strict:
        out.add_word(term, (term, True))
    out.make_automaton()
    return out


def is_rejected(url: str, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS, soft_hits: int = SOFT_HITS) -> bool:
    """Whether a url has a strict term, or ``soft_hits`` distinct soft ones, bounded by no letter or digit."""
    url = url.lower()
    seen = set()
    for end, (term, at_once) in _automaton(strict, soft).iter(url) if strict or soft else ():
        begin = end - len(term)
        if (begin < 0 or not url[begin].isalnum()) and (end + 1 == len(url) or not url[end + 1].isalnum()):
            seen.add(term)
            if at_once or len(seen) >= soft_hits:
                return True
    return False


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both are empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
) -> DataFrame:
    """Allow or block every url: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are pairs of a verdict and a host with the beginning of a path, like ``("block",
    "example.com/en/")``.  A rule fits its host and all subdomains; the longest that fits decides.
    Where none does, ``rule`` is null and the vocabulary decides.  Null and malformed urls have an
    empty host and path and are judged like others (a null has no terms: allowed).  Rows do not
    affect each other; an empty table gives no rows; other columns are not read.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, text in sorted(rules, key=lambda x: (len(x[1]), x[1])):
        rule_host, slash, rule_path = text.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith("." + rule_host)) & F.col("path").startswith(slash + rule_path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(name)).otherwise(verdict)

    @F.pandas_udf("string")
    def by_terms(urls: pd.Series) -> pd.Series:
        return urls.map(lambda x: "block" if x and is_rejected(x, strict, soft) else "allow")

    return pages.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_terms("url")).alias("verdict"))
