"""URL filtering by domain rules and by pattern rules found through their rarest token.

A pattern rule can only match a URL that holds all its literal tokens. Rules
are filed under the token that fewest URLs hold, a URL fetches the rules filed
under its own tokens, and only those regular expressions are run.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


class DomainRule(NamedTuple):
    """Fits a host and its subdomains where the path starts with the rule's; of several, the longest decides."""

    verdict: str
    host: str
    path: str


class PatternRule(NamedTuple):
    """Blocks URLs that match ``pattern``; every match lies in a URL with all of ``tokens``, lower-cased, as whole tokens."""

    pattern: str
    tokens: tuple[str, ...]


DOMAIN_RULES = (
    DomainRule(BLOCK, "net", "/"),
    DomainRule(ALLOW, "example.net", "/en/"),
    DomainRule(BLOCK, "example.com", "/de/"),
    DomainRule(ALLOW, "org", "/fr/"),
)
# Words that tell an unwanted site by its host name. Those with an innocent meaning too stand only with a second word.
UNWANTED_HOSTS = {
    "gambling": (
        "casino casinos kasino poker roulette blackjack baccarat jackpot jackpots bets betting free-bet online-bet sports-bet bet-online bet-now gamble gambling "
        "bookmaker bookmakers sportsbook sportsbet freespins free-spins free-slots online-slots slot-machine slot-machines"
    ),
    "adult": (
        "porn porno pornos xxx hentai milf nude nudes escorts escort-service escort-girls escort-agency camgirl camgirls sexcam sexcams sexchat "
        "adult-video adult-videos adult-chat adult-cams adult-dating sex-video sex-videos sex-chat sex-cams live-sex free-sex"
    ),
    "advertising": (
        "ads ad-server ad-click ad-track ad-tracker ad-network adserver adservers adservice adserving adclick adclicks adtrack adtracker adtracking adnetwork adnetworks "
        "doubleclick popads popunder popunders clickbait click-track click-tracker banner-exchange"
    ),
    "pills": (
        "pill pills viagra cialis levitra sildenafil tadalafil xanax tramadol oxycontin phentermine "
        "cheap-meds online-meds buy-meds cheap-pharmacy cheap-drugs"
    ),
}


def host_rule(words: str) -> PatternRule:
    """Blocks hosts that hold the hyphenated ``words`` in a row, each as a whole token."""
    tokens = tuple(words.split("-"))
    return PatternRule(rf"(?i)^[^/?#]*://([^/?#]*[^a-z0-9/?#])?{'[.-]'.join(tokens)}([^a-z0-9]|$)", tokens)


PATTERN_RULES = (
    *(host_rule(words) for kind in UNWANTED_HOSTS.values() for words in kind.split()),
    host_rule("spam-farm"),
    PatternRule(r"(?i)://[^?#]*/wp-login\.php([?#]|$)", ("wp", "login", "php")),
    PatternRule(r"(?i)[?&]add-to-cart=\d", ("add", "to", "cart")),
    PatternRule(r"(?i)[?&]action=logout(&|#|$)", ("action", "logout")),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; empty without one."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _domain_verdicts(urls: DataFrame, rules: Sequence[DomainRule]) -> DataFrame:
    """The longest fitting domain rule of each URL that has one."""
    table = urls.sparkSession.createDataFrame(list(rules), "rule_verdict string, rule_host string, rule_path string")
    labels = F.split("host", r"\.")
    # No rule fits by more labels than its own host has.
    longest_host = max((r.host.count(".") + 1 for r in rules), default=1)
    ends = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(longest_host)))
    domains = F.transform(ends, lambda n: F.array_join(F.slice(labels, -n, n), "."))
    fitting = (
        urls.select("url", "path", F.explode(domains).alias("rule_host"))
        .join(F.broadcast(table), "rule_host")  # as many rows as there are rules
        .filter(F.col("path").startswith(F.col("rule_path")))
    )
    rule = F.concat("rule_host", "rule_path")
    longest = F.max(F.struct(F.length(rule), rule.alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("best")
    return fitting.groupBy("url").agg(longest).select("url", "best.rule", F.col("best.verdict").alias("rule_verdict"))


def _pattern_matches(urls: DataFrame, rules: Sequence[PatternRule]) -> DataFrame:
    """The URLs that match a pattern rule."""
    tokens = F.array_distinct(F.split(F.lower("url"), "[^a-z0-9]+"))
    held = urls.select("url", F.explode(tokens).alias("token"))
    literal = [(k, r.pattern, t) for k, r in enumerate(rules) for t in r.tokens]
    table = urls.sparkSession.createDataFrame(literal, "rule int, pattern string, token string")
    # The rules' tokens are few, those of all URLs are not: so the rules go to the URLs.
    counts = held.join(F.broadcast(table.select("token").distinct()), "token", "left_semi").groupBy("token").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)), "token")
    index = table.join(counts, "token", "left").groupBy("rule", "pattern").agg(F.min_by("token", rarity).alias("token"))
    return held.join(F.broadcast(index), "token").filter(F.expr("url rlike pattern")).select("url").distinct()


def judge_urls(
    pages: DataFrame,
    domain_rules: Sequence[DomainRule] = DOMAIN_RULES,
    pattern_rules: Sequence[PatternRule] = PATTERN_RULES,
) -> DataFrame:
    """Allow or block every page by its URL: ``page_id, url, host, path, rule, verdict``.

    A fitting domain rule decides; without one (``rule`` null), pages that match
    a pattern rule are blocked and others allowed. A null URL, or one without
    ``://``, has an empty host and path. Each distinct URL is judged once; every
    row stays, repeated ones too; other columns are dropped.
    """
    pages = pages.select("page_id", F.col("url").cast("string"))
    urls = pages.select("url").dropna().distinct()
    verdicts = _domain_verdicts(urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}), domain_rules)
    matches = _pattern_matches(urls, pattern_rules).withColumn("matched", F.lit(BLOCK))
    return pages.join(verdicts, "url", "left").join(matches, "url", "left").select(
        "page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
        F.coalesce("rule_verdict", "matched", F.lit(ALLOW)).alias("verdict"),
    )
