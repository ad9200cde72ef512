"""Credentials in texts, found through a trigram index.

Each rule's regular expression yields a Boolean query over the trigrams that
every match must hold. The index lists the documents with each such trigram;
intersecting its lists leaves few candidates, and only those are searched with
the expression. A rule without a mandatory trigram searches every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start: int, rank: int, kind: string, end: int>"


class SecretRule(NamedTuple):
    """Matches of ``pattern`` whose group ``value`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    value: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    # The same runs as [0-9a-f]+ of this length, without a match for every short one.
    SecretRule("hex", r"[0-9a-f]{24,}", min_length=24),
)
TOKEN_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"github_pat_[A-Za-z0-9_]{22,}"),
    SecretRule("slack", r"xox[abp]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The sets of lower-case trigrams of which a match holds at least one whole set; an empty set asks for nothing."""
    return _alternatives(parser.parse(pattern))


def _alternatives(items) -> list[frozenset[str]]:
    parts: list[list[frozenset[str]]] = []
    run = ""
    for kind, value in [*items, (None, None)]:
        if kind is op.LITERAL:
            run += chr(value).lower()
            continue
        parts.append([frozenset(run[k : k + 3] for k in range(len(run) - 2))])
        run = ""
        if kind is op.SUBPATTERN:
            parts.append(_alternatives(value[-1]))
        elif kind is op.BRANCH:
            parts.append([a for branch in value[1] for a in _alternatives(branch)])
        elif kind is op.MAX_REPEAT and value[0] > 0:
            parts.append(_alternatives(value[2]))
    return list({frozenset().union(*choice) for choice in product(*parts)})


def index_trigrams(documents: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """For each of the trigrams, the documents whose lower-cased text holds it: ``trigram, doc_id``."""
    lowered = documents.select("doc_id", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Intersect the lists of each rule's trigrams: ``doc_id`` and the ``kinds`` it may hold."""
    asked = [(kind, k, len(a), t) for kind, query in queries.items() for k, a in enumerate(query) for t in a]
    table = index.sparkSession.createDataFrame(asked, "kind string, alternative int, needed int, trigram string")
    # The table has a row for each trigram of the rules.
    found = index.join(F.broadcast(table), "trigram").groupBy("doc_id", "kind", "alternative", "needed").agg(
        F.count_distinct("trigram").alias("held")
    )
    return found.filter("held = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _running_total(numbers: Column) -> Column:
    """The sum of each number and all before it; the distance added up doubles with each step."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers))).cast("int"))

    def widen(totals: Column, step: Column) -> Column:
        distance = F.pow(F.lit(2), step).cast("int")
        return F.transform(totals, lambda total, k: total + F.coalesce(F.get(totals, k - distance), F.lit(0)))

    return F.aggregate(steps, numbers, widen)


def _matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """Leftmost matches that do not overlap; those with a short value are dropped afterwards."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    # The last part has no match after it.
    matches = F.arrays_zip(
        whole.alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.value)).alias("value"),
        F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(whole)).alias("gap"),
    )
    lengths = F.transform(matches, lambda m: F.length(m["gap"]) + F.length(m["whole"]))
    placed = F.arrays_zip(matches.alias("match"), _running_total(lengths).alias("end"))
    long_enough = F.filter(placed, lambda p: F.length(p["match"]["value"]) >= rule.min_length)
    spans = F.transform(long_enough, lambda p: F.struct(
        (p["end"] - F.length(p["match"]["whole"])).alias("start"),
        F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), p["end"].alias("end"),
    ))
    return F.when(F.rlike(text, pattern), spans).otherwise(_no_spans())


def _no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def find_secrets(documents: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + TOKEN_RULES) -> DataFrame:
    """The secrets of every document: ``doc_id`` and ``spans``, ordered by start, then by the order of the rules.

    Spans count code points, ends exclusive. Null texts hold none; rows without
    an id, or with the same one, are searched each for itself; other columns
    are dropped.
    """
    documents = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: query for kind, query in queries.items() if all(query)}
    trigrams = sorted({t for query in indexed.values() for a in query for t in a})
    found = candidates(index_trigrams(documents, trigrams), indexed).withColumnRenamed("doc_id", "candidate_id")
    searched = documents.join(found, F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left")
    spans = [
        F.when(F.array_contains("kinds", r.kind), _matches(F.col("text"), r, rank)).otherwise(_no_spans())
        if r.kind in indexed else _matches(F.col("text"), r, rank)
        for rank, r in enumerate(rules)
    ]
    return searched.select("doc_id", F.sort_array(F.concat(*spans)).alias("spans"))
