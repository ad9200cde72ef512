"""Quality rules for documents, as column expressions.

Beside plain counts, a document is compared with what its language usually
looks like: the shares of its character classes, and of the most common words
and all others, by Jensen-Shannon distance. Text of symbols, lists of keywords or shouting
lies far from every language.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.staging import stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Shorter texts are too small a sample of their language to be judged.
MIN_CHARACTERS = 200
MAX_CHARACTER_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.22

# The most common words of each language.
COMMON_WORDS = {
    "en": "the of and to in is that for with on as are by be this it at from was or".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "es": "de la que el en y a los del se las por un para con no una su al es".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au plus".split(),
}
VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words})
# Regular-expression classes that, after lower-case vowels and consonants, split all characters but white space.
OTHER_CLASSES = (r"\p{L}&&[^A-Za-z]", "A-Z", "0-9", r"\p{P}\p{S}")
N_CLASSES = 2 + len(OTHER_CLASSES)

_GAP = "[ \t-\r]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _count_characters(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\v\f\r")) != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words in 3-word windows that the text holds more than once."""
    first = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    windows = F.transform(first, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(starts: Column) -> Column:
        """Words within three of a start: each start adds those before the next one."""
        added = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(3)), F.lit(3)))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    def repeated(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(p: Column) -> Column:
            same = F.filter(p, lambda x, i: (
                x["h"].eqNullSafe(F.get(p, i + 1)["h"]) | ((i > 0) & x["h"].eqNullSafe(F.get(p, i - 1)["h"]))
            ))
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        found = _let(placed, lambda p: _let(starts(p), covered))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found).otherwise(0)

    return _let(windows, repeated).cast("long")


def _word_counts(text: Column) -> Column:
    """How often the text holds each word of the vocabulary, and last, how many other words."""

    def count(words: Column) -> Column:
        found = F.filter(words, lambda word: word.isin(VOCABULARY))
        return _let(found, lambda common: F.array(
            *(F.size(common) - F.size(F.array_remove(common, w)) for w in VOCABULARY), F.size(words) - F.size(common)
        ))

    return _let(F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), ""), count)


def measure(documents: DataFrame) -> DataFrame:
    """Counts that the rules rest on, one row per document; a null text is empty, other columns are dropped."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = documents.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.array_remove(F.split("text", _GAP), "").alias("words"),
        _count_characters(F.col("text"), "aeiou").alias("vowels"),
        # Most of a text is lower case, so the other classes are counted in the little that remains.
        F.regexp_replace("text", "[a-z \t-\r]+", "").alias("rest"),
    ).withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
    consonants = F.col("word_chars") - F.length("rest") - F.col("vowels")
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        _count_characters(F.col("rest"), "#*$%&|<>").alias("n_symbols"),
        _duplicate_lines(F.col("text")).alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.array("vowels", consonants, *(_count_characters(F.col("rest"), c) for c in OTHER_CLASSES)).alias("characters"),
        _word_counts(F.col("text")).alias("word_counts"),
    )


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda total, n: total + n)


def _distance(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance, 0 to 1, between the shares of ``counts`` and a reference."""

    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)

    def distance(total: Column) -> Column:
        parts = F.zip_with(counts, F.array(*map(F.lit, reference)), lambda n, q: part(n / total, q))
        return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)) / 2)

    return _let(_total(counts), distance)


def _references(measured: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Each language's usual shares of character classes and words, over all documents that can be judged.

    A document counts for the language whose common words it holds most often, and for none without such words.
    """
    hits = [F.aggregate(F.array(*(F.col("word_counts")[VOCABULARY.index(w)] for w in words)), F.lit(0), lambda a, b: a + b)
            for words in COMMON_WORDS.values()]
    most = F.array_position(F.array(*hits), F.array_max(F.array(*hits)))
    language = F.element_at(F.array(*map(F.lit, COMMON_WORDS)), most.cast("int"))
    judged = measured.filter(
        (_total(F.col("characters")) >= MIN_CHARACTERS) & (F.col("n_words") >= MIN_WORDS) & (F.array_max(F.array(*hits)) > 0)
    )
    sums = judged.groupBy(language.alias("language")).agg(
        F.array(*(F.sum(F.col("characters")[k]) for k in range(N_CLASSES))).alias("characters"),
        F.array(*(F.sum(F.col("word_counts")[k]) for k in range(len(VOCABULARY) + 1))).alias("words"),
    )

    def shares(counts: list[int]) -> list[float]:
        return [n / sum(counts) for n in counts]

    return {r["language"]: (shares(r["characters"]), shares(r["words"])) for r in sums.collect()}  # one row a language


def judge(documents: DataFrame) -> DataFrame:
    """Measure each document and decide whether to keep it.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    windows. ``character_distance`` and ``word_distance``: to the nearest
    language, null where the text is too short to tell; that of words is less
    what chance adds in a text of this length. ``kept``: neither failed nor far
    from every language. One row per input row, in no order.
    """
    measured = stage(measure(documents), "quality-measures")
    references = _references(measured)

    def nearest(column: str, at: int, enough: Column) -> Column:
        distances = [_distance(F.col(column), r[at]) for r in references.values()]
        return F.when(enough, F.array_min(F.array(*distances)) if distances else F.lit(None)).cast("double")

    n_characters, n_counted = _total(F.col("characters")), _total(F.col("word_counts"))
    by_words = nearest("word_counts", 1, (F.col("n_words") >= MIN_WORDS) & (n_counted > 0))
    # The squared distance of a random sample from its own source is about this on average.
    chance = max(map(len, COMMON_WORDS.values())) / (8 * math.log(2)) / n_counted

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        nearest("characters", 0, n_characters >= MIN_CHARACTERS).alias("character_distance"),
        _let(by_words, lambda d: F.when(d.isNotNull(), F.sqrt(F.greatest(d * d - chance, F.lit(0.0))))).alias("word_distance"),
    )
    far = (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
